import hashlib

from pyspark.sql import functions as F

from bloomhouse.llm import fingerprints as fp


def test_chains_follow_anchors_and_pass_over_other_common_words(spark):
    text = "The cat, and of sat... on A mat of straw was the end"
    chains = [" the cat sat", " a mat straw"]
    row = spark.createDataFrame([(text,)], "text string").select(
        fp.signatures(F.col("text")).alias("got"),
        F.array_sort(F.array(*[F.xxhash64(F.lit(c)).bitwiseAND(F.lit(0xFFFFFFFF)) for c in chains])).alias("want")).first()
    assert row.got == row.want


def test_texts_without_anchors_stay_alike_after_a_small_change(spark):
    words = [f"item{i}" for i in range(60)]
    texts = [" ".join(words), " ".join([*words[:30], "other", *words[31:]]), "single"]
    one, other, single = (r.s for r in spark.createDataFrame([(t,) for t in texts], "text string").select(
        fp.signatures(F.col("text")).alias("s")).collect())
    assert jaccard(set(one), set(other)) == 57 / 61
    assert len(single) == 1


def jaccard(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


def test_edit_report_follows_its_definition(spark, odd_documents):
    docs = {r.doc_id: r.text or "" for r in odd_documents.collect()}
    rows = {r.doc_id: r for r in fp.edit_report(odd_documents).collect()}
    assert set(rows) == set(docs)
    order = sorted(docs, reverse=True)
    sets = {d: {r.fingerprint[i:i + 8] for i in range(0, len(r.fingerprint), 8)} for d, r in rows.items()}
    for doc, following in zip(order, [*order[1:], order[0]], strict=True):
        text, r = docs[doc], rows[doc]
        half = len(text) // 2
        edited = text[:len(text) - half] + docs[following][:half]
        assert r.n_chars == len(text)
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        changed = {r.edited_fingerprint[i:i + 8] for i in range(0, len(r.edited_fingerprint), 8)}
        assert r.near_edited == jaccard(sets[doc], changed)
        assert r.near_next == jaccard(sets[doc], sets[following])
    assert len({rows[d].fingerprint for d in docs if docs[d] == "the cat sat on the mat"}) == 1
    assert fp.edit_report(odd_documents.limit(0)).count() == 0


def test_next_document_across_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(fp, "DOCS_IN_RANGE", 1)
    ids = [i ** 3 for i in range(300)]
    docs = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.next.text for r in fp.with_next(docs, ["text"]).collect()}
    assert got == {i: str(j) for i, j in zip(ids, [ids[-1], *ids[:-1]], strict=True)}


def test_similar_finds_what_comparing_all_pairs_finds(spark):
    sets = [sorted({(i * 37 + k) % 90 + (i % 3) * 5 for k in range(5 + i % 23)} | {1000 + i // 9}) for i in range(120)]
    sets = [[], [], *sets, sets[4]]
    signed = spark.createDataFrame(list(enumerate(sets)), "doc_id long, signatures array<long>")
    members, pairs = fp.similar(signed, 0.7)
    classes = {r.doc_id: r.class_id for r in members.collect()}
    got = {(r.class_id, r.other_id) for r in pairs.collect()}
    want = {(classes[a], classes[b]) for a in classes for b in classes
            if classes[a] < classes[b] and jaccard(set(sets[a]), set(sets[b])) >= 0.7}
    assert got == want and want
    assert set(classes) == {i for i, s in enumerate(sets) if s}
