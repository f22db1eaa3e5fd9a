"""The classifiers on made-up texts: accuracy on held-out rows, and odd rows."""

import math
import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from bloomhouse.llm import crossentropy, mixing, quality, toxicity


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "tu", "ver") for b in ("n", "s", "rt", "la", "po", "x")]
    rows = []
    for i in range(600):
        text = [rng.choice(words) for _ in range(rng.randrange(5, 200))]
        toxic, good = i % 4 == 0, i % 3 > 0
        if toxic:  # stands in for an insult, inflected
            text[rng.randrange(len(text))] = "grobian" + rng.choice(["", "e", "es", "isch"])
        rows.append((i, " ".join(text) if good else " ".join(w + "!!" for w in text).upper(), "de", int(good), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int, toxic int").cache()


def test_toxic_texts_are_found_by_one_word(labelled, odd_documents):
    learn = F.col("doc_id") % 5 != 0
    net = toxicity.fit(labelled.drop("toxic", "quality"), labelled.select("doc_id", "toxic"), learn)
    scores = toxicity.scored(labelled, net).join(labelled.select("doc_id", F.col("toxic").alias("truth")), "doc_id")
    held = scores.where(~learn)
    assert held.where(F.col("toxic") == (F.col("truth") == 1)).count() >= 0.95 * held.count()
    assert toxicity.scored(odd_documents, net).where("score between 0 and 1").count() == odd_documents.count()
    assert toxicity.without_toxic(odd_documents, net).columns == odd_documents.columns
    kept = toxicity.without_toxic(labelled, net)
    assert kept.where("toxic = 0").count() >= 0.98 * 450 and kept.where("toxic = 1").count() <= 8


def test_thresholds_come_from_texts_kept_out_of_training(labelled, monkeypatch):
    seen = {}
    train, calibrate = toxicity.train, toxicity.calibrate

    def kept(name, rows):
        seen[name] = [r.label for r in rows.select("label").collect()]

    monkeypatch.setattr(toxicity, "train", lambda rows: kept("trained", rows) or train(rows))
    monkeypatch.setattr(toxicity, "calibrate", lambda net, rows: kept("held", rows) or calibrate(net, rows))
    rows = labelled.withColumn("doc_id", F.explode(F.array(*[F.col("doc_id") + 1000 * i for i in range(3)])))
    net = toxicity.fit(rows.drop("toxic", "quality"), rows.select("doc_id", "toxic"))
    assert sorted([*seen["trained"], *seen["held"]]) == [0] * 1350 + [1] * 450
    assert [seen["trained"].count(x) for x in (0, 1)] == [1080, 360]
    assert set(net.thresholds) == {"de"}


def test_every_labelled_text_is_learned_from(spark):
    # Made-up insult in 10 of 9,000 labelled texts: any smaller choice of clean texts would not know the other words.
    rows = [(i, f"w{i % 1000} of all" + " grobian" * (i % 900 == 0), int(i % 900 == 0)) for i in range(9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int").repartition(3)
    counts = toxicity._word_counts(docs)
    assert counts[:, 0].tolist() == [8990, 10]
    net = toxicity.fit(docs, docs.select("doc_id", F.col("label").alias("toxic")))
    again = toxicity.fit(docs.repartition(5), docs.select("doc_id", F.col("label").alias("toxic")))
    assert (net.numbers() == again.numbers()).all()


def test_without_labels_nothing_is_toxic(spark, odd_documents):
    none = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert toxicity.fit(odd_documents, none) is None
    assert toxicity.without_toxic(odd_documents, None).count() == odd_documents.count()
    assert quality.good(odd_documents, quality.fit(odd_documents, none)).count() == odd_documents.count()


def test_poor_texts_are_found_by_rules(labelled, odd_documents):
    learn = F.col("doc_id") % 5 != 0
    rules = quality.fit(labelled.select("doc_id", "text"), labelled.select("doc_id", "quality"), learn)
    assert rules.rules
    held = labelled.where(~learn)
    good = quality.good(held, rules)
    assert good.columns == held.columns
    assert good.where("quality = 1").count() >= 0.95 * held.where("quality = 1").count()
    assert good.where("quality = 0").count() <= 0.05 * held.where("quality = 0").count()
    assert quality.scored(odd_documents, rules).where("score between 0 and 1").count() == odd_documents.count()


def test_texts_like_the_target_score_lower(labelled, odd_documents):
    target = labelled.where("quality = 0").limit(40)
    models = crossentropy.fit(labelled, target)
    scores = crossentropy.scored(labelled, models).join(labelled.select("doc_id", "quality"), "doc_id")
    means = {r.quality: r.m for r in scores.groupBy("quality").agg(F.avg("score").alias("m")).collect()}
    assert means[0] < means[1] - 0.5
    odd = {r.doc_id: r for r in crossentropy.scored(odd_documents, models).collect()}
    assert len(odd) == odd_documents.count() and odd[-3].n_words == 0 and odd[-3].score == 0
    assert crossentropy.scored(labelled, crossentropy.fit(labelled.limit(0), target.limit(0))).count() == 600


def test_words_that_the_target_lacks_count_against_a_text(spark):
    # Made-up corpus with more different words than target texts, and one text of words seen nowhere.
    rows = [(i, " ".join(f"w{i * 40 + k}" for k in range(40)) + " the end of it") for i in range(700)]
    target = spark.createDataFrame([("the small cat sat on the small mat",)], "text string")
    docs = spark.createDataFrame([*rows, (1000, "the small cat sat on the small mat"), (1001, "qua que qui quo")],
                                 "doc_id long, text string")
    scores = {r.doc_id: r.score for r in crossentropy.scored(
        docs, crossentropy.fit(docs.where("doc_id < 1001"), target)).collect()}
    assert all(score > 0 for doc, score in scores.items() if doc != 1000)
    assert scores[1000] < 0


def test_losses_count_every_word_and_pair(spark, monkeypatch):
    # Made-up corpus of 24,000 different words; the target's own words are rare in it.
    rows = [(i, " ".join(f"w{i * 40 + k} w{i * 40 + k}" for k in range(40))) for i in range(600)]
    texts = [*rows, (1000, "a rare pair a rare word"), (1001, None), (1001, "w1 nowhere")]
    docs, passage = spark.createDataFrame(texts, "doc_id long, text string"), "a rare word"
    n, m, pairs, own_pairs = Counter(), Counter(passage.split()), Counter(), Counter(pairwise(passage.split()))
    for _, text in texts[:-1]:
        n.update((text or "").split())
        pairs.update(pairwise((text or "").split()))
    whole, extra = n.total() + len(n) + 1, len(m) + 1

    def losses(text):
        words, sums = (text or "").split(), [0.0, 0.0]
        for before, word in zip([None, *words], words, strict=False):
            p = (n[word] + 1) / whole
            for i, (alone, both, first) in enumerate((
                    (p, pairs, n), ((m[word] + extra * p) / (m.total() + extra), own_pairs, m))):
                given = both[before, word] / (first[before] + 1) or alone
                sums[i] -= math.log(0.4 * alone + 0.6 * given) / len(words)
        return sums

    want = sorted((d, *losses(t)) for d, t in texts)
    for looked_up in (500_000, 50):
        monkeypatch.setattr(crossentropy, "LOOKED_UP", looked_up)
        models = crossentropy.fit(docs.where("text is null or text != 'w1 nowhere'"),
                                  spark.createDataFrame([(passage,)], "text string"))
        got = sorted((r.doc_id, r.corpus_loss, r.target_loss) for r in crossentropy.scored(docs, models).collect())
        assert [x for row in got for x in row] == pytest.approx([x for row in want for x in row], abs=1e-5)


def test_mixture_repeats_rows_as_planned(odd_documents):
    copies = {r.doc_id: r.copies for r in mixing.mixed(odd_documents).collect()}
    rows = mixing.mixture(odd_documents)
    assert rows.columns == odd_documents.columns
    assert {r.doc_id: r["count"] for r in rows.groupBy("doc_id").count().collect()} == {d: n for d, n in copies.items() if n}
