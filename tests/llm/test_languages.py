"""Language identification against a plain count of n-grams, on made-up texts, and its held-out accuracy."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from bloomhouse.llm import languages
from bloomhouse.llm.jobs import document_languages

ENGLISH = "The river runs past the old mill and then through the town where the market is held."
GERMAN = "Der Fluss fließt an der alten Mühle vorbei und dann durch die Stadt, wo der Markt ist."


def plain_ngrams(text):
    words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
    padded = [f" {w} " for w in words]
    return Counter([c for w in words for c in w] + [w[i:i + n] for w in padded for n in (2, 3) for i in range(len(w) - n + 1)])


def unpacked(ngram):
    signs = []
    while ngram:
        signs.append(ngram & (1 << 21) - 1)
        ngram >>= 21
    return "".join(" " if s == 1 else chr(s) for s in reversed(signs))


@pytest.mark.parametrize("text", [ENGLISH, GERMAN, "", "  12 ... ", "a", "É 中文字 x9y \ud800 İ", "no-one's"])
def test_ngrams_equal_a_plain_count(text):
    found, times = languages.ngrams(text)
    assert dict(zip(map(unpacked, found.tolist()), times.tolist(), strict=True)) == dict(plain_ngrams(text))


def test_long_texts_are_counted_whole():
    found, times = languages.ngrams("ab " * 700_000)
    assert dict(zip(map(unpacked, found.tolist()), times.tolist(), strict=True))["a"] == 700_000


def test_place_distance_worked_by_hand():
    e, t, x = map(ord, "etx")
    profiles = languages.Profiles.of({"one": [e, t], "two": [t, e]})
    # In "te" + "t", t is first and e second; the other n-grams are in neither profile.
    language, score = profiles.predict("tet")
    count = len(plain_ngrams("tet"))
    assert language == "two"
    t_place, e_place = 0, (count - 1 + 1) / 2  # all n-grams but t occur once and share the middle place
    apart = abs(t_place - 0) + abs(e_place - 1) + (count - 2) * languages.SIZE
    assert score == pytest.approx(1 - apart / (languages.SIZE * count))
    assert profiles.predict("xx")[0] == "one" and x not in profiles.ngrams


def test_odd_rows(spark, odd_documents):
    """NULL texts, texts without letters, repeated and NULL ids, NULL languages, clashing columns, no rows."""
    known = spark.createDataFrame([(ENGLISH, "en"), (GERMAN, "de"), (None, "fr"), (GERMAN, None)], "text string, lang string")
    profiles = languages.fit(known)
    assert profiles.languages == ["de", "en"]
    docs = odd_documents.withColumn("score", F.lit("kept")).withColumn("judged", F.lit(1))
    rows = languages.predicted(docs, profiles).collect()
    assert len(rows) == docs.count()
    unknown = {d.doc_id for d in docs.collect() if not any(c.isalpha() for c in d.text or "")}
    assert {r.doc_id for r in rows if r.lang_pred == "und"} == unknown
    assert all(0 <= r.score <= 1 for r in rows)
    empty = languages.fit(known.limit(0))
    assert {tuple(r)[1:] for r in languages.predicted(docs, empty).collect()} == {("und", 0.0)}
    assert languages.predicted(docs.limit(0), profiles).count() == 0


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = document_languages(spark, folder).where("held_out").join(
        spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id").collect()
    assert len(found) > 100
    assert sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found)
