"""Periodic runs against a search through every lag, on made-up texts that repeat in many ways."""

import random

import pyarrow as pa
import pytest

from bloomhouse.llm.repeats import _without_repeats, run_report, without_repeats


def runs_by_every_lag(words):
    """(start, length, period) of every run, by comparing each word with the one each lag later."""
    best = {}
    for lag in range(1, len(words) // 2 + 1):
        at = 0
        while at + lag < len(words):
            start = at
            while at + lag < len(words) and words[at] == words[at + lag]:
                at += 1
            if at - start + lag >= max(12, 2 * lag):
                best.setdefault((start, at - start + lag), lag)
            at += at == start
    return sorted(((s, n, p) for (s, n), p in best.items()), key=lambda r: (r[0], r[2]))


def without(words, runs):
    repeats = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in repeats)


def made_up(r: random.Random) -> list[str]:
    letters = "abcdefghij"[:r.choice([1, 2, 3, 10])]
    block = r.choices(letters, k=r.randint(1, 120))
    kind = r.randrange(5)
    if kind == 0:
        return r.choices(letters, k=r.randint(0, 300))
    if kind == 1:
        return (block * r.randint(1, 6))[:500]
    if kind == 2:  # two touching runs of one period, which hold runs of many longer periods
        short, turn = block[:r.randint(1, 7)], r.randint(0, 6)
        return short * r.randint(1, 60) + short[turn:] + short * r.randint(1, 60) + ["x"]
    if kind == 3:  # Fibonacci words are full of runs
        a, b = ["a"], ["a", "b"]
        while len(b) < 300:
            a, b = b, b + a
        return b
    words = r.choices(letters, k=300)
    for _ in range(4):
        at, size = r.randrange(len(words)), r.randint(1, 80)
        words[at:at + size] = words[at:at + size] * r.randint(2, 4)
    return words[:700]


@pytest.mark.parametrize("seed", range(6))
def test_every_run_is_found(seed):
    r = random.Random(seed)
    texts = [made_up(r) for _ in range(40)]
    found = _without_repeats(pa.array([r.choice([" ", "\n\t"]).join(t) for t in texts])).to_pylist()
    for words, got in zip(texts, found, strict=True):
        expected = runs_by_every_lag(words)
        assert [tuple(run.values()) for run in got["runs"]] == expected
        assert got["collapsed"] == without(words, expected)


def test_long_texts_of_one_word_or_two_are_quick():
    one, two = _without_repeats(pa.array(["a " * 300_000, "a b " * 20_000 + "a " + "a b " * 20_000])).to_pylist()
    assert one == {"runs": [{"start": 0, "length": 300_000, "period": 1}], "collapsed": "a"}
    assert len(two["runs"]) > 10_000  # every odd period around the middle


def test_hand_worked_text(spark):
    text = "so  it begins: " + "tick tock " * 6 + "\nthe End the end"
    row = spark.createDataFrame([(text,)], "text string").select(without_repeats("text").alias("r")).select("r.*").first()
    assert [tuple(run) for run in row.runs] == [(3, 12, 2)]
    assert row.collapsed == "so it begins: tick tock the End the end"


def test_odd_rows_each_get_a_report(spark, odd_documents):
    rows = run_report(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    by_id = {row.doc_id: row for row in rows}
    for doc in odd_documents.collect():
        row, words = by_id[doc.doc_id], (doc.text or "").split(" ")
        if len(words) < 100:
            assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (0, None, None, None, None)
        else:
            period = len(set(words) - {""})
            assert (row.n_runs, row.start, row.period) == (1, 0, period)
            assert row.exponent_milli == 1000 * row.length // period
    assert run_report(odd_documents.limit(0)).count() == 0


def test_repeated_and_missing_ids_keep_their_rows(spark):
    docs = spark.createDataFrame([(1, "a " * 12), (1, "a " * 12), (None, "b"), (None, None)], "doc_id int, text string")
    assert sorted(str(r.doc_id) + str(r.n_runs) for r in run_report(docs).collect()) == ["11", "11", "None0", "None0"]
