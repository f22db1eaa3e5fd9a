"""Sharding, mixing, packing and the token index against plain recomputation."""

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bloomhouse.llm import mixing, packing, sharding, wavelet
from bloomhouse.llm.numbering import numbered
from bloomhouse.llm.tokens import Encoder


@pytest.mark.parametrize("size", [0, 1, 2, 7, 100, 1000])
def test_the_shuffle_is_one_to_one(spark, size):
    places = [r[0] for r in spark.range(size).select(sharding.permuted(F.col("id"), size, 3)).collect()]
    assert sorted(places) == list(range(size))
    assert size < 100 or sum(a == b for a, b in enumerate(places)) < size / 10


def test_shards_are_even_gapless_and_independent_of_partitioning(spark, odd_documents):
    runs = []
    for parts in (1, 5):
        rows = sharding.sharded(odd_documents.repartition(parts), ["doc_id"], 5).collect()
        runs.append({(r.doc_id, r.shard, r.slot) for r in rows})
    assert runs[0] == runs[1] and len(runs[0]) == odd_documents.count()
    slots = defaultdict(list)
    for _, shard, slot in runs[0]:
        slots[shard].append(slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.sharded(odd_documents.limit(0), ["doc_id"], 5).count() == 0


def test_numbers_are_gapless_within_groups_and_with_repeated_keys(spark):
    rows = spark.createDataFrame([(None if i % 3 else "a", i % 4) for i in range(60)], "g string, k int")
    got = defaultdict(list)
    for r in numbered(rows, ["k"], within=["g"], buckets=3).collect():
        got[r.g].append(r.row_number)
    assert {g: sorted(n) for g, n in got.items()} == {"a": list(range(20)), None: list(range(40))}


def expected_targets(sizes, weights=(1, 2, 3)):
    """Share by weight again and again, holding sources at three times their size."""
    keys = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {k: weights[i % len(weights)] for i, k in enumerate(keys)}
    fixed, left = {}, float(sum(sizes.values()))
    while True:
        free = [k for k in keys if k not in fixed]
        share = {k: left * weight[k] / sum(weight[f] for f in free) for k in free}
        over = [k for k in free if share[k] > 3 * sizes[k]]
        if not over:
            return fixed | share
        for k in over:
            fixed[k] = 3.0 * sizes[k]
            left -= fixed[k]


def test_mix_meets_its_targets(spark, odd_documents):
    texts = [("w " * (1 + i * 7919 % 40), f"s{i % 7}" if i % 11 else None) for i in range(3000)]
    many = spark.createDataFrame([(i, t, s if s != "s3" or i < 200 else "s4") for i, (t, s) in enumerate(texts)],
                                 "doc_id long, text string, source string")
    for docs in (many, odd_documents):
        source = {r.doc_id: r.source for r in docs.select("doc_id", "source").collect()}
        words = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs.collect()}
        sizes, taken = Counter(), Counter()
        for d, s in source.items():
            sizes[s] += words[d]
        rows = mixing.mixed(docs).collect()
        want = expected_targets(sizes)
        assert len(rows) == len(source)
        for r in rows:
            assert r.size == words[r.doc_id] and r.source_size == sizes[source[r.doc_id]]
            assert r.target == pytest.approx(want[source[r.doc_id]])
            assert r.taken == r.copies * r.size and 0 <= r.copies <= 3
            taken[source[r.doc_id]] += r.taken
        assert all(abs(taken[s] - want[s]) <= max(words.values()) / 2 for s in sizes)
    assert mixing.mixed(odd_documents.limit(0)).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 16), st.integers(1, 30)))
@example({2: 4, 3: 12, 5: 4})
def test_best_fit_places_every_piece_once_without_gaps(counts):
    runs = packing.best_fit(counts, 16)
    held = defaultdict(list)
    for i, (length, rank, first, offset) in enumerate(runs):
        following = [r[1] for r in runs[i + 1:] if r[0] == length]
        for k in range((following[0] if following else counts[length]) - rank):
            held[first + k].append((offset, length))
    assert Counter(n for pieces in held.values() for _, n in pieces) == Counter(counts)
    for pieces in held.values():
        ends = [0]
        for offset, length in sorted(pieces):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 16
    room = []  # best fit, one piece at a time
    for length in sorted(Counter(counts).elements(), reverse=True):
        at = min((r for r in room if r >= length), default=None)
        if at is not None:
            room.remove(at)
        room.append((16 if at is None else at) - length)
    assert len(held) == len(room)


def whole_ids(tokenizer, text, end):
    from tokenizers import Tokenizer

    return [*Tokenizer.from_file(tokenizer).encode(text or "", add_special_tokens=False).ids, end]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_packed_documents_hold_all_tokens(spark, odd_documents, tokenizer):
    texts = {r.doc_id: whole_ids(tokenizer, r.text, 2) for r in odd_documents.collect()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(odd_documents, tokenizer, size=100).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(texts)
    for doc, found in pieces.items():
        found.sort(key=lambda r: r.piece)
        assert [r.piece for r in found] == list(range(len(found)))
        assert all(r.length == 100 for r in found[1:])
        assert sum(r.length for r in found) == len(texts[doc])
        assert all(r.ids_crc32 == checksum(texts[doc][r.start:r.start + r.length]) for r in found)
    for found in sequences.values():
        found.sort()
        assert found[0][0] == 0 and sum(n for _, n in found) <= 100
        assert all(a + n == b for (a, n), (b, _) in zip(found, found[1:], strict=False))
    assert packing.pack_documents(odd_documents.limit(0), tokenizer).count() == 0


def test_token_ids_stay_the_same_when_few_words_are_remembered(tokenizer):
    texts = ["one two three four", "five six one two", "three  seven eight", "one two three four"]
    few, many = Encoder(tokenizer, remembered=4), Encoder(tokenizer)
    for _ in range(2):
        for text in texts:
            assert few.encode([text]) == many.encode([text]) == [many._whole(text)]
    assert 0 < len(few.known) <= 4 < len(many.known)


def test_the_token_index_gives_back_what_was_written(spark, odd_documents, tokenizer, tmp_path, monkeypatch):
    path = str(tmp_path / "index")
    wavelet.write_index(odd_documents, path, tokenizer)
    texts = {r.doc_id: whole_ids(tokenizer, r.text, 0) for r in odd_documents.collect()}
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in wavelet.stored_documents(spark, path).collect()}
    start = 0
    for doc in sorted(texts):
        assert got[doc] == (start, len(texts[doc]), checksum(texts[doc]))
        start += len(texts[doc])
    cat = max(Counter(t for ids in texts.values() for t in ids if t).items(), key=lambda x: x[1])[0]
    where = {(r.doc_id, r.position) for r in wavelet.occurrences(spark, path, cat).collect()}
    assert where == {(d, i) for d, ids in texts.items() for i, t in enumerate(ids) if t == cat}


@settings(max_examples=60, deadline=None)
@given(st.lists(st.sampled_from([0, 1, 5, 6, 50256, 70000]), max_size=1500))
def test_wavelet_queries(tokens):
    m = wavelet.WaveletMatrix.build(np.array(tokens, np.uint32))
    assert m.tokens().tolist() == tokens
    for position in range(0, len(tokens), 97):
        assert m.token(position) == tokens[position]
        assert m.count(5, position) == tokens[:position].count(5)
    for token in (0, 5, 7, 70000):
        assert m.count(token) == tokens.count(token)
        assert m.occurrences(token).tolist() == [i for i, t in enumerate(tokens) if t == token]
