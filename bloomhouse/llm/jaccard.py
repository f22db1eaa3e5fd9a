"""All documents whose sets of word 5-grams have a Jaccard similarity of 0.8 or more, as linked groups.

Equal sets are one class from the start.  Two classes can only be similar if they share one of their
rarest shingles, so a class is listed under those.  The classes of one shingle stand in order of size and
form tiles: runs of sizes near enough to be similar.  Candidates are compared by hashed bitmaps, whose
differing bits bound the overlap from above, and the rest by exact intersection of their sorted sets.

A group of many near copies is first joined through one comparison for each member, with the least edited
copy of its tile.  After that only sets of different groups are compared, and only if they have so many rare
shingles in common as similar sets of their sizes must have.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bloomhouse.llm.components import components
from bloomhouse.llm.marks import marked
from bloomhouse.llm.storage import written
from bloomhouse.llm.text import mixed_bits, slices, word_hashes

WORDS = 5
#: Similarity: 4 / 5.
PART, WHOLE = 4, 5
#: Counters for shingles, and bits of a set's parities (a multiple of 64).  Too few only cost time.
COUNTERS, PARITIES = 1 << 20, 1024


def _shingles(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashes of the word 5-grams of texts, with repeats; a shorter text is one shingle.  As `word_hashes`."""
    for first, hashes, ends in word_hashes(texts):
        counts = np.diff(ends)
        padded = np.concatenate([hashes, np.zeros(WORDS, np.uint64)])
        rows = sum(np.uint64(2 * i + 3) ** np.uint64(9) * padded[i:i + hashes.size] for i in range(WORDS))
        keep = np.ones(hashes.size, bool)
        for back in range(1, WORDS):  # the last four words of a text begin no shingle
            keep[ends[1:][counts >= back] - back] = False
        for i in np.flatnonzero((counts > 0) & (counts < WORDS)):
            a, b = ends[i], ends[i + 1]
            keep[a] = True
            rows[a] = mixed_bits(np.cumsum(mixed_bits(hashes[a:b] + np.arange(b - a, dtype=np.uint64))))[-1]
        before = np.concatenate([[0], np.cumsum(keep)])
        yield first, mixed_bits(rows[keep]), before[ends]


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text."""
    for _, hashes, ends in _shingles(texts):
        for a, b in zip(ends, ends[1:], strict=False):
            yield np.unique(hashes[a:b])


def set_classes(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_id (a hash of the whole set, equal for equal sets) and the set's parities."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = list(_sets(batch.column(1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(np.array([_set_id(s) for s in sets], np.uint64).view(np.int64)),
                 pa.array([_parities(s) for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_id", "parities"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        digest, "doc_id long, n_shingles long, set_id long, parities array<long>")


def _parities(shingles: np.ndarray) -> np.ndarray:
    """For each of PARITIES hash buckets whether an odd number of shingles falls into it."""
    odd = np.bincount((shingles % np.uint64(PARITIES)).astype(np.int64), minlength=PARITIES) % 2
    return np.packbits(odd.astype(bool)).view(np.int64)


def _parities_fit(one: str, other: str, both: Column) -> Column:
    """Whether sets with `both` shingles together can be similar: each that only one of them has changes one parity."""
    differ = sum(F.bit_count(F.col(one)[i].bitwiseXOR(F.col(other)[i])) for i in range(PARITIES // 64))
    return differ * (PART + WHOLE) <= both * (WHOLE - PART)


def _set_id(shingles: np.ndarray) -> int:
    return int(mixed_bits(mixed_bits(shingles + np.uint64(1)).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles)))[0])


def _frequencies(docs: DataFrame) -> np.ndarray:
    """How often the shingles of each of COUNTERS hash buckets occur in all texts.

    Tasks send their counters in slices that are added up in parallel; 4 MB reach the driver.
    """
    parts = 64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in slices(batches):
            for _, hashes, _ in _shingles(batch.column(0)):
                np.add.at(counts, (hashes % np.uint64(COUNTERS)).astype(np.int64), 1)
        if counts.any():
            sent = [part.astype("<u4").tobytes() for part in np.split(counts, parts)]
            yield pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), pa.array(sent)], ["slice", "counts"])

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS // parts, np.int64)
        for batch in batches:
            for part in batch.column(1):
                total += np.frombuffer(part.as_buffer(), "<u4")
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()])],
                                         ["slice", "counts"])

    rows = docs.select("text").mapInArrow(count, "slice int, counts binary").groupBy("slice").applyInArrow(
        add, "slice int, counts binary").collect()
    out = np.zeros((parts, COUNTERS // parts), np.int64)
    for row in rows:
        out[row["slice"]] = np.frombuffer(row["counts"], np.int64)
    return out.ravel()


def _ranked(shingles: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Shingles as numbers that sort by frequency, rare ones first, then by hash."""
    rank = ranks[(shingles % np.uint64(COUNTERS)).astype(np.int64)]
    return (rank << np.uint64(48)) | (shingles >> np.uint64(16))


def _rare_shingles(docs: DataFrame, ranks: Broadcast) -> DataFrame:
    """shingle, set_id and size for the rarest fifth of each set's shingles, one more than may be missing in a similar set.

    A task lists equal sets once.
    """

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches):
            found, ids, sizes = [], [], []
            for shingles in _sets(batch.column(0)):
                n, own = len(shingles), _set_id(shingles)
                if n and own not in seen:
                    seen.add(own)
                    head = n - -(-n * PART // WHOLE) + 1
                    found.append(np.partition(_ranked(shingles, ranks.value), head - 1)[:head])
                    ids.append(own)
                    sizes.append(n)
            if found:
                repeats = [len(f) for f in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found).view(np.int64)),
                     pa.array(np.repeat(np.array(ids, np.uint64), repeats).view(np.int64)),
                     pa.array(np.repeat(sizes, repeats), pa.int64())], ["shingle", "set_id", "size"])

    return docs.select("text").mapInArrow(pick, "shingle long, set_id long, size long")


def _shared(listed: DataFrame) -> DataFrame:
    """The rows of `listed` whose shingle another set lists too, with `met`: how many such rows their set has."""
    whole = Window.partitionBy("shingle")
    several = written(listed.withColumns({"_low": F.min("set_id").over(whole), "_high": F.max("set_id").over(whole)}).where(
        F.col("_low") != F.col("_high")).drop("_low", "_high").distinct(), "several")
    return several.join(several.groupBy("set_id").agg(F.count(F.lit(1)).alias("met")), "set_id")


def _nearest_heads(shared: DataFrame) -> DataFrame:
    """For each set (a) the head (b) that it meets most often.

    The sets of one shingle and size band form a tile.  Its head is the set with the fewest rare shingles of its
    own, which is the least edited one among copies.
    """
    band = F.floor(F.log("size") / F.log(F.lit(WHOLE / PART)) + 1e-9).cast("int")
    tiles = shared.withColumn("band", band)
    own = F.col("size") - F.ceil(F.col("size") * PART / WHOLE) + 1 - F.col("met")
    heads = tiles.groupBy("shingle", "band").agg(F.min(F.struct(own.alias("own"), "set_id")).alias("first")).select(
        "shingle", "band", F.col("first.set_id").alias("head"))
    return tiles.join(heads, ["shingle", "band"]).where(F.col("set_id") != F.col("head")).groupBy(
        F.col("set_id").alias("a")).agg(F.mode("head").alias("b"))


def _sizes_fit(one: str, other: str) -> Column:
    return F.least(one, other) * WHOLE >= F.greatest(one, other) * PART


def _least_common(one: Column, other: Column) -> Column:
    """How many of their listed shingles two sets of these sizes share at least, if they are similar.

    Up to the last listed shingle of one of the two, both list all they have.  Behind it that one has
    ceil(4/5 * size) - 1 more, and all of them together must reach the overlap, 4/9 of both sizes.
    """
    overlap = F.ceil((one + other) * PART / (PART + WHOLE))
    return F.greatest(F.lit(1), overlap - F.ceil(F.greatest(one, other) * PART / WHOLE) + 1)


def _bitmap(shingles: np.ndarray) -> np.ndarray:
    """A bit for each shingle's hash, in at least twice as many bits as shingles."""
    size = 1 << max(6, (2 * len(shingles) - 1).bit_length())
    bits = np.zeros(size, bool)
    bits[(shingles % np.uint64(size)).astype(np.int64)] = True
    return np.packbits(bits)


def _may_be_similar(one: bytes, other: bytes, n: int, m: int) -> bool:
    """Whether the bitmaps leave room for an overlap that is large enough."""
    a, b = np.frombuffer(one, np.uint8), np.frombuffer(other, np.uint8)
    while len(a) != len(b):  # fold the longer one; a hash then has the bit that it has in the shorter
        a, b = (a, b) if len(a) > len(b) else (b, a)
        a = a[:len(a) // 2] | a[len(a) // 2:]
    overlap = (n + m - int(np.bitwise_count(a ^ b).sum())) // 2
    return WHOLE * overlap >= PART * (n + m - overlap)


def _are_similar(one: bytes, other: bytes, n: int, m: int) -> bool:
    overlap = len(np.intersect1d(np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64), assume_unique=True))
    return WHOLE * overlap >= PART * (n + m - overlap)


def _compared(docs: DataFrame, classes: DataFrame, pairs: DataFrame, bitmaps: bool) -> DataFrame:
    """The `pairs` (a, b: set_ids) that pass the comparison of their bitmaps, or else of their whole sets."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    wanted = written(ends.join(classes, "set_id").select("set_id", "doc_id", "size"), "compared")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = _sets(batch.column(1))
            data = [(_bitmap(s) if bitmaps else s).tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(data, pa.binary())], ["doc_id", "data"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        test = _may_be_similar if bitmaps else _are_similar
        for batch in slices(batches):
            columns = [batch.column(i).to_pylist() for i in range(2, 6)]
            yield batch.filter(pa.array([test(*x) for x in zip(*columns, strict=True)], pa.bool_())).select(["a", "b"])

    described = marked(docs.select("doc_id", "text"), wanted).mapInArrow(describe, "doc_id long, data binary").join(wanted, "doc_id")
    one = described.select(F.col("set_id").alias("a"), F.col("data").alias("x"), F.col("size").alias("n"))
    other = described.select(F.col("set_id").alias("b"), F.col("data").alias("y"), F.col("size").alias("m"))
    return written(pairs.join(one, "a").join(other, "b").select("a", "b", "x", "y", "n", "m").mapInArrow(
        compare, "a long, b long"), "similar")


def _similar(docs: DataFrame, classes: DataFrame, pairs: DataFrame) -> DataFrame:
    return _compared(docs, classes, _compared(docs, classes, written(pairs, "pairs"), True), False)


def _labelled(rows: DataFrame, links: DataFrame) -> DataFrame:
    """`rows` with the component of their set_id by `links`; a set without links is its own."""
    return rows.join(components(links).withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))


def _between_groups(shared: DataFrame, links: DataFrame, parities: DataFrame) -> DataFrame:
    """a, b, common: sets that share enough rare shingles to be similar, but are not joined by `links` yet.

    Of the groups that meet at a shingle the largest is not compared with itself, only with the others.  Most sets
    that share a shingle by chance are told apart by their `parities` (set_id, parities) before they become a pair.
    """
    rows = written(_labelled(shared, links), "labelled")
    meeting = rows.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                          F.min("size").alias("small"), F.max("size").alias("large")).where(
        F.col("low") != F.col("high")).drop("low", "high")
    # A set that shares too few rare shingles for any size it meets here has no copy here.  Rounding can take one off.
    size = F.col("size")
    small = F.greatest("small", F.ceil(size * PART / WHOLE))
    large = F.least("large", F.floor(size * WHOLE / PART))
    mixed = written(rows.join(meeting, "shingle").where(
        F.col("met") + 1 >= F.least(_least_common(size, small), _least_common(size, large))).drop("small", "large").join(
            parities, "set_id"), "meeting")
    largest = mixed.groupBy("shingle").agg(F.mode("component").alias("largest"))
    few = mixed.join(largest, "shingle").where(F.col("component") != F.col("largest")).select(
        "shingle", "largest", F.col("set_id").alias("a"), F.col("size").alias("n"), F.col("component").alias("own"),
        F.col("met").alias("met_a"), F.col("parities").alias("x"))
    other = mixed.withColumnsRenamed({"set_id": "b", "size": "m", "met": "met_b", "parities": "y"})
    least = _least_common(F.col("n"), F.col("m"))
    return few.join(other, "shingle").where(
        (F.col("own") != F.col("component")) & _sizes_fit("n", "m")
        & (F.least("met_a", "met_b") >= least) & _parities_fit("x", "y", F.col("n") + F.col("m"))
        & ((F.col("component") == F.col("largest")) | (F.col("a") < F.col("b")))).groupBy(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(
        F.count(F.lit(1)).alias("common"), F.first(least).alias("least")).where(
        F.col("common") >= F.col("least")).drop("least")


def _likeliest(pairs: DataFrame) -> DataFrame:
    """For each set of `pairs` its pair with the most common shingles."""
    ends = pairs.select("a", "b", "common", F.explode(F.array("a", "b")).alias("end"))
    return ends.groupBy("end").agg(F.max(F.struct("common", "a", "b")).alias("best")).select("best.a", "best.b").distinct()


def _apart(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """The `pairs` whose sets `links` do not join."""
    groups = components(links)
    one, other = groups.toDF("a", "_one"), groups.toDF("b", "_other")
    return pairs.join(one, "a", "left").join(other, "b", "left").where(
        F.coalesce("_one", "a") != F.coalesce("_other", "b")).select("a", "b")


def linked_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of `docs` (doc_id, text).

    Words are runs of characters other than ASCII white space, with A to Z lower-cased.  component_id is the
    smallest doc_id that can be reached by links of similarity 0.8 or more, the document itself included.
    NULL, empty and wordless texts have no shingles and no links.  Sets are compared by 64-bit hashes.
    """
    sets = written(set_classes(docs), "sets")
    classes = written(sets.where(F.col("n_shingles") > 0).groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("parities").alias("parities")), "classes")
    counts = _frequencies(docs)
    ranks = docs.sparkSession.sparkContext.broadcast(np.round(2048 * np.log2(1 + counts)).astype(np.uint64))
    shared = written(_shared(_rare_shingles(docs, ranks)), "shared")
    # One comparison for each set, then one more for each that is still apart from a likely copy, then all others.
    links = _similar(docs, classes, _nearest_heads(shared))
    pairs = written(_between_groups(shared, links, classes.select("set_id", "parities")), "between")
    likeliest = written(_likeliest(pairs), "likeliest")
    links = links.unionAll(_similar(docs, classes, likeliest))
    rest = _apart(pairs.join(likeliest, ["a", "b"], "left_anti"), links)
    links = links.unionAll(_similar(docs, classes, rest))
    grouped = _labelled(sets.where(F.col("n_shingles") > 0), links)
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    alone = sets.where(F.col("n_shingles") == 0).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.join(smallest, "component").select("doc_id", "n_shingles", "component_id").unionAll(alone)


def one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of `docs` without near copies: of each group one row with the smallest doc_id stays.

    Rows may share a doc_id or have none; one without stays only if its whole group has none.  Texts without
    words are no copies of each other, so they all stay.
    """
    rows = written(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = linked_groups(rows.select(F.col("_row").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_row"))
    kept = written(rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(
        first.alias("first")).select("first._row"), "kept")
    return rows.join(kept, "_row", "left_semi").drop("_row")
