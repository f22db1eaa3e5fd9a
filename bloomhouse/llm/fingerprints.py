"""Document fingerprints from spot signatures.

A spot is a common word (an anchor) with the chain of content words after it.  Such chains occur in
running prose and seldom in menus or boilerplate, so the set of a text's chains identifies its
content.  Two fingerprints are compared by the Jaccard similarity of their sets; sets whose lengths
differ too much can't be similar and never meet.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Articles and forms of "be" in English, German, French and Spanish, which anchor a chain.
ANCHORS = ("a an the is was are that der die das ein eine ist le la les un une est el los las una es").split()
#: Further function words, which a chain passes over.
PASSED = ("of and to in on for with as at by from or und in den von zu mit für auf dem des nicht de et du des que"
          " en dans pour qui y del al por con para").split()
CHAIN = 2

_BREAK = r"[^\p{L}\p{N}]+"
_ANCHOR, _PASSED = "|".join(ANCHORS), "|".join(sorted(set(PASSED)))
_SKIP = f" (?:{_PASSED})(?= )"
#: Up to nine words are passed over before each content word; the bound keeps the matcher's stack flat.
_SPOT = f" (?:{_ANCHOR})" + f"(?:{_SKIP}){{0,9}} (?!(?:{_ANCHOR}|{_PASSED}) )[^ ]+" * CHAIN


def signatures(text: Column) -> Column:
    """The sorted distinct 32-bit hashes of a text's chains.

    A text without such a chain, as a list or a text in another language, has the chains of consecutive words
    from every position instead.  NULL, empty and wordless texts have none.
    """
    spaced = F.regexp_replace(F.concat(F.lit(" "), F.lower(F.coalesce(text, F.lit(""))), F.lit(" ")), _BREAK, " ")
    return F.transform(F.array(spaced), lambda words: F.when(words == " ", F.array().cast("array<bigint>")).otherwise(
        _hashed(words, F.regexp_extract_all(words, F.lit(_SPOT), F.lit(0)))))[0]


def _hashed(words: Column, spots: Column) -> Column:
    def code(chain: Column) -> Column:
        return F.xxhash64(F.regexp_replace(chain, _SKIP, "")).bitwiseAND(F.lit(0xFFFFFFFF))

    chosen = F.transform(F.array(spots), lambda s: F.when(F.size(s) > 0, s).otherwise(_consecutive(words)))[0]
    return F.array_sort(F.array_distinct(F.transform(chosen, code)))


def _consecutive(words: Column) -> Column:
    def chains(each: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(each) - CHAIN, F.lit(0)))
        return F.transform(starts, lambda i: F.concat_ws(" ", *[F.get(each, i + k) for k in range(CHAIN)]))

    return F.transform(F.array(F.split(F.trim(words), " ")), chains)[0]


def fingerprint(signed: Column) -> Column:
    """A signature set as text, eight hex digits for each signature; equal sets give equal text."""
    return F.array_join(F.transform(signed, lambda s: F.lower(F.lpad(F.hex(s), 8, "0"))), "")


def likeness(one: Column, other: Column) -> Column:
    """Jaccard similarity of two signature sets, 0 to 1; two empty sets are alike."""
    both = F.size(F.array_intersect(one, other))
    union = F.size(one) + F.size(other) - both
    return F.when(union == 0, F.lit(1.0)).otherwise(both / union)


def similar(signed: DataFrame, least: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """All pairs of different signature sets with a likeness of `least` or more.

    `signed` has doc_id and signatures.  Returns the classes of equal sets (doc_id, class_id: the smallest
    doc_id with that set) and the pairs of classes (class_id, other_id, likeness), class_id < other_id.
    Sets are partitioned by length into bands, each as wide as `least` allows; a set meets its own band
    and the next.  Of a pair, the first signatures in hash order must overlap, so only those are joined.
    Empty sets are in no pair.
    """
    sets = signed.groupBy("signatures").agg(F.min("doc_id").alias("class_id")).where(F.size("signatures") > 0)
    members = signed.join(sets, "signatures").select("doc_id", "class_id")
    n = F.size("signatures")
    band = F.floor(F.log(n.cast("double")) / F.log(F.lit(1 / least))).cast("int")
    head = F.slice("signatures", F.lit(1), n - F.ceil(n * F.lit(least) - F.lit(1e-9)).cast("int") + 1)
    keys = sets.select("class_id", n.alias("n"), band.alias("band"), F.explode(head).alias("signature"))
    near = keys.select(F.col("class_id").alias("other_id"), F.col("n").alias("m"), "signature",
                       F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1)).alias("band"))
    alike = (F.col("class_id") < F.col("other_id")) & (
        F.least("n", "m") >= F.greatest("n", "m") * F.lit(least) - F.lit(1e-9))
    pairs = keys.join(near, ["band", "signature"]).where(alike).select("class_id", "other_id").distinct()
    other = sets.select(F.col("class_id").alias("other_id"), F.col("signatures").alias("_other"))
    scored = pairs.join(sets, "class_id").join(other, "other_id").withColumn(
        "likeness", likeness(F.col("signatures"), F.col("_other")))
    return members, scored.where(F.col("likeness") >= least).select("class_id", "other_id", "likeness")


#: Ranges of doc_ids: at most so many, a bound for the table of their first documents, which is broadcast.
PARTS, MOST_RANGES, DOCS_IN_RANGE = 32, 65_536, 2000


def _ranges(docs: DataFrame) -> Column:
    """The number of a doc_id's range; larger ids never lie in lower ranges.

    The documents are cut into 32 parts of about equal count, and each into ranges of equal width.
    """
    points = [i / PARTS for i in range(PARTS)]
    rows, cuts, top = docs.agg(F.count(F.lit(1)), F.percentile_approx("doc_id", points), F.max("doc_id")).first()
    cuts = sorted(set(cuts or []))
    ranges = min(MOST_RANGES // PARTS, max(1, rows // (PARTS * DOCS_IN_RANGE)))
    place = F.lit(0)
    for i, (low, high) in enumerate(zip(cuts, [*cuts[1:], (top or 0) + 1], strict=False)):
        inside = F.least(F.lit(ranges - 1), F.floor((F.col("doc_id") - low) / F.lit((high - low) / ranges)))
        place = F.when(F.col("doc_id") >= low, i * ranges + inside + 1).otherwise(place)
    return F.when(F.col("doc_id").isNull(), F.lit(-1)).otherwise(place).cast("int")


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """`docs` with `next`: a struct of `columns` of the document with the next smaller doc_id.

    After the smallest comes the largest.  Each range of doc_ids also gets the first document of the range
    below it, so no window spans the table and each text is shuffled once.  NULL doc_ids come last;
    documents that share a doc_id follow each other in the order of `columns`.
    """
    place = _ranges(docs)
    every = Window.partitionBy(F.lit(0)).orderBy("_range")
    tops = docs.groupBy(place.alias("_range")).agg(F.max("doc_id").alias("_top")).select(
        "_range", "_top", F.coalesce(F.lead("_range").over(every), F.first("_range").over(every)).alias("_also"))
    first = F.broadcast(tops.withColumnRenamed("_range", "_of"))
    placed = docs.withColumn("_range", place).join(
        first, (F.col("_range") == F.col("_of")) & F.col("doc_id").eqNullSafe(F.col("_top")), "left")
    copies = F.when(F.col("_of").isNull(), F.array(F.struct(F.col("_range").alias("at"), F.lit(0).alias("extra")))
                    ).otherwise(F.array(F.struct(F.col("_range").alias("at"), F.lit(0).alias("extra")),
                                        F.struct(F.col("_also").alias("at"), F.lit(1).alias("extra"))))
    spread = placed.withColumn("_copy", F.explode(copies)).withColumns(
        {"_range": F.col("_copy.at"), "_extra": F.col("_copy.extra")}).drop("_copy", "_of", "_top", "_also")
    order = Window.partitionBy("_range").orderBy("_extra", F.desc_nulls_last("doc_id"), *columns)
    return spread.withColumn("next", F.lead(F.struct(*columns)).over(order)).where(F.col("_extra") == 0).drop(
        "_range", "_extra")


def edited(text: Column, following: Column) -> Column:
    """`text` with its last half (rounded down) replaced by the first as many code points of `following`."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(following, F.lit(1), half))


def edit_report(docs: DataFrame) -> DataFrame:
    """How each document's fingerprint reacts when half of its text is exchanged.

    `docs` has doc_id and text (NULL: empty).  Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, and the likeness of the fingerprint to that of the edited text (near_edited) and
    of the next document (near_next).
    """
    signed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "signatures", signatures(F.col("text")))
    changed = with_next(signed, ["text", "signatures"]).withColumn("edited", edited(F.col("text"), F.col("next.text")))
    both = changed.withColumn("edited_signatures", signatures(F.col("edited")))
    return both.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2(F.encode("edited", "UTF-8"), 256).alias(
            "edited_sha256"), fingerprint(F.col("signatures")).alias("fingerprint"),
        fingerprint(F.col("edited_signatures")).alias("edited_fingerprint"),
        likeness(F.col("signatures"), F.col("edited_signatures")).alias("near_edited"),
        likeness(F.col("signatures"), F.col("next.signatures")).alias("near_next"))
