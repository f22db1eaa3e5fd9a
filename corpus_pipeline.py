"""From raw documents to packed training sequences.

Toxic and poor documents go, one of each group of near copies stays, sources are mixed to their target
weights, and what is left is packed into sequences of 1024 tokens.  Each stage is written before the next
one reads it.
"""

from pyspark.sql import DataFrame, SparkSession

from bloomhouse.llm import jaccard, mixing, packing, quality, toxicity
from bloomhouse.llm.storage import table, use_small_batches, written
from bloomhouse.llm.tokens import tokenizer_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that don't count as toxic; those without text stay.  Without toxic labels all stay."""
    use_small_batches(spark)
    return toxicity.without_toxic(docs, toxicity.fit(docs, table(spark, sf_dir, "labels")))


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of good quality.  Without labels all stay, and texts that are NULL are judged like empty ones."""
    use_small_batches(spark)
    return quality.good(docs, quality.fit(docs, table(spark, sf_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, also where rows share an id or have none."""
    use_small_batches(spark)
    return jaccard.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each source's documents up to its share of the mix, repeated where it has too few; NULL is a source too."""
    return mixing.mixture(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document's tokens stands in the sequences; a document without text is its end mark."""
    use_small_batches(spark)
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents in a folder.  No documents give no sequences."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
