"""The corpus operators applied to the tables of a folder; each job is a function of (spark, folder)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomhouse.llm import (crossentropy, fingerprints, jaccard, languages, mixing, neighbours, packing, quality, search, sharding,
                            toxicity, wavelet)
from bloomhouse.llm.storage import table
from bloomhouse.llm.tokens import tokenizer_path
from bloomhouse.workspace import new_run_folder


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document after a reproducible shuffle into 24 shards."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    placed = sharding.sharded(docs, ["doc_id"], shards=24, ties=["size", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from every document, with sources weighed 1, 2, 3 in turn."""
    return mixing.mixed(table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in sequences of 1024."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_path()).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tokens of all documents as wavelet matrices and report what the files hold of each document."""
    path = new_run_folder(spark, "token-index")
    wavelet.write_index(table(spark, folder, "documents"), path, tokenizer_path())
    return wavelet.stored_documents(spark, path)


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document, and how much of it stays after half of the text is exchanged."""
    return fingerprints.edit_report(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings found for every hundredth embedding."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def benchmark_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How much more each document resembles the benchmark passages than the corpus as a whole."""
    docs = table(spark, folder, "documents")
    return crossentropy.scored(docs, crossentropy.fit(docs, table(spark, folder, "benchmark")))


def _held_out(parts: int, part: int) -> Column:
    """Every so many documents, by a checksum of their id, are kept out of training to measure a classifier."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def _decided(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document; a quarter of the labels is held out."""
    docs, held_out = table(spark, folder, "documents"), _held_out(4, 2)
    network = toxicity.fit(docs, table(spark, folder, "labels"), usable=~held_out)
    return _decided(toxicity.scored(docs, network), held_out)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document; a fifth of the labels is held out."""
    docs, held_out = table(spark, folder, "documents"), _held_out(5, 0)
    ensemble = quality.fit(docs, table(spark, folder, "labels"), usable=~held_out)
    return _decided(quality.scored(docs, ensemble), held_out)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that best match the words of each benchmark passage."""
    return search.ranked(table(spark, folder, "documents"), table(spark, folder, "benchmark"), k=20)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document by its letter n-grams; a fifth of the documents is held out of learning."""
    docs, held_out = table(spark, folder, "documents"), _held_out(5, 0)
    found = languages.predicted(docs, languages.fit(docs, usable=~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, by shared word 5-grams."""
    return jaccard.linked_groups(table(spark, folder, "documents"))
