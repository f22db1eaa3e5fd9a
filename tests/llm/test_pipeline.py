"""All stages of the corpus pipeline over small made-up documents, odd ones included."""

import pytest

import corpus_pipeline

GOOD = "The harbour master wrote down every ship that came in, and the children counted the gulls on the long wall near {}."
CURSE = "you blithering grobnik, what a vile zarkle you are, {}"  # made up for the test


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, GOOD.format(f"house {i} " + " ".join(f"street{i * j}" for j in range(12))), "en", "ab"[i % 2]) for i in range(60)]
    docs += [(100 + i, CURSE.format(f"house {i} again and again {i * 7}"), "en", "a") for i in range(60)]
    docs += [(200 + i, docs[3][1] + (" indeed" if i % 2 else ""), "en", "b") for i in range(5)]
    docs += [(300, None, None, None), (301, "", "en", "b"), (302, "one " * 3000, "de", None), (303, "x", None, "a")]
    labels = [(i, 1, 0) for i in range(60)] + [(100 + i, 1, 1) for i in range(60)] + [(999, None, None)]
    rows = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string")
    rows.selectExpr("*", "length(text) n_chars").repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_every_stage_does_its_part(spark, folder, tokenizer):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, corpus_pipeline.written(stage(spark, docs, folder), "test")
        kept[name] = {row.doc_id for row in docs.select("doc_id").collect()}
        assert name == "packing" or docs.columns == columns
    toxic = set(range(100, 160))
    assert not kept["toxicity"] & toxic and set(range(60)) <= kept["toxicity"] and {300, 301} <= kept["toxicity"]
    copies = {3, *range(200, 205)}
    assert len(kept["near copies"] & copies) == 1 and set(range(60)) - copies <= kept["near copies"]
    places = docs.groupBy("sequence_id").agg({"length": "sum"}).collect()
    assert places and all(size <= 1024 for _, size in places)
    assert kept["packing"] == kept["source mix"] <= kept["near copies"]


def test_no_documents(spark, folder, tokenizer, tmp_path):
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
