"""Labelled documents, from which the classifiers learn."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bloomhouse.llm.marks import marked
from bloomhouse.llm.numbering import numbered
from bloomhouse.llm.storage import written


def labelled(docs: DataFrame, labels: DataFrame, label: str, usable: Column) -> DataFrame:
    """doc_id, text, lang (if `docs` has it), label and place for all documents with a label of 0 or 1.

    place numbers the documents of each class from 0, in a random but fixed order.  `usable` is a condition on doc_id.
    """
    known = labels.where(usable & F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    placed = numbered(known, ["doc_id"], within=["label"], name="place")
    columns = ["doc_id", "text", *[c for c in ("lang",) if c in docs.columns]]
    return written(marked(docs.select(columns), known).join(placed, "doc_id"), "labelled")
