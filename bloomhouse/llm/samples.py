"""Bounded samples of labelled documents, on which a classifier is trained."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, each: int, usable: Column) -> pd.DataFrame:
    """At most `each` labelled documents of either class, the first by a hash of their id, on the driver.

    `usable` is a condition on doc_id.  Only the chosen ids meet the texts.
    """
    known = labels.where(usable & F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("label"))
    chosen = [known.where(F.col("label") == x).orderBy(F.xxhash64("doc_id"), "doc_id").limit(each) for x in (0, 1)]
    ids = F.broadcast(chosen[0].unionAll(chosen[1]))  # a bounded number of rows
    found = docs.select("doc_id", "text").join(ids, "doc_id").toPandas()
    return found.sort_values(["doc_id", "text"], ignore_index=True)
