"""A choice among documents that needs no shuffle of their texts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Marks for documents.  Too few only cost time.
MARKS = 1 << 24


def marked(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of `docs` whose doc_id is in `wanted`, and few others.

    The ids are marked in a bitmap of fixed size, at most 262,144 rows of 64 marks, so no text is shuffled.
    """
    mark = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(MARKS))
    cell, bit = F.call_function("div", mark, F.lit(64)), F.call_function(
        "shiftleft", F.lit(1).cast("long"), (mark % 64).cast("int"))
    marks = wanted.groupBy(cell.alias("_cell")).agg(F.bit_or(bit).alias("_marks"))
    return docs.join(F.broadcast(marks), cell == F.col("_cell")).where(
        F.col("_marks").bitwiseAND(bit) != 0).drop("_cell", "_marks")
