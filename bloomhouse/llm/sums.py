"""Sums of long arrays that many tasks hold a part of."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: An array is added up in so many slices, each by a task of its own.
SLICES = 32
SUMMANDS = "slice int, numbers binary"


def summand(numbers: np.ndarray) -> pa.RecordBatch:
    """An array of whole numbers as rows of SUMMANDS.  Whole numbers have the same sum in any order."""
    parts = [part.astype(np.int64).tobytes() for part in np.array_split(numbers, SLICES)]
    return pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array(parts, pa.binary())], ["slice", "numbers"])


def added_up(rows: DataFrame, size: int) -> np.ndarray:
    """The sum of all arrays of `size` numbers in `rows`; one array reaches the driver."""

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.int64(0)
        for batch in batches:
            for part in batch.column(1):
                total = total + np.frombuffer(part.as_buffer(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()], pa.binary())],
                                         ["slice", "numbers"])

    sums = rows.groupBy("slice").applyInArrow(add, SUMMANDS).collect()
    found = {row["slice"]: np.frombuffer(row["numbers"], np.int64) for row in sums}
    return np.concatenate([found[i] for i in range(SLICES)]) if found else np.zeros(size, np.int64)
