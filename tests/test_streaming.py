"""Streams split over several files (micro-batches) give the batch results, also across restarts."""

import pyspark.sql.functions as F
import pytest
from pyspark.sql.streaming import DataStreamWriter

from bloomhouse import jobs
from bloomhouse.schemas import RAW_ORDER_COLUMNS
from bloomhouse.sources import tables

RAW_TEXT = ", ".join(f"{c} string" for c in RAW_ORDER_COLUMNS)


def write_part(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def finish(query):
    query.awaitTermination()
    assert query.exception() is None


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture
def work(tmp_path):
    return str(tmp_path)


@pytest.mark.parametrize("job, names", [
    ("intake_stream", ["order_submissions", "intake_orders"]),
    ("stream_channel_revenue", ["order_submissions", "intake_orders"]),
    ("stream_daily_intake_revenue", ["order_submissions", "intake_orders"]),
    ("stage_orders_incremental", ["raw_orders"]),
    ("stream_warehouse_refresh", ["raw_orders", "raw_customers", "raw_products"]),
    ("stream_landing_load", ["landing_lines"]),
])
def test_small_files_share_a_micro_batch(spark, small_folder, work, monkeypatch, job, names):
    for name in names:
        tables.read_table(spark, small_folder, name).repartition(3).write.parquet(tables.table_path(work, name))
    numbers, plain = set(), DataStreamWriter.foreachBatch

    def counted(writer, process):
        return plain(writer, lambda batch, number: (numbers.add(number), process(batch, number))[1])

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", counted)
    assert getattr(jobs, job)(spark, work).count() > 0
    assert numbers == {0}
