"""Values with a line break after them, tables stored as folders, and unusual CSV headers."""

import pytest
from pyspark.sql import functions as F

from bloomhouse import jobs
from bloomhouse.functions import parsing
from bloomhouse.operators.intake import parse_submissions
from bloomhouse.operators.staging import stage_orders
from bloomhouse.schemas import RAW_ORDER_COLUMNS, SUBMISSIONS
from tests.fixtures import text_frame


def test_a_line_break_after_a_value_does_not_parse(spark):
    row = spark.createDataFrame([("5\n", "1.00\n", "2025-01-05\n")], "n string, m string, d string").select(
        parsing.parse_int_text(F.col("n")), parsing.parse_money(F.col("m")), parsing.parse_iso_date(F.col("d")),
        parsing.parse_intake_price(F.col("m")), parsing.parse_intake_date(F.col("d"))).first()
    assert list(row) == [None] * 5


def test_streams_read_tables_stored_as_folders(spark, small_folder, tmp_path):
    for name in ("order_submissions", "intake_orders", "raw_orders", "landing_lines"):
        spark.read.parquet(f"{small_folder}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    folder = str(tmp_path)
    for stream, batch in ((jobs.intake_stream, jobs.intake_batch), (jobs.stage_orders_incremental, jobs.staged_orders),
                          (jobs.stream_landing_load, jobs.raw_order_files)):
        got, want = stream(spark, folder), batch(spark, folder)
        columns = sorted(set(got.columns) & set(want.columns))
        got, want = got.select(columns), want.select(columns)
        assert want.count() > 0 and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def landed(spark, name, *lines):
    return spark.createDataFrame([(name, i + 1, x) for i, x in enumerate(lines)], "file_name string, line_no long, line string")


def test_payload_numbers_keep_their_text(spark):
    # Payloads made up for the test.
    payloads = ['{"order_id":1.10,"sku":"a: 5, \\" 6"}', '{"order_id": 12345678901234567890 , "quantity":-2e0}',
                '{"order_id":"x"} tail', '{"order_id":"x"},{"order_id":"y"}', '{"order_id":05}', '[1]', ""]
    rows = spark.createDataFrame([(i, None, p) for i, p in enumerate(payloads)], SUBMISSIONS)
    read = [(r["order_id"], r["sku"], r["quantity"]) for r in parse_submissions(rows).orderBy("seq").collect()]
    assert read == [("1.10", 'a: 5, " 6', None), ("12345678901234567890", None, "-2e0")] + [(None, None, None)] * 5


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_revenue_that_does_not_fit_names_the_order(spark, ansi):
    orders = text_frame(spark, [("BIG", "U1", "K1", "2000000000", "9999.00", "2025-01-01", "retail")], RAW_ORDER_COLUMNS)
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(Exception, match="revenue of order BIG is too large"):
            stage_orders(orders).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
