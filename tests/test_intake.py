import datetime as dt
import json
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from bloomhouse.operators import intake
from bloomhouse.plans.intake import OutcomeLog, run_batch
from bloomhouse.schemas import SUBMISSIONS
from bloomhouse.sources.intake_store import IntakeStore
from bloomhouse.workspace import new_run_folder

BASE = {"customer_id": "U1", "sku": "K1", "quantity": "2", "unit_price": "3.50", "order_date": "2025-01-05",
        "channel": "retail"}


def payload(seq, **changes):
    body = {"order_id": f"WEB{seq}", **BASE}
    for k, v in changes.items():
        if v is ...:
            body.pop(k)
        else:
            body[k] = v
    return json.dumps(body)


# Submissions made up for the test: one per rule of the intake checks.
CASES = [
    (1, payload(1)),
    (2, payload(2, order_id="WEB1")),
    (3, payload(3, sku="  ", channel=...)),
    (4, payload(4, quantity="0")),
    (5, payload(5, quantity="0", unit_price="abc")),
    (6, payload(6, unit_price="-0.001")),
    (7, payload(7, unit_price="0", channel="EXPORT")),
    (8, payload(8, order_date="2025-02-30")),
    (9, payload(9, order_date="2025-1-5")),
    (10, payload(10, order_date="2025-01-05 10:00")),
    (11, payload(11, channel=" retail")),
    (12, payload(12, order_id="WEB4")),
    (13, payload(13, customer_id="U9")),
    (14, "{bad"),
    (15, payload(15, quantity="2.9")),
    (16, payload(16, quantity=2.9)),
    (17, payload(17, unit_price="nan")),
    (18, payload(18, sku=None)),
    (19, payload(19, quantity="2147483648")),
]

EXPECTED = {
    1: ("accepted", None, []),
    2: ("duplicate", "duplicate_id", []),
    3: ("invalid", "missing_fields", ["sku", "channel"]),
    4: ("invalid", "quantity_not_positive", []),
    5: ("invalid", "bad_number", []),
    6: ("invalid", "negative_price", []),
    7: ("accepted", None, []),
    8: ("invalid", "bad_date", []),
    9: ("accepted", None, []),
    10: ("invalid", "bad_date", []),
    11: ("invalid", "bad_channel", []),
    12: ("accepted", None, []),
    13: ("accepted", None, []),
    14: ("invalid", "missing_fields",
         ["order_id", "customer_id", "sku", "quantity", "unit_price", "order_date", "channel"]),
    15: ("invalid", "bad_number", []),
    16: ("invalid", "bad_number", []),
    17: ("invalid", "bad_number", []),
    18: ("invalid", "missing_fields", ["sku"]),
    19: ("invalid", "bad_number", []),
}


def submissions(spark, cases=CASES, start=dt.datetime(2025, 7, 1, 12, 0, 0)):
    rows = [(seq, start + dt.timedelta(minutes=seq), body) for seq, body in cases]
    return spark.createDataFrame(rows, SUBMISSIONS)


def empty_store(spark, folder):
    return IntakeStore(spark, f"{folder}/store")


def test_outcomes_follow_rule_order(spark):
    evaluated = intake.evaluate(submissions(spark), spark.createDataFrame([], "order_id string"))
    got = {r["seq"]: (r["status"], r["reason"], list(r["missing"])) for r in intake.outcomes(evaluated).collect()}
    assert got == EXPECTED
    ids = {r["seq"]: r["order_id"] for r in evaluated.collect()}
    assert ids[14] is None and ids[12] == "WEB4"


def test_batch_appends_accepted_rows_and_lists_newest(spark):
    folder = new_run_folder(spark, "test-intake")
    store = empty_store(spark, folder)
    log = OutcomeLog(spark, f"{folder}/outcomes")
    run_batch(submissions(spark), store, log, "b1")
    stored = store.read()
    recent = [r["order_id"] for r in intake.recent_orders(stored).collect()]
    assert recent == ["WEB13", "WEB4", "WEB9", "WEB7", "WEB1"]
    web7 = stored.where("order_id = 'WEB7'").first()
    assert (web7["channel"], web7["unit_price"], web7["quantity"]) == ("export", D("0.00"), 2)
    assert web7["created_at"] == dt.datetime(2025, 7, 1, 12, 7)


def test_rerun_of_a_batch_changes_nothing(spark):
    folder = new_run_folder(spark, "test-intake-replay")
    store = empty_store(spark, folder)
    log = OutcomeLog(spark, f"{folder}/outcomes")
    first = sorted(map(tuple, run_batch(submissions(spark), store, log, "b1").collect()))
    again = sorted(map(tuple, run_batch(submissions(spark), store, log, "b1").collect()))
    assert first == again
    assert store.read().count() == 5


def test_later_batch_sees_earlier_ids_and_redeliveries(spark):
    folder = new_run_folder(spark, "test-intake-two")
    store = empty_store(spark, folder)
    log = OutcomeLog(spark, f"{folder}/outcomes")
    run_batch(submissions(spark, CASES[:5]), store, log, "b1")
    second = run_batch(submissions(spark, CASES[3:]), store, log, "b2")
    seqs = sorted(r["seq"] for r in second.collect())
    assert seqs == list(range(6, 20))
    assert store.read().count() == 5
    assert {r["seq"]: r["status"] for r in log.read().collect()} == {k: v[0] for k, v in EXPECTED.items()}


def test_store_ids_are_duplicates(spark):
    stored = spark.createDataFrame([("WEB1",)], "order_id string")
    evaluated = intake.evaluate(submissions(spark, CASES[:1]), stored)
    assert [(r["status"], r["reason"]) for r in evaluated.collect()] == [("duplicate", "duplicate_id")]


def test_json_export_format(spark):
    row = [("W1", "C1", "SKU1", 3, D("12.50"), dt.date(2025, 1, 5), "retail",
            dt.datetime(2025, 1, 5, 10, 0, 0, 123456, tzinfo=dt.timezone.utc))]
    store = spark.createDataFrame(row, "order_id string, customer_id string, sku string, quantity int, "
                                       "unit_price decimal(12,2), order_date date, channel string, "
                                       "created_at timestamp")
    text = intake.order_json(store).first()["json"]
    assert text == ('{"order_id":"W1","customer_id":"C1","sku":"SKU1","quantity":3,"unit_price":12.50,'
                    '"order_date":"2025-01-05","channel":"retail","created_at":"2025-01-05T10:00:00.123456Z"}')


@pytest.mark.parametrize("tz", ["UTC", "America/Lima"])
def test_utc_day_ignores_session_zone(spark, tz):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        store = spark.createDataFrame(
            [("W1", "C", "S", 1, D("1.00"), dt.date(2025, 1, 1), "retail",
              dt.datetime(2025, 1, 2, 1, 0, tzinfo=dt.timezone.utc))],
            "order_id string, customer_id string, sku string, quantity int, unit_price decimal(12,2), "
            "order_date date, channel string, created_at timestamp")
        assert intake.store_daily(store).first()["day"] == dt.date(2025, 1, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_late_smaller_seq_takes_the_id_over(spark):
    folder = new_run_folder(spark, "test-intake-late")
    store = empty_store(spark, folder)
    log = OutcomeLog(spark, f"{folder}/outcomes")
    later = [(5, payload(5, order_id="WEB-X", customer_id="LATER"))]
    earlier = [(3, payload(3, order_id="WEB-X", customer_id="EARLIER")), (4, payload(4, order_id="WEB-X"))]
    run_batch(submissions(spark, later), store, log, "b1")
    first = {r["seq"]: r["status"] for r in log.read().collect()}
    assert first == {5: "accepted"}
    for _ in range(2):
        run_batch(submissions(spark, earlier), store, log, "b2")
        current = {r["seq"]: (r["status"], r["reason"]) for r in log.read().collect()}
        assert current == {3: ("accepted", None), 4: ("duplicate", "duplicate_id"), 5: ("duplicate", "duplicate_id")}
        stored = store.read().collect()
        assert [(r["order_id"], r["customer_id"]) for r in stored] == [("WEB-X", "EARLIER")]


def test_compaction_changes_nothing_and_later_batches_see_all_ids(spark, tmp_path):
    """However often the store and its log are compacted, outcomes and rows are those without compaction."""
    results = []
    for folds in ((), (1, 2, 3), (3, 3)):
        folder = new_run_folder(spark, "test-compaction")
        store, log = IntakeStore(spark, f"{folder}/store"), OutcomeLog(spark, f"{folder}/outcomes")
        for number in range(4):
            cases = [(seq, payload(seq, order_id=f"N{seq % 5}")) for seq in range(20 - 5 * number, 26 - 5 * number)]
            run_batch(submissions(spark, cases), store, log, f"intake-{number:012d}")
            for _ in range(folds.count(number)):
                before = sorted(map(tuple, store.read().collect()))
                log.compact()
                store.compact()
                assert sorted(map(tuple, store.read().collect())) == before
        if folds:
            assert len(log.batches.unfolded()) == 1 and len(store.rows.unfolded()) == 1
        run_batch(submissions(spark, cases), store, log, f"intake-{3:012d}")  # a replay
        results.append([sorted(map(str, store.read().collect())), sorted(map(str, log.read().drop("batch").collect()))])
    assert results[0][0] and results[0] == results[1] == results[2]


def test_a_batch_looks_up_only_the_buckets_of_its_ids(spark):
    folder = new_run_folder(spark, "test-buckets")
    store, log = IntakeStore(spark, f"{folder}/store"), OutcomeLog(spark, f"{folder}/outcomes")
    run_batch(submissions(spark, [(seq, payload(seq, order_id=f"N{seq}")) for seq in range(200)]), store, log, "intake-0")
    read, asked = log.batches.read, []
    log.batches.read = lambda exclude=None, buckets=None: asked.append(buckets) or read(exclude, buckets)
    again = run_batch(submissions(spark, [(300, payload(300, order_id="N7"))]), store, log, "intake-1").collect()
    assert [row.reason for row in again] == ["duplicate_id"]
    assert len(asked[0]) == 1
    files = read(None, asked[0]).select("_metadata.file_path").distinct().collect()
    assert {row[0].split("bucket=")[1].split("/")[0] for row in files} == {str(asked[0][0])}


def test_first_batch_looks_up_no_earlier_outcomes(spark, tmp_path, monkeypatch):
    store, log = IntakeStore(spark, f"{tmp_path}/store"), OutcomeLog(spark, f"{tmp_path}/log")
    with monkeypatch.context() as patch:
        patch.setattr("bloomhouse.plans.intake._judged_after", None)
        for _ in range(2):  # the second time as a replay
            assert run_batch(submissions(spark, CASES[:5]), store, log, "b1").count() == 5
    assert not log.batches.has_others("b1") and log.batches.has_others("b2")


@pytest.mark.parametrize("text, found", [('{"unit_price":"1.10","order_date":"2025-01-05"}', False), ('{"unit_price":1.10}', True),
                                         ('{"unit_price" :\t-1.10}', True), ('{"note":["a", 7]}', True), ("7", True)])
def test_only_payloads_with_number_values_get_their_numbers_quoted(spark, text, found):
    json_text = spark.createDataFrame([(text,)], "payload string")
    assert json_text.where(F.col("payload").rlike(intake.MAY_HOLD_NUMBERS)).count() == found
