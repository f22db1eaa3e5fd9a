"""Full refresh of the warehouse: raw feeds -> raw layer -> staging layer -> star schema.

Each run writes every layer into a folder of its own, `<warehouse>/runs/<run_id>/`:

    raw/orders, raw/customers, raw/products            the feeds unchanged, as text
    staging/orders, staging/customers, staging/products
    staging/quarantine_orders, quarantine_customers, quarantine_products
    consumption/dim_date, dim_customer, dim_product, fact_orders, fact_wide

Checks gate every layer before the next is built: repeated or NULL dimension
keys stop the run before anything is written; NULLs in required staged columns
and fact keys missing from a dimension stop it before publication.  Each layer is
read back from its files before the next is built, which cuts the lineage and
lets a lost executor recompute from the last written layer instead of from the
feeds.

Which run readers find is stated in one place, the last of the warehouse's steps
(`<warehouse>/steps`).  A run is published by taking the next step, as the last
thing it does: until then, and if anything fails, the run before it stays current
for every table, in the catalog and in the log alike.  Every run logs what it wrote
in `<warehouse>/refresh_log`; when it was published is read from the steps.
"""

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomhouse.operators import quality, star as star_ops
from bloomhouse.operators.staging import stage_customers, stage_orders, stage_products
from bloomhouse.schemas import RAW_CUSTOMER_COLUMNS, RAW_ORDER_COLUMNS, RAW_PRODUCT_COLUMNS, REFRESH_LOG
from bloomhouse.sources.catalog import DATABASE, WIDE_TABLE, RunTables
from bloomhouse.sources.csv_files import read_csv_files
from bloomhouse.sources.steps import Steps, StepTaken


TABLES = {
    "raw": ["orders", "customers", "products"],
    "staging": ["orders", "customers", "products", "quarantine_orders", "quarantine_customers", "quarantine_products"],
    "consumption": ["dim_date", "dim_customer", "dim_product", "fact_orders", "fact_wide"],
}


#: Published runs that the catalog still knows, for queries under way and for withdrawals.
KEPT_RUNS = 10


class RefreshFailed(RuntimeError):
    """A check failed; nothing of this run was published."""


REQUIRED = {
    "orders": ["order_id", "customer_id", "sku", "quantity", "unit_price", "order_date", "channel"],
    "customers": ["customer_id", "name", "country", "segment", "created_at"],
    "products": ["sku", "category", "cost", "active"],
}


def _gate(violations: DataFrame, what: str) -> None:
    found = violations.limit(5).collect()
    if found:
        raise RefreshFailed(f"{what}: {[r.asDict() for r in found]}")


def together(*calls):
    """Run independent Spark actions at the same time (one job each) and return their results in order."""
    with ThreadPoolExecutor(max_workers=len(calls)) as pool:
        futures = [pool.submit(c) for c in calls]
        return [f.result() for f in futures]


def _null_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return df.where(cond)


def write_star(spark: SparkSession, orders: DataFrame, customers: DataFrame, products: DataFrame,
               folder: str) -> DataFrame:
    """Write dim_date, dim_customer, dim_product and fact_orders under `folder`; returns the fact.

    The fact is built from the written dimensions, and its foreign keys are checked
    against them before it is returned.
    """
    def write(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    calendar, dim_c, dim_p = together(
        lambda: write(star_ops.dim_date(orders), "dim_date"),
        lambda: write(star_ops.dim_customer(customers), "dim_customer"),
        lambda: write(star_ops.dim_product(products), "dim_product"),
    )
    fact = write(star_ops.fact_orders(orders, dim_c, dim_p), "fact_orders")
    together(
        lambda: _gate(star_ops.missing_foreign_keys(fact, dim_c, "customer_id"), "fact customer_id not in dim_customer"),
        lambda: _gate(star_ops.missing_foreign_keys(fact, dim_p, "sku"), "fact sku not in dim_product"),
        lambda: _gate(star_ops.missing_foreign_keys(fact, calendar, "date_id"), "fact date_id not in dim_date"),
    )
    return fact


class Warehouse:
    """A warehouse folder holding the layers of every refresh run."""

    def __init__(self, spark: SparkSession, folder: str, database: str = DATABASE):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.steps = Steps(spark, f"{self.folder}/steps")
        self.names = RunTables(spark, self.folder, database)

    def run_folder(self, run_id: str) -> str:
        return f"{self.folder}/runs/{run_id}"

    def current_run(self) -> str | None:
        """The id of the published run, or None."""
        latest = self.steps.latest()
        return latest and latest["run_id"]

    def table(self, layer: str, name: str, run_id: str | None = None) -> DataFrame:
        """A table of the current (or the given) run."""
        run_id = run_id or self.current_run()
        if run_id is None:
            raise FileNotFoundError(f"no published run in {self.folder}")
        return self.spark.read.parquet(f"{self.run_folder(run_id)}/{layer}/{name}")

    def _write(self, df: DataFrame, run_id: str, layer: str, name: str) -> DataFrame:
        path = f"{self.run_folder(run_id)}/{layer}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def refresh(self, raw_orders: DataFrame, raw_customers: DataFrame, raw_products: DataFrame,
                run_id: str | None = None) -> str:
        """Rebuild every layer from the three feeds and publish the run; returns the run id.

        Fails if another run is published or withdrawn meanwhile, as that one may have seen newer feeds.
        """
        started = dt.datetime.now(dt.timezone.utc)
        run_id = run_id or started.strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
        events: list[tuple] = []
        try:
            before = self._last_step()
            self._build(raw_orders, raw_customers, raw_products, run_id)
            events = [("written", layer, name, self.table(layer, name, run_id).count())
                      for layer, names in TABLES.items() for name in names]
            self._log(run_id, started, events)
            self._switch(before, run_id, before, started)
        except Exception:
            self._log(run_id, started, [*events, ("failed", None, None, None)])
            raise
        return run_id

    def _last_step(self) -> int:
        """The number of the last step; a new warehouse begins with one that publishes no run."""
        if self.steps.last() is None:
            try:
                self.steps.take(0, {"run_id": None})
            except StepTaken:
                pass
        return self.steps.last()

    def _switch(self, last: int, run_id: str, before: int, started: dt.datetime) -> None:
        """Let all published names stand for the tables of `run_id`; `before` is the step to go back to."""
        self.attach(run_id)
        now = dt.datetime.now(dt.timezone.utc)
        try:
            self.steps.take(last + 1, {"run_id": run_id, "before": before, "run": _micros(started),
                                       "published": _micros(now)})
        except StepTaken as taken:
            raise RefreshFailed("another run was published or withdrawn meanwhile") from taken

    def attach(self, run_id: str | None = None) -> None:
        """Make the published names known to the session's catalog, which may not outlive the session."""
        run_id, chain, step = run_id or self.current_run(), [], self.steps.latest()
        while step and step["run_id"] and len(chain) <= 2 * KEPT_RUNS:
            chain.append(step["run_id"])
            step = self.steps.read(step["before"])
        folder = f"{self.run_folder(run_id)}/consumption"
        tables = {WIDE_TABLE if name == "fact_wide" else name: f"{folder}/{name}" for name in TABLES["consumption"]}
        self.names.offer(run_id, tables, retired=[run for run in chain[KEPT_RUNS:] if run not in [run_id, *chain[:KEPT_RUNS]]])

    def withdraw(self) -> str:
        """Take back the published run: every published name returns to the run before it, whose id is returned.

        Fails without an earlier run, and then changes nothing.  Nothing is rebuilt.
        """
        latest = self.steps.latest()
        earlier = latest and latest["run_id"] and self.steps.read(latest["before"])
        if not earlier or not earlier["run_id"]:
            raise RefreshFailed("there is no earlier run to return to")
        started = dt.datetime.fromtimestamp(earlier["run"] / 1_000_000, dt.timezone.utc)
        self._switch(int(latest["step"]), earlier["run_id"], earlier["before"], started)
        return earlier["run_id"]

    def _log(self, run_id: str, started: dt.datetime, events: list[tuple]) -> None:
        """Write the entries of a run: its number is its start in microseconds, entries are numbered within it."""
        number, now = _micros(started), dt.datetime.now(dt.timezone.utc)
        rows = [(number * 100, number, started, "started", None, None, None)]
        rows += [(number * 100 + i, number, now, *event) for i, event in enumerate(events, 1)]
        self.spark.createDataFrame(rows, REFRESH_LOG).coalesce(1).write.mode("overwrite").parquet(
            f"{self.folder}/refresh_log/run={run_id}")

    def log(self) -> DataFrame:
        """The log entries of all runs, with `run`: the id of the run."""
        written = self.spark.read.parquet(f"{self.folder}/refresh_log")
        step = F.from_json("value", "run_id string, run long, published long")
        steps = self.spark.read.text(self.steps.folder).select(step.alias("s")).where("s.run_id is not null").select("s.*")
        published = steps.select(
            (F.col("published") * 100 + 99).alias("entry_id"), F.col("run").alias("run_id"),
            F.timestamp_micros("published").alias("logged_at"), F.lit("published").alias("event"),
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in REFRESH_LOG.fields[4:]], F.col("run_id").alias("run"))
        return written.withColumn("run", F.col("run").cast("string")).unionByName(published)

    def refresh_from_csv(self, orders: str | list[str], customers: str | list[str], products: str | list[str],
                         run_id: str | None = None) -> str:
        """`refresh` from the paths of each feed's CSV files."""
        return self.refresh(read_csv_files(self.spark, orders, RAW_ORDER_COLUMNS),
                            read_csv_files(self.spark, customers, RAW_CUSTOMER_COLUMNS),
                            read_csv_files(self.spark, products, RAW_PRODUCT_COLUMNS), run_id)

    def _build(self, raw_orders: DataFrame, raw_customers: DataFrame, raw_products: DataFrame, run_id: str) -> None:
        _gate(quality.repeated_dimension_keys(raw_customers, raw_products), "repeated or NULL dimension keys")

        raw_o, raw_c, raw_p = together(
            lambda: self._write(raw_orders.select(*RAW_ORDER_COLUMNS), run_id, "raw", "orders"),
            lambda: self._write(raw_customers.select(*RAW_CUSTOMER_COLUMNS), run_id, "raw", "customers"),
            lambda: self._write(raw_products.select(*RAW_PRODUCT_COLUMNS), run_id, "raw", "products"),
        )

        orders, customers, products, *_ = together(
            lambda: self._write(stage_orders(raw_o), run_id, "staging", "orders"),
            lambda: self._write(stage_customers(raw_c, check_keys=False), run_id, "staging", "customers"),
            lambda: self._write(stage_products(raw_p, check_keys=False), run_id, "staging", "products"),
            lambda: self._write(quality.quarantined_orders(raw_o), run_id, "staging", "quarantine_orders"),
            lambda: self._write(quality.quarantined_customers(raw_c), run_id, "staging", "quarantine_customers"),
            lambda: self._write(quality.quarantined_products(raw_p), run_id, "staging", "quarantine_products"),
        )
        together(
            *[(lambda n=name, d=df: _gate(_null_rows(d, REQUIRED[n]), f"NULL in required column of staged {n}"))
              for name, df in [("orders", orders), ("customers", customers), ("products", products)]],
            lambda: _gate(quality.repeated_keys(orders, "order_id", "staged orders"), "repeated staged order_id"),
        )

        calendar, dim_c, dim_p = together(
            lambda: self._write(star_ops.dim_date(orders), run_id, "consumption", "dim_date"),
            lambda: self._write(star_ops.dim_customer(customers), run_id, "consumption", "dim_customer"),
            lambda: self._write(star_ops.dim_product(products), run_id, "consumption", "dim_product"),
        )
        wide = self._write(star_ops.fact_wide(orders, dim_c, dim_p), run_id, "consumption", "fact_wide")
        fact = self._write(star_ops.fact_of_wide(wide), run_id, "consumption", "fact_orders")
        together(
            lambda: _gate(star_ops.missing_foreign_keys(fact, dim_c, "customer_id"),
                          "fact customer_id not in dim_customer"),
            lambda: _gate(star_ops.missing_foreign_keys(fact, dim_p, "sku"), "fact sku not in dim_product"),
            lambda: _gate(star_ops.missing_foreign_keys(fact, calendar, "date_id"), "fact date_id not in dim_date"),
        )


def _micros(moment: dt.datetime) -> int:
    return int(moment.timestamp() * 1_000_000)
