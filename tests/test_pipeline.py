import pytest
from bloomhouse.plans.pipeline import RefreshFailed, Warehouse
from bloomhouse.workspace import new_run_folder
from tests.fixtures import ORDERS, raw_feeds


def published(spark):
    """Rows that each published name has, and the product categories that the wide table shows."""
    names = ["fact_orders", "dim_date", "dim_customer", "dim_product", "sales_wide"]
    return [spark.table(f"bloomhouse.{n}").count() for n in names], {
        r.category for r in spark.table("bloomhouse.sales_wide").select("category").distinct().collect()}


def test_withdrawing_returns_all_names_to_the_run_before(spark):
    warehouse = Warehouse(spark, new_run_folder(spark, "test-withdraw"))
    with pytest.raises(RefreshFailed):
        warehouse.withdraw()
    warehouse.refresh(*raw_feeds(spark), run_id="one")
    one = published(spark)
    warehouse.refresh(*raw_feeds(spark, orders=ORDERS[:4], products=[("K1", "Luxury", "1.00", "True"), ("K2", "", "1.00", "yes")]),
                      run_id="two")
    two = published(spark)
    assert two != one
    warehouse.refresh(*raw_feeds(spark, orders=ORDERS[:1]), run_id="three")
    assert warehouse.withdraw() == "two" and published(spark) == two
    assert warehouse.withdraw() == "one" and published(spark) == one
    with pytest.raises(RefreshFailed):
        warehouse.withdraw()
    assert warehouse.current_run() == "one" and published(spark) == one
    warehouse.refresh(*raw_feeds(spark), run_id="four")
    assert warehouse.withdraw() == "one"


def test_a_refresh_does_not_replace_a_run_published_meanwhile(spark, monkeypatch):
    warehouse = Warehouse(spark, new_run_folder(spark, "test-meanwhile"))
    build = Warehouse._build

    def slow_build(self, *args):
        build(self, *args)
        monkeypatch.setattr(Warehouse, "_build", build)
        Warehouse(spark, self.folder).refresh(*raw_feeds(spark), run_id="quick")

    monkeypatch.setattr(Warehouse, "_build", slow_build)
    with pytest.raises(RefreshFailed, match="meanwhile"):
        warehouse.refresh(*raw_feeds(spark), run_id="slow")
    assert warehouse.current_run() == "quick"
