"""The star schema built from the three raw feeds, as lazy DataFrames.

`build_star` wires staging, dimensions and the fact together without running
anything except the dimension key checks; every report then plans from here and
Catalyst prunes what a report does not use.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from bloomhouse.operators import star as star_ops
from bloomhouse.operators.staging import stage_customers, stage_orders, stage_products


@dataclass
class Star:
    """Staged tables and the star built on them."""

    orders: DataFrame
    customers: DataFrame
    products: DataFrame

    @property
    def fact(self) -> DataFrame:
        return star_ops.fact_orders(self.orders, self.customers, self.products)

    @property
    def sales(self) -> DataFrame:
        """Orders of known customers without their costs, for reports that add up each product's orders first."""
        known = self.orders.join(self.customers.select("customer_id"), "customer_id", "left_semi")
        return known.withColumnRenamed("order_date", "date_id")

    @property
    def calendar(self) -> DataFrame:
        return star_ops.dim_date(self.orders)

    @property
    def dim_customer(self) -> DataFrame:
        return star_ops.dim_customer(self.customers)

    @property
    def dim_product(self) -> DataFrame:
        return star_ops.dim_product(self.products)

    @property
    def wide(self) -> DataFrame:
        return star_ops.fact_wide(self.orders, self.customers, self.products)

    @property
    def orphans(self) -> DataFrame:
        return star_ops.orphan_orders(self.orders, self.customers, self.products)


def build_star(raw_orders: DataFrame, raw_customers: DataFrame, raw_products: DataFrame,
               check_keys: bool = True) -> Star:
    """Stage the three raw feeds; a repeated customer_id or sku raises before anything is returned."""
    return Star(
        orders=stage_orders(raw_orders),
        customers=stage_customers(raw_customers, check_keys),
        products=stage_products(raw_products, check_keys),
    )
