"""Expected-result SQL (DuckDB dialect) for the data-quality reports, used to test the Spark jobs."""

from bloomhouse.operators.staging_sql import (
    CLASSIFIED_ORDERS,

    STAR,
    STAGING,
    int_text,
    iso_date,
    money,
)
from bloomhouse.schemas import RAW_CUSTOMER_COLUMNS, RAW_ORDER_COLUMNS, RAW_PRODUCT_COLUMNS

RAW = ", ".join(RAW_ORDER_COLUMNS)
TYPED = "WITH " + CLASSIFIED_ORDERS + "\n"

FILTERED_ORDERS_SQL = TYPED + f"SELECT {RAW}, rule FROM typed_orders WHERE rule IS NOT NULL"

QUARANTINED_ORDERS_SQL = TYPED + f"SELECT {RAW}, reason FROM typed_orders WHERE rule IS NULL AND reason IS NOT NULL"

SUPERSEDED_ORDERS_SQL = TYPED + f"""
SELECT {", ".join("r." + c for c in RAW_ORDER_COLUMNS)}, k.d AS kept_date
FROM ranked_orders r JOIN ranked_orders k ON k.order_id IS NOT DISTINCT FROM r.order_id AND k.rn = 1
WHERE r.rn > 1"""

ORDER_VERSION_HISTORY_SQL = STAGING + f""",
per_row AS (SELECT {RAW}, count(*) AS n FROM raw_orders GROUP BY ALL),
per_id AS (SELECT order_id, CAST(sum(n) AS BIGINT) AS versions, count(*) AS distinct_rows
           FROM per_row GROUP BY order_id HAVING sum(n) >= 2)
SELECT p.order_id, p.versions, p.distinct_rows, s.order_date AS kept_date
FROM per_id p LEFT JOIN staged_orders s ON s.order_id = p.order_id"""

REPEATED_DIMENSION_KEYS_SQL = """
SELECT 'raw_customers' AS table_name, customer_id AS key_value, count(*) AS rows
FROM raw_customers GROUP BY customer_id HAVING count(*) > 1 OR customer_id IS NULL
UNION ALL
SELECT 'raw_products', sku, count(*) FROM raw_products GROUP BY sku HAVING count(*) > 1 OR sku IS NULL"""


def _null_counts(table: str, columns: list[str]) -> list[str]:
    return [f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows "
            f"FROM {table}" for c in columns]


NOT_NULL_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    _null_counts("raw_orders", RAW_ORDER_COLUMNS) + _null_counts("raw_customers", RAW_CUSTOMER_COLUMNS)
    + _null_counts("raw_products", RAW_PRODUCT_COLUMNS))

UNCASTABLE_VALUES_SQL = f"""
SELECT 'raw_orders' AS table_name, 'quantity' AS column_name, order_id AS row_key, quantity AS value
FROM raw_orders WHERE quantity IS NOT NULL AND {int_text('quantity')} IS NULL
UNION ALL
SELECT 'raw_orders', 'unit_price', order_id, unit_price
FROM raw_orders WHERE unit_price IS NOT NULL AND unit_price <> '' AND {money('unit_price')} IS NULL
UNION ALL
SELECT 'raw_orders', 'order_date', order_id, order_date
FROM raw_orders WHERE order_date IS NOT NULL AND {iso_date('order_date')} IS NULL
UNION ALL
SELECT 'raw_customers', 'created_at', customer_id, created_at
FROM raw_customers WHERE created_at IS NOT NULL AND {iso_date('created_at')} IS NULL
UNION ALL
SELECT 'raw_products', 'cost', sku, cost FROM raw_products WHERE cost IS NOT NULL AND {money('cost')} IS NULL"""

CHANNEL_VALUE_AUDIT_SQL = """
SELECT channel AS raw_value, lower(trim(channel, ' ')) AS normalized, count(*) AS rows,
       coalesce(lower(trim(channel, ' ')) IN ('retail', 'ecommerce', 'wholesale', 'export'), false) AS known
FROM raw_orders GROUP BY channel"""

_STAGED_CUSTOMER = f"(customer_id IS NOT NULL AND name IS NOT NULL AND {iso_date('created_at')} IS NOT NULL)"
_STAGED_PRODUCT = f"(sku IS NOT NULL AND {money('cost')} IS NOT NULL)"

CLEANING_REPORT_SQL = TYPED + f"""
SELECT 'blank_price' AS rule, count(*) FILTER (WHERE unit_price IS NULL OR unit_price = '') AS rows FROM raw_orders
UNION ALL SELECT 'quantity_not_positive',
  count(*) FILTER (WHERE coalesce(regexp_matches(quantity, '^ *(-[0-9]+|[+]?0+) *$'), false)) FROM raw_orders
UNION ALL SELECT 'bad_date_shape', count(*) FILTER (WHERE NOT coalesce(regexp_matches(order_date,
  '^[0-9]{{4}}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])'), false)) FROM raw_orders
UNION ALL SELECT 'quarantined', count(*) FILTER (WHERE rule IS NULL AND reason IS NOT NULL) FROM typed_orders
UNION ALL SELECT 'superseded', count(*) FILTER (WHERE rn > 1) FROM ranked_orders
UNION ALL SELECT 'imputed_country', count(*) FILTER (WHERE {_STAGED_CUSTOMER} AND nullif(trim(country, ' '), '') IS NULL)
  FROM raw_customers
UNION ALL SELECT 'imputed_segment', count(*) FILTER (WHERE {_STAGED_CUSTOMER} AND nullif(trim(segment, ' '), '') IS NULL)
  FROM raw_customers
UNION ALL SELECT 'quarantined_customers', count(*) FILTER (WHERE NOT {_STAGED_CUSTOMER}) FROM raw_customers
UNION ALL SELECT 'imputed_category', count(*) FILTER (WHERE {_STAGED_PRODUCT} AND nullif(trim(category, ' '), '') IS NULL)
  FROM raw_products
UNION ALL SELECT 'quarantined_products', count(*) FILTER (WHERE NOT {_STAGED_PRODUCT}) FROM raw_products"""

ORDER_FLOW_RECONCILIATION_SQL = STAR + """
SELECT (SELECT count(*) FROM raw_orders) AS raw_rows,
       (SELECT count(*) FROM typed_orders WHERE rule IS NOT NULL) AS filtered,
       (SELECT count(*) FROM typed_orders WHERE rule IS NULL AND reason IS NOT NULL) AS quarantined,
       (SELECT count(*) FROM ranked_orders WHERE rn > 1) AS superseded,
       (SELECT count(*) FROM staged_orders) AS staged,
       (SELECT count(*) FROM staged_orders) - (SELECT count(*) FROM fact) AS orphaned,
       (SELECT count(*) FROM fact) AS fact"""


QUARANTINED_CUSTOMERS_SQL = f"""
SELECT customer_id, name, country, segment, created_at,
       CASE WHEN customer_id IS NULL THEN 'customer_id' WHEN name IS NULL THEN 'name' ELSE 'created_at' END AS reason
FROM raw_customers WHERE NOT {_STAGED_CUSTOMER}"""

QUARANTINED_PRODUCTS_SQL = f"""
SELECT sku, category, cost, active, CASE WHEN sku IS NULL THEN 'sku' ELSE 'cost' END AS reason
FROM raw_products WHERE NOT {_STAGED_PRODUCT}"""
