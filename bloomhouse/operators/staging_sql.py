"""Expected-result SQL (DuckDB dialect) for staging and the star schema, used to test the Spark jobs.

The statements read the raw feeds as tables named raw_orders, raw_customers and
raw_products, and state the same rules as the DataFrame code independently:
ranking with a window instead of an aggregate, integer arithmetic for ratios.
"""


def cents(expr: str) -> str:
    """An exact decimal amount with two places as an integer number of cents."""
    return f"CAST(({expr}) * 100 AS HUGEINT)"


def half_up(num: str, den: str, mult: int) -> str:
    """round_half_away_from_zero(mult * num / den) / 100 as DECIMAL(38,2); num and den are integers."""
    n, d = f"CAST({num} AS HUGEINT)", f"CAST({den} AS HUGEINT)"
    q = f"(sign({n}) * sign({d}) * ((2 * abs({n}) * {mult} + abs({d})) // (2 * nullif(abs({d}), 0))))"
    return f"CAST(CAST({q} AS DECIMAL(35,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2))"


INT_TEXT = "'^ *[+-]?[0-9]+ *$'"
NON_POSITIVE = "'^ *(-[0-9]+|[+]?0+) *$'"
PLAIN_DECIMAL = "'^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$'"
DATE_SHAPE = "'^[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])'"
ISO_DATE_TIME = "'^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$'"


def money(col: str) -> str:
    """Plain decimal text rounded half away from zero to two places, NULL unless it fits DECIMAL(12,2)."""
    r = f"round(try_cast({col} AS DECIMAL(38,18)), 2)"
    return (f"CASE WHEN regexp_matches({col}, {PLAIN_DECIMAL}) AND abs({r}) < 10000000000 "
            f"THEN CAST({r} AS DECIMAL(12,2)) END")


def int_text(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, {INT_TEXT}) THEN try_cast(trim({col}, ' ') AS INTEGER) END"


def iso_date(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, {ISO_DATE_TIME}) THEN try_cast(substr({col}, 1, 10) AS DATE) END"


def filter_rule(prefix: str = "") -> str:
    p = prefix
    return f"""CASE
      WHEN {p}unit_price IS NULL OR {p}unit_price = '' THEN 'blank_price'
      WHEN coalesce(regexp_matches({p}quantity, {NON_POSITIVE}), false) THEN 'quantity_not_positive'
      WHEN NOT coalesce(regexp_matches({p}order_date, {DATE_SHAPE}), false) THEN 'bad_date_shape'
    END"""


CLASSIFIED_ORDERS = f"""
classified_orders AS (
  SELECT order_id, customer_id, sku, quantity, unit_price, order_date, channel,
    {filter_rule()} AS rule,
    {int_text('quantity')} AS q,
    {money('unit_price')} AS p,
    {iso_date('order_date')} AS d,
    lower(trim(channel, ' ')) AS ch
  FROM raw_orders
),
typed_orders AS (
  SELECT *,
    CASE WHEN rule IS NULL THEN CASE
      WHEN q IS NULL THEN 'quantity'
      WHEN p IS NULL THEN 'unit_price'
      WHEN d IS NULL THEN 'order_date'
      WHEN customer_id IS NULL OR sku IS NULL OR channel IS NULL THEN 'missing_value'
    END END AS reason
  FROM classified_orders
),
ranked_orders AS (
  SELECT *, row_number() OVER (PARTITION BY order_id
      ORDER BY d DESC, customer_id, sku, q, p, ch, quantity, unit_price, order_date, channel) AS rn
  FROM typed_orders WHERE rule IS NULL AND reason IS NULL
)"""

STAGED_ORDERS = """
staged_orders AS (
  SELECT order_id, customer_id, sku, q AS quantity, p AS unit_price, d AS order_date, ch AS channel,
         CAST(q * p AS DECIMAL(14,2)) AS revenue
  FROM ranked_orders WHERE rn = 1
)"""

STAGED_CUSTOMERS = f"""
staged_customers AS (
  SELECT customer_id, name,
         coalesce(nullif(trim(country, ' '), ''), 'Unknown') AS country,
         coalesce(nullif(trim(segment, ' '), ''), 'Unknown') AS segment,
         {iso_date('created_at')} AS created_at
  FROM raw_customers
  WHERE customer_id IS NOT NULL AND name IS NOT NULL AND {iso_date('created_at')} IS NOT NULL
)"""

STAGED_PRODUCTS = f"""
staged_products AS (
  SELECT sku, coalesce(nullif(trim(category, ' '), ''), 'Uncategorized') AS category,
         {money('cost')} AS cost,
         coalesce(lower(trim(active, ' ')) = 'true', false) AS active
  FROM raw_products
  WHERE sku IS NOT NULL AND {money('cost')} IS NOT NULL
)"""

FACT = """
fact AS (
  SELECT o.order_id, o.customer_id, o.sku, o.order_date AS date_id, o.quantity, o.unit_price, o.revenue,
         CAST(p.cost * o.quantity AS DECIMAL(14,2)) AS cost,
         CAST(o.revenue - CAST(p.cost * o.quantity AS DECIMAL(14,2)) AS DECIMAL(14,2)) AS margin,
         o.channel
  FROM staged_orders o JOIN staged_products p ON o.sku = p.sku
  WHERE o.customer_id IN (SELECT customer_id FROM staged_customers)
),
cal_fact AS (
  SELECT *, CAST(year(date_id) AS SMALLINT) AS year, CAST(quarter(date_id) AS SMALLINT) AS quarter,
         CAST(month(date_id) AS SMALLINT) AS month, monthname(date_id) AS month_name,
         CAST(week(date_id) AS SMALLINT) AS week, dayname(date_id) AS weekday
  FROM fact
)"""

STAR = "WITH " + ",".join([CLASSIFIED_ORDERS, STAGED_ORDERS, STAGED_CUSTOMERS, STAGED_PRODUCTS, FACT]) + "\n"
STAGING = "WITH " + ",".join([CLASSIFIED_ORDERS, STAGED_ORDERS]) + "\n"

STAGE_ORDERS_SQL = STAGING + "SELECT * FROM staged_orders"
STAGE_CUSTOMERS_SQL = "WITH " + STAGED_CUSTOMERS + "\nSELECT * FROM staged_customers"
STAGE_PRODUCTS_SQL = "WITH " + STAGED_PRODUCTS + "\nSELECT * FROM staged_products"
DIM_CUSTOMER_SQL = STAGE_CUSTOMERS_SQL
DIM_PRODUCT_SQL = STAGE_PRODUCTS_SQL
FACT_ORDERS_SQL = STAR + "SELECT order_id, customer_id, sku, date_id, quantity, unit_price, revenue, cost, margin, channel FROM fact"

DATE_BOUNDS_SQL = STAGING + "SELECT min(order_date) AS first_date, max(order_date) AS last_date FROM staged_orders"

DIM_DATE_SQL = STAGING + """
SELECT CAST(g.d AS DATE) AS date_id, CAST(year(g.d) AS SMALLINT) AS year, CAST(quarter(g.d) AS SMALLINT) AS quarter,
       CAST(month(g.d) AS SMALLINT) AS month, monthname(g.d) AS month_name, CAST(week(g.d) AS SMALLINT) AS week,
       CAST(day(g.d) AS SMALLINT) AS day, dayname(g.d) AS weekday
FROM (SELECT min(order_date) AS lo, max(order_date) AS hi FROM staged_orders) b,
     LATERAL (SELECT unnest(generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY)) AS d) g
WHERE b.lo IS NOT NULL"""

ORPHAN_ORDERS_SQL = STAR + """
SELECT o.order_id, o.customer_id, o.sku,
       o.customer_id IN (SELECT customer_id FROM staged_customers) AS customer_known,
       o.sku IN (SELECT sku FROM staged_products) AS sku_known
FROM staged_orders o
WHERE NOT (o.customer_id IN (SELECT customer_id FROM staged_customers))
   OR NOT (o.sku IN (SELECT sku FROM staged_products))"""

RECOVERABLE_ORDERS_SQL = STAR.rstrip() + """,
like_customers AS (SELECT lower(trim(customer_id, ' ')) AS plain, min(customer_id) AS id FROM staged_customers
                   GROUP BY 1 HAVING count(*) = 1 AND plain <> ''),
like_products AS (SELECT lower(trim(sku, ' ')) AS plain, min(sku) AS id FROM staged_products
                  GROUP BY 1 HAVING count(*) = 1 AND plain <> ''),
matched AS (
  SELECT o.*, coalesce(c.customer_id, lc.id) AS matched_customer_id, coalesce(p.sku, lp.id) AS matched_sku
  FROM staged_orders o
  LEFT JOIN staged_customers c ON o.customer_id = c.customer_id LEFT JOIN staged_products p ON o.sku = p.sku
  LEFT JOIN like_customers lc ON lower(trim(o.customer_id, ' ')) = lc.plain
  LEFT JOIN like_products lp ON lower(trim(o.sku, ' ')) = lp.plain
  WHERE c.customer_id IS NULL OR p.sku IS NULL)
SELECT m.order_id, m.customer_id, m.sku, m.matched_customer_id, m.matched_sku, m.revenue,
       CAST(m.revenue - p.cost * m.quantity AS DECIMAL(14,2)) AS margin
FROM matched m JOIN staged_products p ON m.matched_sku = p.sku WHERE m.matched_customer_id IS NOT NULL"""

FACT_WIDE_SQL = STAR + """
SELECT f.order_id, f.date_id AS order_date, f.year, f.quarter, f.month, f.month_name, f.channel, f.quantity,
       f.unit_price, f.revenue, f.cost, f.margin, f.customer_id, c.name AS customer_name, c.country, c.segment,
       f.sku, p.category, p.cost AS product_cost, p.active AS product_active
FROM cal_fact f JOIN staged_customers c ON f.customer_id = c.customer_id JOIN staged_products p ON f.sku = p.sku"""

WIDE_COLUMNS = """order_id, order_date, year, quarter, month, month_name, channel, quantity, unit_price, revenue, cost, margin,
       customer_id, customer_name, country, segment, sku, category, product_cost, product_active"""

ALL_SALES_WIDE_SQL = FACT_WIDE_SQL.replace("\nSELECT f.order_id", ",\nwide AS (\nSELECT f.order_id") + f""")
SELECT 'warehouse' AS source, {WIDE_COLUMNS} FROM wide
UNION ALL
SELECT 'intake', i.order_id, i.order_date, CAST(year(i.order_date) AS SMALLINT), CAST(quarter(i.order_date) AS SMALLINT),
       CAST(month(i.order_date) AS SMALLINT), monthname(i.order_date), i.channel, i.quantity, i.unit_price,
       i.quantity * i.unit_price, i.quantity * p.cost, i.quantity * i.unit_price - i.quantity * p.cost,
       i.customer_id, c.name, c.country, c.segment, i.sku, p.category, p.cost, p.active
FROM intake_orders i JOIN staged_customers c ON i.customer_id = c.customer_id JOIN staged_products p ON i.sku = p.sku"""
