"""Expected-result SQL (DuckDB dialect) for the sales reports, used to test the Spark jobs.

Each statement builds the star from the raw feeds (see staging_sql) and states
the report over it; ratios use exact integer arithmetic on cents.
"""

from bloomhouse.operators.staging_sql import STAR, half_up

REV = "sum(CAST(revenue * 100 AS BIGINT))"
MAR = "sum(CAST(margin * 100 AS BIGINT))"
MEASURES = "CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, CAST(sum(margin) AS DECIMAL(38,2)) AS margin, count(*) AS order_count"

KPI_TOTALS_SQL = STAR + f"""
SELECT CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, CAST(sum(margin) AS DECIMAL(38,2)) AS margin,
       count(*) AS order_count, {half_up(REV, 'count(*)', 1)} AS avg_ticket
FROM fact"""

SALES_BY_MONTH_SQL = STAR + f"""
SELECT year, month, month_name, {MEASURES} FROM cal_fact GROUP BY year, month, month_name ORDER BY year, month"""

SALES_BY_QUARTER_SQL = STAR + f"SELECT year, quarter, {MEASURES} FROM cal_fact GROUP BY year, quarter ORDER BY 1, 2"

SALES_BY_ISO_WEEK_SQL = STAR + f"SELECT year, week, {MEASURES} FROM cal_fact GROUP BY year, week ORDER BY 1, 2"

SALES_BY_YEAR_SQL = STAR + f"""
SELECT year, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, CAST(sum(margin) AS DECIMAL(38,2)) AS margin,
       count(*) AS order_count, {half_up(MAR, REV, 10000)} AS margin_pct
FROM cal_fact GROUP BY year ORDER BY year"""

SALES_BY_WEEKDAY_SQL = STAR + f"""
SELECT weekday, {MEASURES}, {half_up(REV, 'count(*)', 1)} AS avg_ticket FROM cal_fact GROUP BY weekday"""

SALES_BY_CHANNEL_SQL = STAR + f"""
SELECT channel, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, count(*) AS order_count,
       {half_up(REV, f'sum({REV}) OVER ()', 10000)} AS revenue_pct
FROM fact GROUP BY channel ORDER BY revenue DESC, channel"""

AVG_TICKET_BY_CHANNEL_SQL = STAR + f"""
SELECT channel, count(*) AS order_count, {half_up(REV, 'count(*)', 1)} AS avg_ticket,
       CAST({half_up('sum(quantity)', 'count(*)', 100)} AS DECIMAL(18,2)) AS avg_units
FROM fact GROUP BY channel"""

MONTHLY_SALES_BY_CHANNEL_SQL = STAR + f"""
SELECT year, month, channel, {MEASURES} FROM cal_fact GROUP BY year, month, channel"""

CHANNEL_SHARE_BY_MONTH_SQL = STAR + f"""
SELECT year, month, channel, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
       {half_up(REV, f'sum({REV}) OVER (PARTITION BY year, month)', 10000)} AS revenue_pct
FROM cal_fact GROUP BY year, month, channel"""

MARGIN_BY_CATEGORY_SQL = STAR + f"""
SELECT p.category, CAST(sum(f.revenue) AS DECIMAL(38,2)) AS revenue, CAST(sum(f.margin) AS DECIMAL(38,2)) AS margin,
       {half_up('sum(CAST(f.margin * 100 AS BIGINT))', 'sum(CAST(f.revenue * 100 AS BIGINT))', 10000)} AS margin_pct
FROM fact f JOIN staged_products p ON f.sku = p.sku GROUP BY p.category ORDER BY margin DESC, category"""

MONTHLY_MARGIN_BY_CATEGORY_SQL = STAR + f"""
SELECT f.year, f.month, p.category, CAST(sum(f.revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(f.margin) AS DECIMAL(38,2)) AS margin,
       {half_up('sum(CAST(f.margin * 100 AS BIGINT))', 'sum(CAST(f.revenue * 100 AS BIGINT))', 10000)} AS margin_pct
FROM cal_fact f JOIN staged_products p ON f.sku = p.sku GROUP BY f.year, f.month, p.category"""

SALES_BY_PRODUCT_SQL = STAR + """
SELECT f.sku, p.category, CAST(sum(f.quantity) AS BIGINT) AS units, CAST(sum(f.revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(f.margin) AS DECIMAL(38,2)) AS margin
FROM fact f JOIN staged_products p ON f.sku = p.sku GROUP BY f.sku, p.category"""

TOP_PRODUCTS_SQL = SALES_BY_PRODUCT_SQL + "\nORDER BY revenue DESC, sku LIMIT 10"

SALES_BY_CUSTOMER_SQL = STAR + """
SELECT f.customer_id, c.name, c.country, c.segment, CAST(sum(f.revenue) AS DECIMAL(38,2)) AS revenue,
       count(*) AS order_count
FROM fact f JOIN staged_customers c ON f.customer_id = c.customer_id
GROUP BY f.customer_id, c.name, c.country, c.segment"""

TOP_CUSTOMERS_SQL = SALES_BY_CUSTOMER_SQL + "\nORDER BY revenue DESC, customer_id LIMIT 10"


def _by_customer_attribute(attr: str) -> str:
    return STAR + f"""
SELECT c.{attr}, CAST(sum(f.revenue) AS DECIMAL(38,2)) AS revenue, CAST(sum(f.margin) AS DECIMAL(38,2)) AS margin,
       count(*) AS order_count, count(DISTINCT f.customer_id) AS customers
FROM fact f JOIN staged_customers c ON f.customer_id = c.customer_id GROUP BY c.{attr}"""


SALES_BY_COUNTRY_SQL = _by_customer_attribute("country")
SALES_BY_SEGMENT_SQL = _by_customer_attribute("segment")

ACTIVE_PRODUCT_SALES_SQL = STAR + """
SELECT p.active, count(DISTINCT f.sku) AS products, CAST(sum(f.quantity) AS BIGINT) AS units,
       CAST(sum(f.revenue) AS DECIMAL(38,2)) AS revenue, CAST(sum(f.margin) AS DECIMAL(38,2)) AS margin,
       count(*) AS order_count
FROM fact f JOIN staged_products p ON f.sku = p.sku GROUP BY p.active"""

DAILY_SALES_CALENDAR_SQL = STAR + """,
days AS (
  SELECT CAST(g.d AS DATE) AS date_id
  FROM (SELECT min(order_date) AS lo, max(order_date) AS hi FROM staged_orders) b,
       LATERAL (SELECT unnest(generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY)) AS d) g
  WHERE b.lo IS NOT NULL
)
SELECT d.date_id, dayname(d.date_id) AS weekday,
       CAST(coalesce(sum(f.revenue), 0) AS DECIMAL(38,2)) AS revenue,
       CAST(coalesce(sum(f.margin), 0) AS DECIMAL(38,2)) AS margin,
       count(f.order_id) AS order_count
FROM days d LEFT JOIN fact f ON f.date_id = d.date_id GROUP BY d.date_id ORDER BY d.date_id"""

TOP_PRODUCTS_PER_CATEGORY_SQL = STAR + """,
per AS (
  SELECT p.category, f.sku, CAST(sum(f.quantity) AS BIGINT) AS units, CAST(sum(f.revenue) AS DECIMAL(38,2)) AS revenue,
         CAST(sum(f.margin) AS DECIMAL(38,2)) AS margin
  FROM fact f JOIN staged_products p ON f.sku = p.sku GROUP BY p.category, f.sku
)
SELECT category, CAST(rank AS INTEGER) AS rank, sku, units, revenue, margin FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC, sku) AS rank FROM per
) WHERE rank <= 10"""

TOP_CUSTOMERS_PER_COUNTRY_SQL = STAR + """,
per AS (
  SELECT c.country, f.customer_id, c.name, CAST(sum(f.revenue) AS DECIMAL(38,2)) AS revenue, count(*) AS order_count
  FROM fact f JOIN staged_customers c ON f.customer_id = c.customer_id GROUP BY c.country, f.customer_id, c.name
)
SELECT country, CAST(rank AS INTEGER) AS rank, customer_id, name, revenue, order_count FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY revenue DESC, customer_id) AS rank FROM per
) WHERE rank <= 10"""

CUSTOMER_ORDER_SPAN_SQL = STAR + f"""
SELECT customer_id, min(date_id) AS first_order, max(date_id) AS last_order, count(*) AS order_count,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, {half_up(REV, 'count(*)', 1)} AS avg_ticket,
       CAST(max(date_id) - min(date_id) AS INTEGER) AS active_days
FROM fact GROUP BY customer_id"""

CUSTOMERS_WITHOUT_ORDERS_SQL = STAR + """
SELECT * FROM staged_customers WHERE customer_id NOT IN (SELECT customer_id FROM fact)"""

PRODUCTS_WITHOUT_SALES_SQL = STAR + """
SELECT * FROM staged_products WHERE sku NOT IN (SELECT sku FROM fact)"""

SIGNUP_COHORT_REVENUE_SQL = STAR + """
SELECT CAST(date_trunc('month', c.created_at) AS DATE) AS cohort, CAST(date_trunc('month', f.date_id) AS DATE) AS order_month,
       count(DISTINCT f.customer_id) AS customers, CAST(sum(f.revenue) AS DECIMAL(38,2)) AS revenue, count(*) AS order_count
FROM fact f JOIN staged_customers c ON f.customer_id = c.customer_id GROUP BY 1, 2"""

REPEAT_CUSTOMER_SHARE_SQL = STAR + f"""
SELECT year, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       CAST({half_up('count(*) FILTER (WHERE n >= 2)', 'count(*)', 10000)} AS DECIMAL(5,2)) AS repeat_pct
FROM (SELECT year, customer_id, count(*) AS n FROM cal_fact GROUP BY year, customer_id) GROUP BY year"""

NEGATIVE_MARGIN_ORDERS_SQL = STAR + """
SELECT f.order_id, f.date_id, f.customer_id, f.sku, f.channel, f.revenue, f.cost, f.margin, p.cost AS product_cost
FROM fact f JOIN staged_products p ON f.sku = p.sku WHERE f.margin < 0"""

REVENUE_YEAR_OVER_YEAR_SQL = STAR + f""",
m AS (SELECT year, month, {REV} AS rc FROM cal_fact GROUP BY year, month)
SELECT a.year, a.month, CAST(CAST(a.rc AS DECIMAL(36,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) AS revenue,
       CAST(CAST(b.rc AS DECIMAL(36,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) AS prev_revenue,
       {half_up('a.rc - b.rc', 'b.rc', 10000)} AS growth_pct
FROM m a LEFT JOIN m b ON b.year = a.year - 1 AND b.month = a.month"""

CUMULATIVE_REVENUE_BY_MONTH_SQL = STAR + """,
m AS (SELECT year, month, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, count(*) AS order_count
      FROM cal_fact GROUP BY year, month)
SELECT year, month, revenue, order_count,
       CAST(sum(revenue) OVER (ORDER BY year, month) AS DECIMAL(38,2)) AS cumulative_revenue,
       CAST(sum(order_count) OVER (ORDER BY year, month) AS BIGINT) AS cumulative_orders
FROM m"""

PRODUCTS_BOUGHT_TOGETHER_SQL = STAR + """
, bought AS (SELECT DISTINCT customer_id, date_id, sku FROM fact)
SELECT a.sku, CAST(row_number() OVER (PARTITION BY a.sku ORDER BY count(*) DESC, b.sku) AS INTEGER) AS rank,
       b.sku AS other_sku, count(*) AS baskets
FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.date_id = b.date_id AND a.sku <> b.sku
GROUP BY a.sku, b.sku QUALIFY rank <= 10"""
