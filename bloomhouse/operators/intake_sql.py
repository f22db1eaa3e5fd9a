"""Expected-result SQL (DuckDB dialect) for order intake and the intake store, used to test the Spark jobs.

The intake rules are restated over order_submissions and intake_orders with
DuckDB's JSON functions.
"""

from bloomhouse.operators.staging_sql import STAGED_CUSTOMERS, STAGED_PRODUCTS

FIELDS = ["order_id", "customer_id", "sku", "quantity", "unit_price", "order_date", "channel"]
SPACE = r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
STORE = "order_id, customer_id, sku, quantity, unit_price, order_date, channel, created_at"


def _blank(f: str) -> str:
    return f"({f} IS NULL OR regexp_matches({f}, '^{SPACE}*$'))"


_PRICE = r"'^ *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)? *$'"
_P = "round(try_cast(trim(unit_price, ' ') AS DECIMAL(38,18)), 2)"

EVALUATED = f"""
WITH subs AS (SELECT DISTINCT seq, received_at, payload FROM order_submissions),
body AS (
  SELECT seq, received_at,
    CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS j
  FROM subs
),
fields AS (
  SELECT seq, received_at, {", ".join(f"j->>'{f}' AS {f}" for f in FIELDS)} FROM body
),
typed AS (
  SELECT *,
    list_filter([{", ".join(f"CASE WHEN {_blank(f)} THEN '{f}' END" for f in FIELDS)}], lambda x: x IS NOT NULL) AS missing,
    CASE WHEN regexp_matches(quantity, '^ *[+-]?[0-9]+ *$') THEN try_cast(trim(quantity, ' ') AS INTEGER) END AS q,
    CASE WHEN regexp_matches(unit_price, {_PRICE}) AND abs({_P}) < 10000000000
         THEN CAST({_P} AS DECIMAL(12,2)) END AS p,
    CASE WHEN regexp_matches(order_date, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$')
         THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS d,
    lower(channel) AS ch
  FROM fields
),
checked AS (
  SELECT *, CASE
    WHEN len(missing) > 0 THEN 'missing_fields'
    WHEN q IS NULL OR p IS NULL THEN 'bad_number'
    WHEN q <= 0 THEN 'quantity_not_positive'
    WHEN regexp_matches(unit_price, '^ *-[0-9.]*[1-9]') THEN 'negative_price'
    WHEN d IS NULL THEN 'bad_date'
    WHEN ch NOT IN ('retail', 'ecommerce', 'wholesale', 'export') THEN 'bad_channel'
  END AS check_reason
  FROM typed
),
winners AS (
  SELECT min(seq) AS seq FROM checked
  WHERE check_reason IS NULL AND order_id NOT IN (SELECT order_id FROM intake_orders WHERE order_id IS NOT NULL)
  GROUP BY order_id
),
evaluated AS (
  SELECT c.*,
    CASE WHEN check_reason IS NOT NULL THEN 'invalid' WHEN w.seq IS NOT NULL THEN 'accepted' ELSE 'duplicate' END
      AS status,
    CASE WHEN check_reason IS NOT NULL THEN check_reason WHEN w.seq IS NULL THEN 'duplicate_id' END AS reason
  FROM checked c LEFT JOIN winners w ON w.seq = c.seq
)
"""

INTAKE_BATCH_SQL = EVALUATED + "SELECT seq, order_id, status, reason, missing FROM evaluated"

INTAKE_OUTCOME_COUNTS_SQL = EVALUATED + """,
per AS (
  SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, coalesce(reason, 'accepted') AS reason,
         count(*) AS submissions
  FROM evaluated GROUP BY 1, 2
)
SELECT day, reason, submissions,
  CAST(sign(submissions) * ((2 * submissions * 10000 + sum(submissions) OVER (PARTITION BY day))
       // (2 * sum(submissions) OVER (PARTITION BY day))) * 0.01 AS DECIMAL(5,2)) AS share
FROM per"""

_ACCEPTED = EVALUATED + """,
accepted AS (SELECT ch AS channel, d AS order_date, q AS quantity, p AS unit_price FROM evaluated
             WHERE status = 'accepted')
"""

STREAM_CHANNEL_REVENUE_SQL = _ACCEPTED + """
SELECT channel, count(*) AS orders, CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS revenue
FROM accepted GROUP BY channel"""

STREAM_DAILY_INTAKE_REVENUE_SQL = _ACCEPTED + """
SELECT order_date, count(*) AS orders, CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS revenue
FROM accepted GROUP BY order_date"""

RECENT_ORDERS_SQL = f"SELECT {STORE} FROM intake_orders ORDER BY created_at DESC, order_id LIMIT 100"

INTAKE_STORE_DAILY_SQL = """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS revenue
FROM intake_orders GROUP BY 1"""

CHECK_INTAKE_STORE_SQL = """
SELECT order_id, 'duplicate_key' AS rule FROM intake_orders GROUP BY order_id HAVING count(*) > 1 OR order_id IS NULL
UNION
SELECT order_id, 'not_null' FROM intake_orders
WHERE order_id IS NULL OR customer_id IS NULL OR sku IS NULL OR quantity IS NULL OR unit_price IS NULL
   OR order_date IS NULL OR channel IS NULL OR created_at IS NULL
UNION
SELECT order_id, 'quantity_range' FROM intake_orders WHERE quantity <= 0
UNION
SELECT order_id, 'price_range' FROM intake_orders WHERE unit_price < 0"""

INTAKE_UNKNOWN_KEYS_SQL = "WITH " + STAGED_CUSTOMERS + "," + STAGED_PRODUCTS + """
SELECT i.order_id, i.customer_id, i.sku,
       coalesce(i.customer_id IN (SELECT customer_id FROM staged_customers), false) AS customer_known,
       coalesce(i.sku IN (SELECT sku FROM staged_products), false) AS sku_known
FROM intake_orders i
WHERE NOT coalesce(i.customer_id IN (SELECT customer_id FROM staged_customers), false)
   OR NOT coalesce(i.sku IN (SELECT sku FROM staged_products), false)"""
