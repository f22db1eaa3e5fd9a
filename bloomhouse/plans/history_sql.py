"""Expected-result SQL (DuckDB dialect) for the run history, used to test the Spark job."""

WAREHOUSE_RUN_HISTORY_SQL = """
WITH entries AS (SELECT DISTINCT * FROM refresh_log),
final AS (
  SELECT * FROM entries WHERE event = 'written' AND layer IS NOT NULL AND table_name IS NOT NULL AND row_count IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_id, layer, table_name ORDER BY entry_id DESC) = 1
)
SELECT p.run_id, p.published_at,
       (SELECT CAST(sum(row_count) AS BIGINT) FROM final f WHERE f.run_id = p.run_id AND layer = 'raw') AS raw_rows,
       (SELECT CAST(sum(row_count) AS BIGINT) FROM final f WHERE f.run_id = p.run_id AND layer = 'staging') AS staging_rows,
       (SELECT CAST(sum(row_count) AS BIGINT) FROM final f WHERE f.run_id = p.run_id AND layer = 'consumption')
         AS consumption_rows
FROM (SELECT run_id, max(logged_at) AS published_at FROM entries WHERE event = 'published' GROUP BY run_id) p"""
