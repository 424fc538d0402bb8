"""DuckDB reference queries for the ingestion jobs and data quality checks, over views named after the feeds."""

# CTE `shop_lines`: every shop message with its parsed fields and rejection reason, if any.
SHOP_LINES_CTE = """
shop_lines AS (
    SELECT seq, line, f[4] AS behavior,
           CASE WHEN f[1] SIMILAR TO '[+-]?[0-9]+' THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
           CASE WHEN f[2] SIMILAR TO '[+-]?[0-9]+' THEN TRY_CAST(f[2] AS BIGINT) END AS item_id,
           CASE WHEN f[3] SIMILAR TO '[+-]?[0-9]+' THEN TRY_CAST(f[3] AS INTEGER) END AS category_id,
           CASE WHEN f[5] SIMILAR TO '[+-]?[0-9]+' THEN TRY_CAST(f[5] AS BIGINT) END AS sec,
           CASE WHEN coalesce(line, '') = '' THEN 'empty'
                WHEN len(f) < 5 THEN 'too_few_fields'
                WHEN user_id IS NULL OR item_id IS NULL OR category_id IS NULL THEN 'bad_number'
                WHEN sec IS NULL OR sec NOT BETWEEN 0 AND 4102444799 THEN 'bad_time' END AS reason
    FROM (SELECT *, string_split(rtrim(line, ','), ',') AS f FROM behavior_lines))"""

# CTE `web_lines`: every log line with its parsed fields and rejection reason, if any.
WEB_LINES_CTE = """
web_lines AS (
    SELECT file_name, line_no, line, f[1] AS ip, f[3] AS user_id, f[6] AS method, f[7] AS url,
           CASE WHEN f[4] SIMILAR TO '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}(:[0-9]{1,2}){3}'
                THEN try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') END AS ts,
           CASE WHEN coalesce(line, '') = '' THEN 'empty'
                WHEN len(f) < 7 THEN 'too_few_fields'
                WHEN ts IS NULL OR year(ts) NOT BETWEEN 1970 AND 2099 THEN 'bad_time' END AS reason
    FROM (SELECT *, string_split(rtrim(line, ' '), ' ') AS f FROM access_log_lines))"""

DISTINCT_SHOP_EVENTS = f"""
WITH {SHOP_LINES_CTE}
SELECT user_id, item_id, category_id, behavior, make_timestamp(sec * 1000000) AS ts, min(seq) AS seq
FROM shop_lines WHERE reason IS NULL GROUP BY ALL
"""

LOG_FILE_LEDGER = f"""
WITH {WEB_LINES_CTE}
SELECT file_name, count(*) AS total_lines, count(*) FILTER (reason IS NULL) AS valid_lines,
       min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line,
       min(ts) FILTER (reason IS NULL) AS min_ts, max(ts) FILTER (reason IS NULL) AS max_ts
FROM web_lines GROUP BY file_name
"""

REJECTED_LINES = f"""
WITH {SHOP_LINES_CTE}, {WEB_LINES_CTE}
SELECT 'shop' AS feed, '' AS file_name, seq AS line_pos, reason, line FROM shop_lines WHERE reason IS NOT NULL
UNION ALL
SELECT 'web', file_name, line_no, reason, line FROM web_lines WHERE reason IS NOT NULL
"""

LOADED_EVENT_TABLES = """
SELECT 'logins' AS feed, seq, user_id AS entity_id, ip, event_type, make_timestamp(event_time * 1000000) AS ts
FROM logins WHERE user_id IS NOT NULL AND event_time IS NOT NULL
UNION ALL
SELECT 'order_events', seq, order_id, NULL, event_type, make_timestamp(event_time * 1000000)
FROM order_events WHERE order_id IS NOT NULL AND event_time IS NOT NULL
"""

LATENESS_PROFILE = """
WITH arrivals AS (
    SELECT 'clickstream' AS feed, seq, epoch(ts)::BIGINT AS sec FROM clickstream
    UNION ALL SELECT 'logins', seq, event_time FROM logins
    UNION ALL SELECT 'order_events', seq, event_time FROM order_events),
lagging AS (
    SELECT feed, max(sec) OVER (PARTITION BY feed ORDER BY seq) - sec AS lateness
    FROM arrivals WHERE sec IS NOT NULL)
SELECT feed, delay_seconds, count(*) AS total_rows, count(*) FILTER (lateness > delay_seconds) AS late_rows,
       max(lateness) AS max_lateness
FROM (SELECT *, unnest([0, 2, 60, 900, 3600]) AS delay_seconds FROM lagging)
GROUP BY feed, delay_seconds
"""
