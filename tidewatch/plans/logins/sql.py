"""DuckDB reference SQL for the login queries, run against views named after the feeds."""


def _build_bursts_sql(key: str, within: int, min_count: int) -> str:
    return f"""(
    SELECT {key}, deadline, count(*) AS failures, count(DISTINCT user_id) AS accounts,
           first(seq ORDER BY event_time, seq) AS first_seq, first(ip ORDER BY event_time, seq) AS first_ip,
           min(event_time) AS first_time
    FROM (SELECT *, min(event_time) OVER recent + {within} AS deadline FROM logins
          WHERE event_type = 'fail' AND {key} IS NOT NULL AND event_time IS NOT NULL
          WINDOW recent AS (PARTITION BY {key} ORDER BY event_time RANGE {within} PRECEDING))
    GROUP BY {key}, deadline HAVING count(*) >= {min_count})"""


# Selects attempts with a non-null user_id and event_time, and defines a per-account window in event order.
ACCOUNT_WINDOW_CLAUSE = """
FROM logins WHERE user_id IS NOT NULL AND event_time IS NOT NULL
WINDOW account AS (PARTITION BY user_id ORDER BY event_time, seq)"""

FAIL_BURSTS = f"SELECT user_id, deadline, failures, first_seq, first_ip, first_time FROM {_build_bursts_sql('user_id', 2, 2)}"

BURST_ALERTS = f"""
SELECT first_seq AS seq, user_id, first_ip AS ip, 'fail' AS event_type, first_time AS event_time FROM ({FAIL_BURSTS})
"""

IP_FAIL_BURSTS = f"SELECT ip, deadline, failures, accounts, first_seq, first_time FROM {_build_bursts_sql('ip', 60, 5)}"

FAIL_PAIRS = f"""
SELECT user_id, lag(seq) OVER account AS first_seq, seq AS second_seq,
       lag(ip) OVER account AS first_ip, ip AS second_ip,
       lag(event_time) OVER account AS first_time, event_time AS second_time
{ACCOUNT_WINDOW_CLAUSE}
QUALIFY event_type = 'fail' AND lag(event_type) OVER account = 'fail' AND second_time - first_time < 2
"""

PAIR_ALERTS = (
    f"SELECT user_id, first_ip, second_ip, 'fail' AS event_type FROM ({FAIL_PAIRS})"
)

SUCCESS_AFTER_FAILURES = f"""
SELECT seq AS success_seq, user_id, ip AS success_ip, event_time AS success_time,
       lag(seq, 3) OVER account AS first_fail_seq, lag(ip, 3) OVER account AS first_fail_ip
{ACCOUNT_WINDOW_CLAUSE}
QUALIFY event_type = 'success' AND lag(event_type, 1) OVER account = 'fail'
    AND lag(event_type, 2) OVER account = 'fail' AND lag(event_type, 3) OVER account = 'fail'
    AND event_time - lag(event_time, 3) OVER account < 60
"""

FAIL_STREAKS = f"""
WITH linked AS (
    SELECT *, lead(event_type) OVER account AS next_type,
           coalesce(event_type = 'fail' AND lag(event_type) OVER account = 'fail'
                    AND event_time - lag(event_time) OVER account < 2, false) AS continues
    {ACCOUNT_WINDOW_CLAUSE}),
numbered AS (
    SELECT *, count_if(NOT continues) OVER (PARTITION BY user_id ORDER BY event_time, seq) AS streak FROM linked)
SELECT first(seq ORDER BY event_time, seq) AS first_seq, user_id, min(event_time) AS first_time,
       max(event_time) AS last_time, count(*) AS failures, count(DISTINCT ip) AS addresses,
       last(next_type ORDER BY event_time, seq) AS next_event_type
FROM numbered GROUP BY user_id, streak HAVING count(*) > 1
"""

PASSWORD_SPRAYS = """
SELECT ip, make_timestamp(end_sec * 1000000) AS window_end, count(DISTINCT user_id) AS accounts, count(*) AS failures
FROM (SELECT ip, user_id, (event_time // 60 + unnest(range(1, 11))) * 60 AS end_sec FROM logins
      WHERE event_type = 'fail' AND user_id IS NOT NULL AND ip IS NOT NULL AND event_time IS NOT NULL)
GROUP BY ip, end_sec HAVING accounts >= 10
"""

DAILY_ALERT_SUMMARY = f"""
WITH tagged AS (
    SELECT user_id, first_time AS sec, 'burst' AS kind FROM ({FAIL_BURSTS})
    UNION ALL SELECT user_id, first_time, 'pair' FROM ({FAIL_PAIRS})
    UNION ALL SELECT user_id, event_time, 'failure' FROM logins WHERE event_type = 'fail'),
daily AS (
    SELECT make_timestamp(sec * 1000000)::DATE AS alert_day, user_id, count(*) FILTER (kind = 'burst') AS bursts,
           count(*) FILTER (kind = 'pair') AS pairs, count(*) FILTER (kind = 'failure') AS failures
    FROM tagged GROUP BY alert_day, user_id)
SELECT *, (row_number() OVER (PARTITION BY alert_day ORDER BY bursts + pairs DESC, user_id))::INTEGER AS rnk
FROM daily WHERE bursts + pairs > 0
"""

BUYS_AFTER_ALERTS = f"""
SELECT seq AS buy_seq, buy.user_id, item_id, make_timestamp(sec * 1000000) AS bought_at,
       count(*) AS alerts, sec - max(second_time) AS seconds_since_alert
FROM (SELECT DISTINCT seq, user_id, item_id, epoch(ts)::BIGINT AS sec FROM clickstream WHERE behavior = 'buy') AS buy
JOIN ({FAIL_PAIRS}) AS alert ON alert.user_id = buy.user_id AND sec - second_time BETWEEN 0 AND 3600
GROUP BY seq, buy.user_id, item_id, sec
"""

ALERTED_IP_TRAFFIC = f"""
WITH raised AS (SELECT first_ip AS ip, first_time FROM ({FAIL_BURSTS}) WHERE first_ip IS NOT NULL),
nearby AS (
    SELECT ip, count(*) AS requests, count(DISTINCT url) AS urls FROM access_log
    WHERE EXISTS (FROM raised WHERE raised.ip = access_log.ip AND abs(epoch(ts) - first_time) <= 600) GROUP BY ip)
SELECT ip, alerts, coalesce(requests, 0) AS requests, coalesce(urls, 0) AS urls
FROM (SELECT ip, count(*) AS alerts FROM raised GROUP BY ip) LEFT JOIN nearby USING (ip)
"""

_BURSTS_BY_DEADLINE = " UNION ALL ".join(
    f"SELECT {within} AS waited, user_id, failures FROM {_build_bursts_sql('user_id', within, 2)}"
    for within in (2, 10, 60, 600)
)

BURST_RULE_SCORES = f"""
SELECT within_seconds, min_failures, count(user_id) AS alerts, count(DISTINCT user_id) AS accounts,
       count(DISTINCT user_id) FILTER (abused = 1) AS caught,
       count(DISTINCT user_id) FILTER (abused = 0) AS false_alarms,
       all_abused - caught AS missed, caught / nullif(caught + false_alarms, 0) AS alert_precision,
       caught / nullif(all_abused, 0) AS alert_recall
FROM (SELECT unnest([2, 10, 60, 600]) AS within_seconds)
CROSS JOIN (SELECT unnest([2, 3, 5, 10]) AS min_failures)
CROSS JOIN (SELECT count(*) AS all_abused FROM account_reviews WHERE abused = 1)
LEFT JOIN (FROM ({_BURSTS_BY_DEADLINE}) LEFT JOIN account_reviews USING (user_id))
  ON waited = within_seconds AND failures >= min_failures
GROUP BY within_seconds, min_failures, all_abused
"""
