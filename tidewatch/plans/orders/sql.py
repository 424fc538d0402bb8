"""DuckDB reference SQL for the order queries, run against views named after the feeds."""


def _creations(order_events: str) -> str:
    """Build CTEs that number each order's valid events and as-of join each create event to its next payment."""
    return f"""
steps AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_time, seq) AS place
    FROM {order_events} WHERE order_id IS NOT NULL AND event_time IS NOT NULL),
creations AS (
    SELECT made.seq AS create_seq, made.order_id, made.event_time AS create_time, made.place,
           paid.seq AS pay_seq, paid.event_time - made.event_time AS waited,
           CASE WHEN waited < 900 THEN 'success' ELSE 'timeout' END AS outcome
    FROM (FROM steps WHERE event_type = 'create') AS made
    ASOF LEFT JOIN (FROM steps WHERE event_type = 'pay') AS paid
      ON made.order_id = paid.order_id AND made.place < paid.place)"""


CREATIONS_CTE = _creations("order_events")

ORDER_OUTCOMES = f"""
WITH {CREATIONS_CTE}
SELECT create_seq, order_id, create_time, outcome, CASE WHEN waited < 900 THEN pay_seq END AS pay_seq,
       CASE WHEN waited < 900 THEN waited END AS wait_seconds
FROM creations
"""

ROUTED_ORDERS = f"""
WITH {CREATIONS_CTE}
SELECT create_seq, order_id, outcome, make_timestamp(create_time * 1000000) AS created_at,
       make_timestamp((create_time + 900) * 1000000) AS deadline
FROM creations
"""

OUTCOMES_ON_ARRIVAL = f"""
WITH punctual AS (FROM order_events QUALIFY event_time = max(event_time) OVER (ORDER BY seq)),
{_creations("punctual")}
SELECT create_seq, order_id, outcome FROM creations
"""

ORDER_NOTIFICATIONS = f"""
WITH {CREATIONS_CTE},
firsts AS (
    SELECT create_seq, order_id,
           (SELECT min(greatest(seq, create_seq)) FROM steps
            WHERE steps.order_id = made.order_id AND event_type = 'pay' AND steps.place > made.place
              AND event_time < create_time + 900) AS paid_at,
           (SELECT min(greatest(seq, create_seq)) FROM steps WHERE event_time >= create_time + 900) AS expired_at
    FROM creations AS made)
SELECT create_seq, order_id, 'timeout' AS outcome, expired_at AS trigger_seq, false AS corrects
FROM firsts WHERE paid_at IS NULL OR expired_at < paid_at
UNION ALL SELECT create_seq, order_id, 'success', paid_at, coalesce(expired_at < paid_at, false)
FROM firsts WHERE paid_at IS NOT NULL
"""

TIMED_OUT_ORDERS = f"""
WITH {CREATIONS_CTE}
SELECT create_seq, order_id, create_time + 900 AS deadline, waited - 900 AS overdue_seconds
FROM creations WHERE outcome = 'timeout'
"""

UNMATCHED_PAYMENTS = f"""
WITH {CREATIONS_CTE}
SELECT pay.seq AS pay_seq, pay.order_id, pay.event_time AS pay_time,
       CASE WHEN create_seq IS NULL THEN 'no_create' WHEN creations.pay_seq <> pay.seq THEN 'repeated'
            WHEN waited >= 900 THEN 'too_late' END AS reason,
       create_seq
FROM (FROM steps WHERE event_type = 'pay') AS pay
ASOF LEFT JOIN creations ON pay.order_id = creations.order_id AND pay.place > creations.place
WHERE reason IS NOT NULL
"""

OPEN_ORDER_BACKLOG = f"""
WITH {CREATIONS_CTE}
SELECT make_timestamp(sec * 1000000) AS minute_start, count(*) AS open_creates,
       count(DISTINCT order_id) AS open_orders, sec - min(create_time) AS oldest_age_seconds
FROM (SELECT *, (create_time // 60 + unnest(range(17))) * 60 AS sec FROM creations)
WHERE sec >= create_time AND sec < create_time + least(waited, 900)
GROUP BY sec
"""

TIMEOUT_RATES = f"""
WITH {CREATIONS_CTE}
SELECT make_timestamp(end_sec * 1000000) AS window_end, count(*) AS creates,
       count(*) FILTER (outcome = 'timeout') AS timeouts, timeouts / creates AS timeout_rate,
       avg(waited) FILTER (outcome = 'success') AS mean_wait_seconds
FROM (SELECT *, (create_time // 300 + unnest(range(1, 13))) * 300 AS end_sec FROM creations)
GROUP BY end_sec
"""

ORDER_STATUSES = f"""
WITH {CREATIONS_CTE},
totals AS (
    SELECT order_id, count(*) FILTER (event_type = 'create') AS creates, count(*) FILTER (event_type = 'pay') AS pays,
           last(event_type ORDER BY place) AS last_event_type, max(event_time) AS last_event_time
    FROM steps GROUP BY order_id),
latest AS (FROM creations QUALIFY place = max(place) OVER (PARTITION BY order_id))
SELECT order_id,
       CASE WHEN create_seq IS NULL THEN 'no_create' WHEN outcome = 'success' THEN 'success'
            WHEN create_time + 900 <= (SELECT max(event_time) FROM steps) THEN 'timeout' ELSE 'open' END AS status,
       creates, pays, last_event_type, last_event_time
FROM totals LEFT JOIN latest USING (order_id)
"""

# Exact payment latencies for validating the approximate quantiles.
PAYMENT_LATENCIES_BY_HOUR = f"""
WITH {CREATIONS_CTE}
SELECT make_timestamp(create_time // 3600 * 3600 * 1000000) AS hour_start, list(waited) AS waits
FROM creations WHERE waited IS NOT NULL GROUP BY hour_start
"""
