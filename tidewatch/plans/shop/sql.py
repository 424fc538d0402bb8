"""DuckDB SQL equivalents of the shop queries, run against views named after the feeds."""

from tidewatch.plans.feeds.sql import SHOP_LINES_CTE

# CTEs for all clicks with epoch-second timestamps, stored item views and newly ingested item views.
VIEWS_CTE = """
clicks AS (SELECT *, epoch(ts)::BIGINT AS sec FROM clickstream WHERE ts IS NOT NULL),
item_views AS (SELECT * FROM clicks WHERE behavior = 'pv' AND item_id IS NOT NULL)"""
NEW_VIEWS_CTE = f"""{SHOP_LINES_CTE},
new_views AS (SELECT * FROM shop_lines WHERE reason IS NULL AND behavior = 'pv')"""


def _build_sliding_hours_sql(relation: str) -> str:
    """Build a subquery that explodes each row into its one-hour sliding windows, identified by `end_sec`."""
    return f"(SELECT *, (sec // 300 + unnest(range(1, 13))) * 300 AS end_sec FROM {relation})"


def _build_top_items_sql(
    relation: str, count_expr: str = "count(*)", where: str = "true"
) -> str:
    return f"""(
    SELECT *, make_timestamp(end_sec * 1000000) AS window_end,
           (row_number() OVER (PARTITION BY end_sec ORDER BY cnt DESC, item_id))::INTEGER AS rnk
    FROM (SELECT end_sec, item_id, {count_expr} AS cnt FROM {_build_sliding_hours_sql(relation)} WHERE {where} GROUP BY end_sec, item_id)
    QUALIFY rnk <= 3)"""


def _build_reports_sql(relation: str) -> str:
    return f"""
SELECT window_end,
       repeat('=', 36) || chr(10) || '时间: ' || strftime(window_end, '%Y-%m-%d %H:%M:%S.0') || chr(10)
       || string_agg('No' || rnk || ': 商品ID=' || item_id || ' 游览量=' || cnt || chr(10), '' ORDER BY rnk)
       || repeat('=', 35) || chr(10) || chr(10) AS report
FROM {_build_top_items_sql(relation)} GROUP BY window_end"""


HOT_ITEMS = f"WITH {VIEWS_CTE} SELECT window_end, rnk, item_id, cnt FROM {_build_top_items_sql('item_views')}"

HOT_ITEM_REPORTS = f"WITH {VIEWS_CTE} {_build_reports_sql('item_views')}"

HOT_ITEM_REPORTS_FROM_MESSAGES = (
    f"WITH {NEW_VIEWS_CTE} {_build_reports_sql('new_views')}"
)

HOT_ITEMS_ON_ARRIVAL = f"""
WITH {VIEWS_CTE},
clocked AS (
    SELECT *, max(sec) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock FROM clicks
    QUALIFY behavior = 'pv' AND item_id IS NOT NULL)
SELECT window_end, rnk, item_id, cnt FROM {_build_top_items_sql("clocked", where="clock IS NULL OR end_sec > clock")}
"""

ITEM_WINDOW_COUNTS = f"""
WITH {VIEWS_CTE}
SELECT item_id, make_timestamp(end_sec * 1000000) AS window_end, count(*) AS cnt
FROM {_build_sliding_hours_sql("item_views")} GROUP BY ALL
"""

HOT_ITEMS_BY_VIEWERS = f"""
WITH {VIEWS_CTE}
SELECT window_end, rnk, item_id, cnt AS viewers
FROM {_build_top_items_sql("item_views", "count(DISTINCT user_id)", "user_id IS NOT NULL")}
"""

HOT_ITEMS_PER_CATEGORY = f"""
WITH {VIEWS_CTE},
counts AS (
    SELECT make_timestamp((sec // 3600 + 1) * 3600 * 1000000) AS window_end, category_id, item_id, count(*) AS cnt
    FROM item_views WHERE category_id IS NOT NULL GROUP BY ALL)
SELECT window_end, category_id,
       (row_number() OVER (PARTITION BY window_end, category_id ORDER BY cnt DESC, item_id))::INTEGER AS rnk,
       item_id, cnt
FROM counts QUALIFY rnk <= 3
"""

HOT_ITEM_RANK_STREAKS = f"""
WITH {VIEWS_CTE},
entries AS (
    SELECT *, lag(end_sec) OVER (PARTITION BY item_id ORDER BY end_sec) IS DISTINCT FROM end_sec - 300 AS enters
    FROM {_build_top_items_sql("item_views")}),
spells AS (SELECT *, count_if(enters) OVER (PARTITION BY item_id ORDER BY end_sec) AS spell FROM entries)
SELECT item_id, min(window_end) AS first_window_end, max(window_end) AS last_window_end,
       count(*) AS window_count, min(rnk) AS best_rnk, max(cnt) AS peak_cnt
FROM spells GROUP BY item_id, spell
"""

HOT_ITEM_CONVERSION = f"""
WITH {VIEWS_CTE}
SELECT window_end, rnk, top.item_id, cnt,
       count(*) FILTER (buy.sec < end_sec) AS buys, count(*) FILTER (buy.sec >= end_sec) AS next_hour_buys
FROM {_build_top_items_sql("item_views")} AS top
LEFT JOIN (SELECT item_id, sec FROM clicks WHERE behavior = 'buy') AS buy
       ON buy.item_id = top.item_id AND buy.sec >= end_sec - 3600 AND buy.sec < end_sec + 3600
GROUP BY window_end, rnk, top.item_id, cnt
"""

TRENDING_ITEMS = f"""
WITH {VIEWS_CTE},
counts AS (SELECT end_sec, item_id, count(*) AS cnt FROM {_build_sliding_hours_sql("item_views")} GROUP BY ALL),
compared AS (
    SELECT later.*, coalesce(earlier.cnt, 0) AS prior_cnt
    FROM counts AS later
    LEFT JOIN counts AS earlier ON earlier.item_id = later.item_id AND earlier.end_sec = later.end_sec - 3600)
SELECT make_timestamp(end_sec * 1000000) AS window_end,
       (row_number() OVER (PARTITION BY end_sec ORDER BY cnt - prior_cnt DESC, item_id))::INTEGER AS rnk,
       item_id, cnt, prior_cnt
FROM compared WHERE cnt > prior_cnt QUALIFY rnk <= 3
"""

VIEWS_AND_VISITORS = f"""
WITH {VIEWS_CTE},
seen AS (SELECT user_id, sec, min(sec) OVER (PARTITION BY user_id) AS first_sec FROM clicks WHERE behavior = 'pv')
SELECT grain, make_timestamp(sec // width * width * 1000000) AS period_start, count(*) AS views,
       count(DISTINCT user_id) AS visitors, count(DISTINCT user_id) FILTER (sec = first_sec) AS new_visitors
FROM (SELECT *, unnest(['hour', 'day']) AS grain, unnest([3600, 86400]) AS width FROM seen)
GROUP BY grain, period_start
"""

USER_SESSIONS = f"""
WITH {VIEWS_CTE},
paused AS (
    SELECT *, coalesce(sec - lag(sec) OVER (PARTITION BY user_id ORDER BY sec) > 1800, true) AS starts
    FROM clicks WHERE user_id IS NOT NULL),
numbered AS (SELECT *, count_if(starts) OVER (PARTITION BY user_id ORDER BY sec) AS visit FROM paused)
SELECT user_id, make_timestamp(min(sec) * 1000000) AS started_at, make_timestamp(max(sec) * 1000000) AS ended_at,
       count(*) AS events, count(DISTINCT item_id) AS distinct_items,
       count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'buy') AS buys
FROM numbered GROUP BY user_id, visit
"""

USER_RETENTION = f"""
WITH {VIEWS_CTE},
active AS (SELECT DISTINCT user_id, (sec // 86400)::INTEGER AS day_no FROM clicks WHERE user_id IS NOT NULL),
cohorts AS (
    SELECT user_id, min(day_no) AS first_day, count(*) OVER (PARTITION BY min(day_no)) AS cohort_users
    FROM active GROUP BY user_id)
SELECT DATE '1970-01-01' + first_day AS cohort_day, day_no - first_day AS day_offset,
       count(*) AS active_users, cohort_users, count(*) / cohort_users AS retention
FROM active JOIN cohorts USING (user_id) GROUP BY first_day, day_no, cohort_users
"""

NEXT_VIEWED_ITEMS = f"""
WITH {VIEWS_CTE},
steps AS (
    SELECT item_id, lead(item_id) OVER by_user AS next_item_id, lead(sec) OVER by_user - sec AS pause
    FROM item_views WHERE user_id IS NOT NULL WINDOW by_user AS (PARTITION BY user_id ORDER BY sec, seq)),
counts AS (
    SELECT item_id, next_item_id, count(*) AS moves FROM steps
    WHERE item_id <> next_item_id AND pause <= 1800 GROUP BY ALL)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY moves DESC, next_item_id))::INTEGER AS rnk,
       next_item_id, moves
FROM counts QUALIFY rnk <= 5
"""

PURCHASE_FUNNEL = f"""
WITH {VIEWS_CTE},
viewed AS (SELECT * FROM item_views WHERE user_id IS NOT NULL),
carted AS (
    SELECT * FROM clicks AS step WHERE behavior = 'cart' AND EXISTS (
        FROM viewed WHERE user_id = step.user_id AND item_id = step.item_id
                      AND (sec, seq) < (step.sec, step.seq) AND step.sec - sec < 3600)),
bought AS (
    SELECT * FROM clicks AS step WHERE behavior = 'buy' AND EXISTS (
        FROM carted WHERE user_id = step.user_id AND item_id = step.item_id
                      AND (sec, seq) < (step.sec, step.seq) AND step.sec - sec < 3600))
SELECT item_id, count(DISTINCT user_id) FILTER (behavior = 'pv') AS viewers,
       count(DISTINCT user_id) FILTER (behavior = 'cart') AS carters,
       count(DISTINCT user_id) FILTER (behavior = 'buy') AS buyers
FROM (FROM viewed UNION ALL FROM carted UNION ALL FROM bought) GROUP BY item_id
"""

ABANDONED_CARTS = f"""
WITH {VIEWS_CTE}
SELECT DISTINCT seq AS cart_seq, user_id, item_id, make_timestamp(sec * 1000000) AS carted_at,
       make_timestamp((sec + 900) * 1000000) AS deadline
FROM clicks AS cart
WHERE behavior = 'cart' AND user_id IS NOT NULL AND item_id IS NOT NULL AND NOT EXISTS (
    FROM clicks WHERE behavior = 'buy' AND user_id = cart.user_id AND item_id = cart.item_id
                  AND (sec, seq) > (cart.sec, cart.seq) AND sec - cart.sec < 900)
"""

CATEGORY_WINDOW_METRICS = f"""
WITH {VIEWS_CTE}
SELECT category_id, make_timestamp((end_sec - 3600) * 1000000) AS window_start,
       make_timestamp(end_sec * 1000000) AS window_end, count(*) AS events,
       count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'cart') AS carts,
       count(*) FILTER (behavior = 'buy') AS buys, buys / nullif(views, 0) AS buy_rate
FROM {_build_sliding_hours_sql("clicks")} WHERE category_id IS NOT NULL GROUP BY category_id, end_sec
"""

MERGED_HOURLY_VIEW_COUNTS = f"""
WITH {VIEWS_CTE}, {NEW_VIEWS_CTE}
SELECT item_id, make_timestamp(sec // 3600 * 3600 * 1000000) AS hour_start,
       count(*) AS cnt, count(*) FILTER (is_new) AS added
FROM (SELECT item_id, sec, false AS is_new FROM item_views UNION ALL SELECT item_id, sec, true FROM new_views)
GROUP BY item_id, hour_start
"""

RESTATED_HOT_ITEMS = f"""
WITH {VIEWS_CTE}, {NEW_VIEWS_CTE},
all_views AS (SELECT item_id, sec FROM item_views UNION ALL SELECT item_id, sec FROM new_views)
SELECT window_end, rnk, published.item_id AS old_item_id, published.cnt AS old_cnt,
       restated.item_id AS new_item_id, restated.cnt AS new_cnt
FROM {_build_top_items_sql("all_views")} AS restated
LEFT JOIN {_build_top_items_sql("item_views")} AS published USING (window_end, rnk)
WHERE published.item_id IS DISTINCT FROM restated.item_id OR published.cnt IS DISTINCT FROM restated.cnt
"""

CROSS_SELLING_RULES = """
WITH RECURSIVE bought AS (
    SELECT DISTINCT user_id, item_id FROM clickstream
    WHERE behavior = 'buy' AND user_id IS NOT NULL AND item_id IS NOT NULL),
shop AS (SELECT count(DISTINCT user_id) AS baskets FROM bought),
held AS (
    SELECT user_id, [item_id] AS items FROM bought
    UNION ALL
    SELECT user_id, list_append(items, item_id) FROM held JOIN bought USING (user_id)
    WHERE item_id > items[-1] QUALIFY count(*) OVER (PARTITION BY items, item_id) > 1),
sets AS (SELECT items, count(*) AS buyers FROM held GROUP BY items),
members AS (
    SELECT items, buyers, baskets, unnest(items) AS item_id FROM sets, shop
    WHERE len(items) > 1 AND 10000 * buyers >= baskets),
rules AS (SELECT *, [other FOR other IN items IF other <> item_id] AS given_items FROM members)
SELECT given_items, item_id, rules.buyers, rules.buyers / given.buyers AS confidence,
       confidence / (single.buyers / baskets) AS lift
FROM rules JOIN sets AS given ON given.items = given_items JOIN sets AS single ON single.items = [item_id]
"""

# Exact reference values for the approximate queries.
EXACT_HEAVY_HITTER_ITEMS = f"""
SELECT window_end, item_id, (sum(cnt) OVER (PARTITION BY window_end))::BIGINT AS window_views, cnt
FROM ({ITEM_WINDOW_COUNTS}) QUALIFY 100 * cnt >= window_views
"""

EXACT_CATEGORY_REACH = f"""
WITH {VIEWS_CTE}
SELECT category_id, DATE '1970-01-01' + (sec // 86400 + age)::INTEGER AS view_day,
       count(*) FILTER (age = 0) AS views, count(DISTINCT user_id) AS reach
FROM (SELECT *, unnest(range(7)) AS age FROM clicks)
WHERE behavior = 'pv' AND user_id IS NOT NULL AND category_id IS NOT NULL
GROUP BY category_id, view_day HAVING views > 0
"""
