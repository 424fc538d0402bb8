"""DuckDB SQL equivalents of the web queries, run against views named after the feeds."""

# CTEs for all requests with epoch-second timestamps, and for page requests (excluding static assets).
REQUESTS_CTE = r"""
timed AS (SELECT ip, url, epoch(ts)::BIGINT AS sec FROM access_log WHERE ts IS NOT NULL),
page_requests AS (
    SELECT ip, sec, split_part(url, '?', 1) AS page FROM timed
    WHERE page <> '' AND NOT regexp_matches(translate(page, 'CGIJNOPS', 'cgijnops'), '\.(css|js|png|jpg|ico)$'))"""

# The `page_moves` CTE has one row per page-to-page transition by an IP address.
NAVIGATION_EDGES_CTE = f"""{REQUESTS_CTE},
page_moves AS (
    SELECT ip, lag(page) OVER by_ip AS from_page, page AS to_page FROM page_requests WHERE ip IS NOT NULL
    WINDOW by_ip AS (PARTITION BY ip ORDER BY sec, page)
    QUALIFY from_page <> to_page AND sec - lag(sec) OVER by_ip <= 1800)"""


def build_top_five_sql(relation: str, key: str) -> str:
    """Build a query for the five most frequent `key` values in `relation` per ten-minute sliding window."""
    return f"""
SELECT make_timestamp(end_sec * 1000000) AS window_end,
       (row_number() OVER (PARTITION BY end_sec ORDER BY cnt DESC, {key}))::INTEGER AS rnk, {key}, cnt
FROM (SELECT end_sec, {key}, count(*) AS cnt
      FROM (SELECT {key}, (sec // 5 + unnest(range(1, 121))) * 5 AS end_sec FROM {relation} WHERE {key} IS NOT NULL)
      GROUP BY ALL)
QUALIFY rnk <= 5"""


def build_url_reports_sql(relation: str) -> str:
    """Build a query that formats the top five URLs in `relation` as one text report per window."""
    return f"""
SELECT window_end,
       repeat('=', 36) || chr(10) || ' 时间: ' || strftime(window_end, '%Y-%m-%d %H:%M:%S.0') || chr(10)
       || string_agg('No' || rnk || ': URL=' || url || ' 流量=' || cnt || chr(10), '' ORDER BY rnk)
       || repeat('=', 36) || chr(10) || chr(10) AS report
FROM ({build_top_five_sql(relation, "url")}) GROUP BY window_end"""


HOT_URLS = f"WITH {REQUESTS_CTE} {build_top_five_sql('timed', 'url')}"

HOT_URL_REPORTS = f"WITH {REQUESTS_CTE} {build_url_reports_sql('timed')}"

HOT_PAGES = f"WITH {REQUESTS_CTE} {build_top_five_sql('page_requests', 'page')}"

REQUEST_FLOODS = f"""
WITH {REQUESTS_CTE},
loads AS (
    SELECT ip, make_timestamp(sec * 1000000) AS sent_at,
           count(*) OVER (PARTITION BY ip ORDER BY sec RANGE BETWEEN 59 PRECEDING AND CURRENT ROW) AS recent
    FROM timed WHERE ip IS NOT NULL)
SELECT ip, count(*) AS requests, count(*) FILTER (recent > 30) AS flood_requests, max(recent) AS peak_load,
       min(sent_at) FILTER (recent > 30) AS first_flood_at, max(sent_at) FILTER (recent > 30) AS last_flood_at
FROM loads GROUP BY ip HAVING max(recent) > 30
"""

PAGE_TRANSITIONS = f"""
WITH {NAVIGATION_EDGES_CTE}
SELECT from_page, to_page, count(*) AS moves, count(DISTINCT ip) AS visitors,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM page_moves GROUP BY from_page, to_page
"""

PAGE_CLICK_DEPTH = f"""
WITH RECURSIVE {NAVIGATION_EDGES_CTE},
moved AS (SELECT from_page AS page FROM page_moves UNION SELECT to_page FROM page_moves),
reached(page, depth) USING KEY (page) AS (
    SELECT page, 0 FROM moved WHERE page = '/'
    UNION ALL
    SELECT DISTINCT to_page, depth + 1 FROM reached JOIN page_moves ON from_page = reached.page
    WHERE to_page NOT IN (SELECT page FROM recurring.reached))
SELECT page, depth FROM moved LEFT JOIN reached USING (page)
"""

URL_SPIKES = f"""
WITH {REQUESTS_CTE},
counts AS (SELECT url, sec // 600 AS slot, count(*) AS cnt FROM timed WHERE url IS NOT NULL GROUP BY ALL)
SELECT url, make_timestamp((slot + 1) * 600 * 1000000) AS window_end, cnt,
       coalesce(sum(cnt) OVER hour_before, 0)::BIGINT AS prior_cnt
FROM counts WINDOW hour_before AS (PARTITION BY url ORDER BY slot RANGE BETWEEN 6 PRECEDING AND 1 PRECEDING)
QUALIFY cnt >= 10 AND cnt > prior_cnt
"""

VISITS = f"""
WITH {REQUESTS_CTE},
paused AS (
    SELECT *, coalesce(sec - lag(sec) OVER (PARTITION BY ip ORDER BY sec) > 1800, true) AS starts
    FROM timed WHERE ip IS NOT NULL AND url IS NOT NULL),
numbered AS (SELECT *, count_if(starts) OVER (PARTITION BY ip ORDER BY sec) AS visit FROM paused)
SELECT ip, make_timestamp(min(sec) * 1000000) AS started_at, make_timestamp(max(sec) * 1000000) AS ended_at,
       count(*) AS requests, first(url ORDER BY sec, url) AS entry_url, last(url ORDER BY sec, url) AS exit_url
FROM numbered GROUP BY ip, visit
"""

# Exact reference values for the approximate query.
EXACT_WINDOW_VISITORS = f"""
WITH {REQUESTS_CTE}
SELECT make_timestamp(end_sec * 1000000) AS window_end, count(*) AS requests, count(DISTINCT ip) AS visitors
FROM (SELECT ip, (sec // 5 + unnest(range(1, 121))) * 5 AS end_sec FROM timed WHERE ip IS NOT NULL)
GROUP BY end_sec
"""
