"""Reference SQL (DuckDB dialect) for the journey and campaign jobs, over views named after the input tables.

Each statement looks at single events and bookings, where the Spark jobs work on summaries of them.
"""

from skyfunnel.plans.reference_sql import _INTERACTIONS, _PAIRS, _PASSIVE, _TRACKING

_KNOWN = "emcid NOT IN ('', 'n/a')"

VISITOR_SESSIONS_SQL = f"""WITH {_TRACKING},
e AS (
  SELECT emcid AS visitor, upper(airline_code) AS airline, __createdat AS ts, event_category AS module, event_action AS action
  FROM tv WHERE {_KNOWN}
),
n AS (
  SELECT *, sum(begins) OVER (PARTITION BY visitor, airline ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit
  FROM (
    SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY visitor, airline ORDER BY ts) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
    FROM e)
),
v AS (
  SELECT visitor, airline, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS events,
    count(*) FILTER (action = 'fsi') AS searches, count(*) FILTER (action = 'open-booking-popup') AS popup_opens,
    first(module ORDER BY ts, module NULLS LAST) AS entry_module, first(module ORDER BY ts DESC, module NULLS LAST) AS exit_module
  FROM n GROUP BY visitor, airline, visit
)
SELECT v.*, (
  SELECT count(DISTINCT farenetconfirmationid) FROM booking_confirmations b
  WHERE b.emcid = v.visitor AND upper(b.airlineiatacode) IS NOT DISTINCT FROM v.airline
    AND b.__createdat BETWEEN v.visit_start AND v.visit_end + INTERVAL 30 MINUTE) AS bookings
FROM v"""

VISITOR_RETURN_COHORTS_SQL = f"""WITH {_TRACKING},
w AS (
  SELECT DISTINCT upper(airline_code) AS airline, emcid, CAST(date_trunc('week', __createdat) AS DATE) AS week
  FROM tv WHERE {_KNOWN}
),
c AS (SELECT *, min(week) OVER (PARTITION BY airline, emcid) AS cohort_week FROM w),
g AS (
  SELECT airline, cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_later, count(*) AS visitors
  FROM c GROUP BY ALL
)
SELECT g.*, g.visitors / z.visitors AS share
FROM g JOIN g z ON g.airline IS NOT DISTINCT FROM z.airline AND g.cohort_week = z.cohort_week AND z.weeks_later = 0"""

ROUTE_RECOMMENDATIONS_SQL = f"""WITH {_TRACKING},
h AS (SELECT DISTINCT emcid, upper(r) AS route FROM tv WHERE event_action = 'fsi' AND {_KNOWN} AND r != ''),
p AS (
  SELECT a.route, b.route AS also_route, count(*) AS common_searchers,
    row_number() OVER (PARTITION BY a.route ORDER BY count(*) DESC, b.route) AS rank
  FROM h a JOIN h b ON a.emcid = b.emcid AND a.route != b.route GROUP BY 1, 2
)
SELECT route, CAST(rank AS INTEGER) AS rank, also_route, common_searchers,
  common_searchers / (SELECT count(*) FROM h WHERE h.route = p.route) AS share
FROM p WHERE rank <= 5"""

PATHS_TO_BOOKING_SQL = f"""WITH {_PAIRS},
t AS (
  SELECT c.visitor, c.booking_id, c.price, ri.module, min(ri.event_ts) AS first_ts, count(*) AS touches
  FROM credit c JOIN ri ON ri.visitor = c.visitor AND ri.event_ts < c.book_ts
    AND CAST(c.book_ts AS DATE) - CAST(ri.event_ts AS DATE) <= 31
  WHERE c.booking_id IS NOT NULL GROUP BY ALL
),
b AS (
  SELECT visitor, booking_id, price, sum(touches) AS touches,
    coalesce(string_agg(module, ' > ' ORDER BY first_ts, module), '') AS path
  FROM t GROUP BY ALL
)
SELECT path, count(*) AS bookings, CAST(sum(price) AS DECIMAL(38, 2)) AS revenue, CAST(sum(touches) AS BIGINT) AS touches
FROM b GROUP BY path"""

_TAGGED_URL = r"regexp_replace(regexp_replace({u}, '%3[Ff]', '?', 'g'), '%23', '#', 'g')"

CAMPAIGN_CREDIT_SQL = (
    "WITH "
    + _PAIRS
    + _PASSIVE[len(_TRACKING) :]
    + """,
u AS (
  SELECT __createdat AS event_ts, emcid AS visitor, event_action AS action, """
    + _TAGGED_URL.format(u="url")
    + """ AS url
  FROM tv
  WHERE upper(airline_code) = 'XX' AND __createdat >= TIMESTAMP '2024-01-17' AND __createdat < TIMESTAMP '2024-04-01'
    AND emcid NOT IN ('', 'n/a')
    AND NOT regexp_matches(url, '://[a-z]+-[a-z]+.') AND NOT regexp_matches(url, '://[a-z]+_[a-z]+.')
    AND event_action IS NOT NULL
    AND (event_action NOT IN ('pageview', 'viewable-impression') OR event_category NOT LIKE '%booking-popup%')
),
q AS (
  SELECT *, string_split(split_part(url[strpos(url, '?') + 1 :], '#', 1), '&') AS parts
  FROM u WHERE strpos(url, '?') > 0
),
t AS (
  SELECT * FROM (
    SELECT event_ts, visitor, action, coalesce(
      list_filter(parts, lambda x: starts_with(x, 'utm_source=') AND length(x) > 11)[1][12:],
      list_filter(parts, lambda x: starts_with(x, 'promo=') AND length(x) > 6)[1][7:]) AS campaign
    FROM q)
  WHERE campaign IS NOT NULL
),
w AS (
  SELECT * FROM (
    SELECT t.event_ts, t.campaign, k.price, row_number() OVER (
      PARTITION BY k.visitor, k.booking_id ORDER BY k.book_ts - t.event_ts, t.event_ts DESC, t.campaign, k.price DESC) AS rn
    FROM t JOIN k ON t.visitor = k.visitor AND t.event_ts < k.book_ts
      AND CAST(k.book_ts AS DATE) - CAST(t.event_ts AS DATE) <= 31
    WHERE k.booking_id IS NOT NULL)
  WHERE rn = 1
)
SELECT t.*, coalesce(c.bookings, 0) AS bookings, CAST(coalesce(c.revenue, 0) AS DECIMAL(38, 2)) AS revenue
FROM (
  SELECT CAST(event_ts AS DATE) AS search_date, campaign, count(DISTINCT visitor) AS visitors, count(*) FILTER (action = 'fsi') AS searches
  FROM t GROUP BY ALL) t
LEFT JOIN (
  SELECT CAST(event_ts AS DATE) AS search_date, campaign, count(*) AS bookings, sum(price) AS revenue FROM w GROUP BY ALL) c
USING (search_date, campaign)"""
)

RETARGETING_AUDIENCE_SQL = (
    "WITH "
    + _INTERACTIONS
    + """,
s AS (
  SELECT visitor, upper(route) AS route, count(*) AS searches, max(event_ts) AS last_search, min(fare) FILTER (fare > 0) AS lowest_fare
  FROM ri WHERE event_ts >= TIMESTAMP '2024-03-01' AND action = 'fsi' AND route != '' GROUP BY 1, 2
)
SELECT * FROM s WHERE NOT EXISTS (
  SELECT 1 FROM booking_confirmations b
  WHERE b.emcid = s.visitor AND upper(b.airlineiatacode) = 'XX' AND b.__createdat > s.last_search AND b.__createdat < TIMESTAMP '2024-04-01')"""
)
