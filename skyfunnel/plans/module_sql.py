"""Reference SQL (DuckDB dialect) for the page module jobs, over views named after the input tables."""

from skyfunnel.plans.reference_sql import _BOOKINGS, _HOSTS_OK, _INTERACTIONS, _RP, _TRACKING, POPUP_ORIGIN_V2_SQL

_KNOWN = "visitor NOT IN ('', 'n/a')"
_IN_TIME = "k.book_ts > {since} AND CAST(k.book_ts AS DATE) - CAST({since} AS DATE) <= 31 AND k.booking_id IS NOT NULL"

TRACKING_OUTAGES_SQL = """WITH c AS (
  SELECT upper(airline_code) AS airline, event_category AS module, CAST(__createdat AS DATE) AS day, count(*) AS n
  FROM tracking_events GROUP BY ALL
),
g AS (
  SELECT airline, module, CAST(day AS DATE) AS day
  FROM (SELECT DISTINCT airline, module FROM c), range(DATE '2023-12-20', DATE '2024-04-01', INTERVAL 1 DAY) r(day)
),
f AS (
  SELECT g.*, coalesce(n, 0) AS n
  FROM g LEFT JOIN c ON g.airline IS NOT DISTINCT FROM c.airline AND g.module IS NOT DISTINCT FROM c.module AND g.day = c.day
),
u AS (
  SELECT *, median(n) OVER (PARTITION BY airline, module, dayofweek(day) ORDER BY day ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS usual FROM f
),
o AS (
  SELECT *, usual >= 10 AND n < usual / 2 AS low FROM u WHERE day >= DATE '2024-01-17'
),
r AS (SELECT *, count(*) FILTER (NOT low) OVER (PARTITION BY airline, module ORDER BY day) AS run FROM o)
SELECT airline, module, min(day) AS first_day, max(day) AS last_day, count(*) AS days, CAST(sum(n) AS BIGINT) AS events, sum(usual - n) AS missing
FROM r WHERE low GROUP BY airline, module, run"""

MODULE_JOURNEY_FUNNEL_SQL = (
    f"WITH {_TRACKING}{_RP},{_BOOKINGS}, o AS ({POPUP_ORIGIN_V2_SQL})"
    + f""",
v AS (SELECT module, visitor, min(event_ts) AS view_ts FROM rp WHERE {_KNOWN} GROUP BY ALL),
s AS (
  SELECT v.*, o.event_ts FROM v JOIN o ON o.visitor = v.visitor AND o.origin_module = v.module AND o.action = 'fsi' AND o.event_ts > v.view_ts
),
w AS (SELECT module, visitor, epoch_us(min(event_ts)) - epoch_us(any_value(view_ts)) AS waited FROM s GROUP BY ALL),
b AS (SELECT DISTINCT module, s.visitor FROM s JOIN k ON k.visitor = s.visitor AND {_IN_TIME.format(since="s.event_ts")})
SELECT module, count(*) AS viewers, count(waited) AS searchers, count(b.visitor) AS bookers, median(waited) / 1e6 AS median_seconds
FROM v LEFT JOIN w USING (module, visitor) LEFT JOIN b USING (module, visitor) GROUP BY module"""
)

MODULE_EXPOSURE_LIFT_SQL = f"""WITH {_INTERACTIONS}{_RP},{_BOOKINGS},
e AS (
  SELECT visitor, count(*) AS n, min(event_ts) AS first_ts
  FROM (SELECT visitor, event_ts FROM ri UNION ALL SELECT visitor, event_ts FROM rp WHERE {_KNOWN}) GROUP BY visitor
),
a AS (
  SELECT visitor, floor(log2(n)) AS bracket,
    CAST(EXISTS (SELECT 1 FROM k WHERE k.visitor = e.visitor AND {_IN_TIME.format(since="e.first_ts")}) AS INTEGER) AS booked
  FROM e
),
m AS (
  SELECT d.module, a.*, EXISTS (SELECT 1 FROM rp WHERE rp.module = d.module AND rp.visitor = a.visitor) AS saw
  FROM (SELECT DISTINCT module FROM rp WHERE {_KNOWN}) d, a
),
g AS (
  SELECT module, bracket, count(*) FILTER (saw) AS seen, sum(booked) FILTER (saw) AS seen_booked, avg(booked) FILTER (NOT saw) AS other_share
  FROM m GROUP BY ALL HAVING count(*) FILTER (saw) > 0 AND count(*) FILTER (NOT saw) > 0
),
t AS (
  SELECT module, CAST(sum(seen) AS BIGINT) AS visitors, sum(seen_booked) / sum(seen) AS booked_share, sum(seen * other_share) / sum(seen) AS expected_share
  FROM g GROUP BY module
)
SELECT *, booked_share / nullif(expected_share, 0) AS lift FROM t"""

AIRLINE_PEER_BENCHMARK_SQL = f"""WITH {_TRACKING},
x AS (
  SELECT airline_code AS airline, __createdat AS event_ts, emcid AS visitor, event_category AS module, event_action AS action,
    CASE WHEN event_action IN ('fsi', 'open-booking-popup') THEN r ELSE 'n/a' END AS route
  FROM (SELECT * REPLACE (upper(airline_code) AS airline_code) FROM tv)
  WHERE airline_code IN (SELECT airline_code FROM report_settings) AND emcid NOT IN ('', 'n/a') AND {_HOSTS_OK.format(u="url")}
    AND __createdat >= TIMESTAMP '2024-03-01' AND __createdat < TIMESTAMP '2024-04-01'
),
v AS (
  SELECT airline, module, count(DISTINCT visitor) AS viewers FROM x
  WHERE action IN ('pageview', 'viewable-impression') AND module NOT LIKE '%booking-popup%' GROUP BY ALL
),
c AS (
  SELECT x.*, b.farenetconfirmationid AS booking_id, row_number() OVER (
    PARTITION BY x.airline, x.visitor, b.farenetconfirmationid
    ORDER BY date_diff('second', x.event_ts, b.__createdat), module NULLS LAST) AS rn
  FROM x JOIN booking_confirmations b ON upper(b.airlineiatacode) = x.airline AND b.emcid = x.visitor AND b.__createdat > x.event_ts
    AND CAST(b.__createdat AS DATE) - CAST(x.event_ts AS DATE) <= 31 AND b.totalpriceusd IS NOT NULL AND b.farenetconfirmationid IS NOT NULL
  WHERE action NOT IN ('pageview', 'viewable-impression')
),
r AS (
  SELECT *, bookings / viewers AS rate
  FROM (SELECT v.*, (SELECT count(*) FROM c WHERE rn = 1 AND c.airline = v.airline AND c.module = v.module) AS bookings FROM v)
)
SELECT *, (SELECT median(p.rate) FROM r p WHERE p.module = r.module AND p.airline != r.airline) AS peer_rate,
  CAST(1 + (SELECT count(*) FROM r p WHERE p.module = r.module AND p.rate > r.rate) AS INTEGER) AS rank
FROM r"""

FIRST_FARE_RESPONSE_SQL = f"""WITH {_INTERACTIONS},{_BOOKINGS},
s AS (
  SELECT visitor, upper(route) AS route, event_ts, CAST(fare * 100 AS BIGINT) AS cents FROM ri WHERE action = 'fsi' AND route != '' AND fare > 0
),
c AS (SELECT visitor, route, min(event_ts) AS first_ts, first(cents ORDER BY event_ts, cents) AS cents FROM s GROUP BY ALL),
u AS (SELECT route, CAST(2 * median(cents) AS BIGINT) AS twice_usual FROM c GROUP BY route),
b AS (
  SELECT CAST(least(cents * 20 // twice_usual * 10, 200) AS INTEGER) AS band,
    EXISTS (SELECT 1 FROM k WHERE k.visitor = c.visitor AND k.booked_route = c.route AND {_IN_TIME.format(since="c.first_ts")}) AS booked
  FROM c JOIN u USING (route)
)
SELECT band, count(*) AS cases, count(*) FILTER (booked) AS booked, count(*) FILTER (booked) / count(*) AS share FROM b GROUP BY band"""
