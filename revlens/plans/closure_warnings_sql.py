"""Reference SQL (DuckDB) stating what the closure-warning jobs return."""

from revlens.plans.harbingers_sql import HARBINGER_RANKING

LEAD_TIMES = """
WITH closings AS (
  SELECT DISTINCT business_id, try_cast(closed_on AS DATE) AS closed_on FROM closures
  WHERE try_cast(closed_on AS DATE) IS NOT NULL
    AND business_id IN (SELECT business_id FROM businesses WHERE is_open = 0)),
warnings AS (
  SELECT user_id, business_id, try_cast(date AS DATE) AS warned FROM reviews
  WHERE stars < 3 AND user_id IS NOT NULL AND try_cast(date AS DATE) IS NOT NULL),
matched AS (
  SELECT w.user_id, w.business_id, w.warned, min(c.closed_on) AS closed_on
  FROM warnings w JOIN closings c ON c.business_id = w.business_id AND c.closed_on >= w.warned
  GROUP BY ALL)
SELECT user_id, business_id, closed_on, max(closed_on - warned) AS longest_lead_days,
       min(closed_on - warned) AS shortest_lead_days
FROM matched GROUP BY user_id, business_id, closed_on
"""

WATCHLIST = f"""
WITH harbingers AS (SELECT user_id, "count" AS closures FROM ({HARBINGER_RANKING}) h WHERE user_id IS NOT NULL),
bad AS (
  SELECT DISTINCT business_id, user_id FROM reviews
  WHERE stars < 3 AND user_id IS NOT NULL
    AND business_id IN (SELECT business_id FROM businesses WHERE is_open = 1)
    AND business_id NOT IN (SELECT business_id FROM businesses WHERE is_open = 0))
SELECT b.business_id, count(h.user_id) AS harbingers, CAST(sum(h.closures) AS BIGINT) AS closures,
       count(*) AS bad_reviewers
FROM bad b LEFT JOIN harbingers h ON h.user_id = b.user_id
GROUP BY b.business_id HAVING count(h.user_id) > 0
ORDER BY harbingers DESC, closures DESC, b.business_id
"""

HIT_RATES = """
WITH b AS (SELECT business_id, bool_or(is_open = 0) AS closed FROM businesses
           WHERE is_open IS NOT NULL GROUP BY business_id),
rated AS (SELECT r.user_id, r.business_id, bool_or(r.stars < 3) AS bad, any_value(b.closed) AS closed
          FROM reviews r JOIN b ON b.business_id = r.business_id
          WHERE r.user_id IS NOT NULL AND r.stars IS NOT NULL GROUP BY r.user_id, r.business_id),
counts AS (SELECT user_id, count(*) FILTER (bad) AS bad_rated, count(*) FILTER (bad AND closed) AS bad_closed,
                  count(*) FILTER (NOT bad) AS well_rated, count(*) FILTER (NOT bad AND closed) AS well_closed
           FROM rated GROUP BY user_id)
SELECT *, bad_closed / bad_rated AS bad_closed_share,
       CASE WHEN well_rated > 0 THEN well_closed / well_rated END AS well_closed_share
FROM counts WHERE bad_rated > 0
"""
