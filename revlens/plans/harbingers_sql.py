"""Reference SQL (DuckDB dialect) stating what the harbinger jobs return.

Each constant is one self-contained query over the raw tables registered as views named
``businesses`` and ``reviews``. The tests run them in DuckDB and compare with the Spark
jobs.
"""

BAD_REVIEW_PAIRS = """
SELECT DISTINCT business_id, user_id FROM reviews WHERE stars < 3
"""

CLOSED_BUSINESS_LISTINGS = """
SELECT business_id, name FROM businesses WHERE is_open = 0
"""

CLOSED_BUSINESS_REVIEWERS = f"""
SELECT c.business_id, c.name, r.user_id
FROM ({CLOSED_BUSINESS_LISTINGS}) c
JOIN ({BAD_REVIEW_PAIRS}) r ON r.business_id = c.business_id
"""

HARBINGER_RANKING = f"""
SELECT user_id, count(*) AS "count"
FROM ({CLOSED_BUSINESS_REVIEWERS}) j
GROUP BY user_id
ORDER BY "count" DESC, user_id ASC NULLS FIRST
"""

TOP_HARBINGERS = HARBINGER_RANKING + " LIMIT 20"

TOP_HARBINGER = HARBINGER_RANKING + " LIMIT 1"

CLOSED_BUSINESS_BAD_REVIEWER_COUNTS = f"""
SELECT c.business_id, count(DISTINCT r.user_id) AS bad_reviewers
FROM (SELECT DISTINCT business_id FROM businesses WHERE is_open = 0) c
LEFT JOIN ({BAD_REVIEW_PAIRS}) r ON r.business_id = c.business_id
GROUP BY c.business_id
"""

CLOSURES_BY_CITY = f"""
WITH b AS (SELECT business_id, is_open, lower(trim(city, ' ')) AS city FROM businesses
           WHERE business_id IS NOT NULL),
per_city AS (SELECT city, count(DISTINCT business_id) AS businesses,
                    count(DISTINCT CASE WHEN is_open = 0 THEN business_id END) AS closed_businesses
             FROM b GROUP BY city),
closed AS (SELECT DISTINCT business_id, city FROM b WHERE is_open = 0),
warned AS (SELECT c.city, count(DISTINCT r.user_id) AS harbingers
           FROM ({BAD_REVIEW_PAIRS}) r JOIN closed c ON c.business_id = r.business_id
           WHERE r.user_id IS NOT NULL GROUP BY c.city)
SELECT p.city, p.businesses, p.closed_businesses, coalesce(w.harbingers, 0) AS harbingers,
       p.closed_businesses / p.businesses AS closed_share
FROM per_city p LEFT JOIN warned w ON w.city IS NOT DISTINCT FROM p.city
"""
