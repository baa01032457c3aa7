"""Reference SQL (DuckDB dialect) stating what the keyed-table and quality jobs return.

Each constant is one self-contained query over the raw tables registered as views named
``businesses``, ``reviews``, ``users`` and ``review_updates``. The tests run them in
DuckDB and compare with the Spark jobs.
"""

SCAN_REVIEWS = """
SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date FROM reviews
"""

SCAN_BUSINESSES = """
SELECT business_id, name, is_open, categories, attributes.BusinessParking.lot AS parking_lot
FROM businesses
"""

SCAN_USERS = """
SELECT user_id, friends FROM users
"""

REVIEW_KEY_VIOLATIONS = """
SELECT review_id, count(*) AS "count" FROM reviews
WHERE review_id IS NOT NULL GROUP BY review_id HAVING count(*) > 1
"""

BUSINESS_KEY_VIOLATIONS = """
SELECT business_id, count(*) AS "count" FROM businesses
WHERE business_id IS NOT NULL GROUP BY business_id HAVING count(*) > 1
"""

REVIEW_NULL_VIOLATIONS = """
SELECT 'stars' AS column_name, count(*) FILTER (WHERE stars IS NULL) AS null_count FROM reviews
UNION ALL SELECT 'review_id', count(*) FILTER (WHERE review_id IS NULL) FROM reviews
UNION ALL SELECT 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM reviews
UNION ALL SELECT 'business_id', count(*) FILTER (WHERE business_id IS NULL) FROM reviews
"""

BUSINESS_NULL_VIOLATIONS = """
SELECT 'is_open' AS column_name, count(*) FILTER (WHERE is_open IS NULL) AS null_count FROM businesses
UNION ALL SELECT 'business_id', count(*) FILTER (WHERE business_id IS NULL) FROM businesses
"""

FRACTIONAL_STAR_REVIEWS = """
SELECT review_id, stars FROM reviews WHERE stars IS NOT NULL AND stars % 1 <> 0
"""

REVIEWS_WITHOUT_BUSINESS = """
SELECT review_id, business_id FROM reviews r
WHERE business_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM businesses b WHERE b.business_id = r.business_id)
"""

REVIEWS_WITHOUT_USER = """
SELECT review_id, user_id FROM reviews r
WHERE user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = r.user_id)
"""

RELISTED_BUSINESSES = """
SELECT business_id,
       count(*) FILTER (WHERE is_open = 1) AS open_rows,
       count(*) FILTER (WHERE is_open = 0) AS closed_rows,
       count(*) FILTER (WHERE is_open IS NULL) AS null_rows
FROM businesses
GROUP BY business_id
HAVING count(DISTINCT is_open) + max(CASE WHEN is_open IS NULL THEN 1 ELSE 0 END) > 1
"""

QUARANTINE_REVIEWS = """
WITH staged AS (
  SELECT review_id, user_id, business_id, stars,
         CASE WHEN review_id IS NULL OR user_id IS NULL OR business_id IS NULL OR stars IS NULL
              THEN 'null_field'
              WHEN stars % 1 <> 0 THEN 'fractional_stars' END AS early
  FROM reviews
), repeated AS (
  SELECT review_id FROM staged WHERE early IS NULL GROUP BY review_id HAVING count(*) > 1
)
SELECT s.review_id, s.user_id, s.business_id, s.stars,
       coalesce(s.early, CASE WHEN r.review_id IS NOT NULL THEN 'repeated_key' END) AS reason
FROM staged s LEFT JOIN repeated r ON s.early IS NULL AND r.review_id = s.review_id
"""

LOAD_TABLES = """
WITH checks AS (
  SELECT 'businesses' AS table_name, 'null' AS "check", 'business_id' AS column_name,
         count(*) FILTER (WHERE business_id IS NULL) AS violations FROM businesses
  UNION ALL SELECT 'businesses', 'null', 'is_open', count(*) FILTER (WHERE is_open IS NULL) FROM businesses
  UNION ALL SELECT 'businesses', 'repeated_key', 'business_id', count(*) FROM (
    SELECT business_id FROM businesses WHERE business_id IS NOT NULL
    GROUP BY business_id HAVING count(*) > 1) k
  UNION ALL SELECT 'reviews', 'null', 'review_id', count(*) FILTER (WHERE review_id IS NULL) FROM reviews
  UNION ALL SELECT 'reviews', 'null', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM reviews
  UNION ALL SELECT 'reviews', 'null', 'business_id', count(*) FILTER (WHERE business_id IS NULL) FROM reviews
  UNION ALL SELECT 'reviews', 'null', 'stars', count(*) FILTER (WHERE stars IS NULL) FROM reviews
  UNION ALL SELECT 'reviews', 'fractional', 'stars',
         count(*) FILTER (WHERE stars IS NOT NULL AND stars % 1 <> 0) FROM reviews
  UNION ALL SELECT 'reviews', 'repeated_key', 'review_id', count(*) FROM (
    SELECT review_id FROM reviews WHERE review_id IS NOT NULL
    GROUP BY review_id HAVING count(*) > 1) k
)
SELECT table_name, "check", column_name, violations FROM checks WHERE violations > 0
"""

# The keyed review rows a stored table keeps: usable rows, copies collapsed, ids that
# still carry several distinct rows left out.
STORED_REVIEWS = """
SELECT review_id, user_id, business_id, CAST(stars AS BIGINT) AS stars
FROM (SELECT DISTINCT review_id, user_id, business_id, stars FROM reviews
      WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL
        AND stars IS NOT NULL AND stars % 1 = 0) d
WHERE review_id IN (
  SELECT review_id FROM (SELECT DISTINCT review_id, user_id, business_id, stars FROM reviews
      WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL
        AND stars IS NOT NULL AND stars % 1 = 0) d2
  GROUP BY review_id HAVING count(*) = 1)
"""

# What a streamed ingest stores: ids whose distinct rows are exactly one usable row.
INGESTED_REVIEWS = """
WITH d AS (SELECT DISTINCT review_id, user_id, business_id, stars FROM reviews WHERE review_id IS NOT NULL)
SELECT review_id, user_id, business_id, CAST(stars AS BIGINT) AS stars FROM d
WHERE review_id IN (SELECT review_id FROM d GROUP BY review_id HAVING count(*) = 1)
  AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL AND stars % 1 = 0
"""

STORED_BUSINESSES = """
SELECT business_id, is_open, name
FROM (SELECT DISTINCT business_id, is_open, name FROM businesses
      WHERE business_id IS NOT NULL AND is_open IS NOT NULL) d
WHERE business_id IN (
  SELECT business_id FROM (SELECT DISTINCT business_id, is_open, name FROM businesses
      WHERE business_id IS NOT NULL AND is_open IS NOT NULL) d2
  GROUP BY business_id HAVING count(*) = 1)
"""

HARBINGERS_FROM_TABLES = f"""
SELECT r.user_id, count(*) AS "count"
FROM (SELECT DISTINCT business_id, user_id FROM ({STORED_REVIEWS}) sr WHERE stars < 3) r
JOIN ({STORED_BUSINESSES}) b ON b.business_id = r.business_id
WHERE b.is_open = 0
GROUP BY r.user_id
ORDER BY "count" DESC, r.user_id ASC NULLS FIRST
"""

APPEND_REVIEW_DELIVERY = f"""
WITH checks AS (
  SELECT 'null' AS "check", 'review_id' AS column_name,
         count(*) FILTER (WHERE review_id IS NULL) AS violations FROM review_updates
  UNION ALL SELECT 'null', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM review_updates
  UNION ALL SELECT 'null', 'business_id', count(*) FILTER (WHERE business_id IS NULL) FROM review_updates
  UNION ALL SELECT 'null', 'stars', count(*) FILTER (WHERE stars IS NULL) FROM review_updates
  UNION ALL SELECT 'fractional', 'stars',
         count(*) FILTER (WHERE stars IS NOT NULL AND stars % 1 <> 0) FROM review_updates
  UNION ALL SELECT 'repeated_key', 'review_id', count(*) FROM (
    SELECT review_id FROM review_updates WHERE review_id IS NOT NULL
    GROUP BY review_id HAVING count(*) > 1) k
  UNION ALL SELECT 'stored_key', 'review_id', count(*) FROM (
    SELECT DISTINCT review_id FROM review_updates
    WHERE review_id IN (SELECT review_id FROM ({STORED_REVIEWS}) s)) k
)
SELECT "check", column_name, violations FROM checks WHERE violations > 0
"""

UPSERT_REVIEW_DELIVERY = f"""
WITH stored AS ({STORED_REVIEWS}),
d AS (SELECT DISTINCT review_id, user_id, business_id, stars FROM review_updates
      WHERE review_id IS NOT NULL),
applied_ids AS (SELECT review_id FROM d GROUP BY review_id HAVING count(*) = 1),
applied AS (
  SELECT review_id, user_id, business_id, CAST(stars AS BIGINT) AS stars FROM d
  WHERE review_id IN (SELECT review_id FROM applied_ids)
    AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL AND stars % 1 = 0
)
SELECT * FROM stored WHERE review_id NOT IN (SELECT review_id FROM applied)
UNION ALL
SELECT * FROM applied
"""

PROJECT_REVIEWS = """
SELECT stars, business_id, user_id, review_id FROM reviews
"""

PROJECT_BUSINESSES = """
SELECT is_open, business_id, name FROM businesses
"""

REVIEW_LINES = """
WITH l AS (SELECT line, json_valid(line) AND left(ltrim(line, E' \\t\\r\\n'), 1) = '{' AS is_object FROM review_lines
           WHERE trim(line, E' \\t\\r\\n') <> ''),
typed AS (SELECT line, is_object AND coalesce(json_type(j, '$.review_id'), 'NULL') IN ('VARCHAR', 'NULL')
                       AND coalesce(json_type(j, '$.user_id'), 'NULL') IN ('VARCHAR', 'NULL')
                       AND coalesce(json_type(j, '$.business_id'), 'NULL') IN ('VARCHAR', 'NULL')
                       AND coalesce(json_type(j, '$.stars'), 'NULL') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL') AS sound,
                 CASE WHEN sound THEN j END AS o
          FROM (SELECT *, CASE WHEN is_object THEN line::JSON END AS j FROM l))
SELECT o->>'$.review_id', o->>'$.user_id', o->>'$.business_id', CAST(o->>'$.stars' AS DOUBLE),
       CASE WHEN NOT sound THEN line END FROM typed"""
