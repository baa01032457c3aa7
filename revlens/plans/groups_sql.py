"""Reference SQL (DuckDB dialect) stating what the friend-graph jobs return.

Each constant is one self-contained query over the raw tables registered as views named
``users``, ``reviews`` and ``businesses``. Friend groups are computed by a recursive
reachability query: the smallest id of a group reaches every member through ids larger
than itself. The tests run these in DuckDB and compare with the Spark jobs.
"""

from revlens.plans.harbingers_sql import HARBINGER_RANKING

FRIEND_EDGES = """
SELECT DISTINCT user_id AS src, trim(tok, ' ') AS dst
FROM (SELECT user_id, unnest(string_split(friends, ',')) AS tok
      FROM users WHERE user_id IS NOT NULL AND friends IS NOT NULL) t
WHERE tok <> 'None'
"""

FRIEND_VERTICES = f"""
SELECT user_id AS id FROM users WHERE user_id IS NOT NULL
UNION
SELECT dst FROM ({FRIEND_EDGES}) e
"""

FRIEND_GRAPH_SUMMARY = f"""
SELECT (SELECT count(*) FROM ({FRIEND_VERTICES}) v) AS vertices,
       count(*) AS edges,
       count(*) FILTER (WHERE src = dst) AS self_loops
FROM ({FRIEND_EDGES}) e
"""

EDGE_QUALITY_COUNTS = f"""
SELECT count(*) FILTER (WHERE contains(dst, ' ')) AS targets_with_space,
       count(*) FILTER (WHERE dst = 'None') AS targets_none
FROM ({FRIEND_EDGES}) e
"""

FRIENDS_WITHOUT_USER = f"""
SELECT dst AS id, count(*) AS listed_by
FROM ({FRIEND_EDGES}) e
WHERE dst NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
GROUP BY dst
"""

FRIEND_TOKEN_REPORT = """
WITH toks AS (
  SELECT user_id, friends, string_split(friends, ',') AS t FROM users
), per_row AS (
  SELECT
    CASE WHEN friends IS NULL THEN 1 ELSE 0 END AS null_lists,
    coalesce(len(t), 0) AS tokens,
    coalesce(len(list_filter(t, lambda x: x = 'None')), 0) AS none_dropped,
    coalesce(len(list_filter(t, lambda x: x <> 'None' AND trim(x, ' ') = 'None')), 0) AS none_kept,
    coalesce(len(list_filter(t, lambda x: trim(x, ' ') = '')), 0) AS empty_tokens,
    coalesce(len(list_filter(t, lambda x: trim(x, ' ') = user_id)), 0) AS self_tokens,
    coalesce(len(list_transform(list_filter(t, lambda x: x <> 'None'), lambda x: trim(x, ' ')))
             - len(list_distinct(list_transform(list_filter(t, lambda x: x <> 'None'), lambda x: trim(x, ' ')))), 0)
      AS repeated_tokens
  FROM toks
)
SELECT sum(null_lists)::BIGINT AS null_lists, sum(tokens)::BIGINT AS tokens,
       sum(none_dropped)::BIGINT AS none_dropped, sum(none_kept)::BIGINT AS none_kept,
       sum(empty_tokens)::BIGINT AS empty_tokens, sum(self_tokens)::BIGINT AS self_tokens,
       sum(repeated_tokens)::BIGINT AS repeated_tokens
FROM per_row
"""

FRIEND_GROUP_MEMBERSHIP = f"""
WITH RECURSIVE edges AS ({FRIEND_EDGES}),
vertices AS ({FRIEND_VERTICES}),
sym AS (SELECT src, dst FROM edges WHERE src <> dst
        UNION SELECT dst, src FROM edges WHERE src <> dst),
reach(id, root) AS (
  SELECT id, id FROM vertices
  UNION
  SELECT sym.dst, reach.root FROM reach JOIN sym ON sym.src = reach.id WHERE reach.root < sym.dst
)
SELECT id, min(root) AS component FROM reach GROUP BY id
"""

LARGEST_FRIEND_GROUPS = f"""
SELECT component, count(*) AS "count"
FROM ({FRIEND_GROUP_MEMBERSHIP}) m
GROUP BY component
ORDER BY "count" DESC, component ASC
"""

LARGEST_COMPONENT_SIZE = f"""
SELECT coalesce(max("count"), 0) AS largest FROM ({LARGEST_FRIEND_GROUPS}) g
"""

GROUP_SIZE_DISTRIBUTION = f"""
SELECT "count" AS size, count(*) AS groups FROM ({LARGEST_FRIEND_GROUPS}) g GROUP BY "count"
"""

LARGEST_GROUP_MEMBERS = f"""
WITH m AS ({FRIEND_GROUP_MEMBERSHIP}),
winner AS (SELECT component FROM m GROUP BY component ORDER BY count(*) DESC, component LIMIT 1)
SELECT m.id, m.component FROM m JOIN winner w ON w.component = m.component
"""

HARBINGERS_BY_FRIEND_GROUP = f"""
WITH m AS ({FRIEND_GROUP_MEMBERSHIP}),
h AS (SELECT * FROM ({HARBINGER_RANKING}) r WHERE user_id IS NOT NULL),
sizes AS (SELECT component, count(*) AS members FROM m GROUP BY component)
SELECT m.component, any_value(s.members) AS members, count(*) AS harbingers,
       sum(h."count")::BIGINT AS closures
FROM m JOIN h ON h.user_id = m.id JOIN sizes s ON s.component = m.component
GROUP BY m.component
"""

HARBINGER_FRIENDS = f"""
WITH e AS ({FRIEND_EDGES}),
h AS (SELECT user_id FROM ({HARBINGER_RANKING}) r WHERE user_id IS NOT NULL)
SELECT e.src AS user_id, count(*) AS harbinger_friends
FROM e JOIN h ON h.user_id = e.dst
WHERE e.src <> e.dst
GROUP BY e.src
"""

RUN_BATCH = f"""
SELECT 'groups' AS job, component AS id, "count" FROM ({LARGEST_FRIEND_GROUPS}) g
UNION ALL
SELECT 'harbingers' AS job, user_id AS id, "count" FROM ({HARBINGER_RANKING}) h
"""

USER_ADJACENCY = """
SELECT user_id, string_split(friends, ',') AS friends FROM users
"""

# Raw friend-list tokens with their 0-based position in the list.
FRIEND_TOKENS = """
SELECT user_id, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS position, unnest(t) AS token
FROM (SELECT user_id, string_split(friends, ',') AS t
      FROM users WHERE user_id IS NOT NULL AND friends IS NOT NULL) s
"""

TRIMMED_FRIEND_TOKENS = f"""
SELECT user_id, position, token, trim(token, ' ') AS friend FROM ({FRIEND_TOKENS}) t
"""

KEPT_FRIEND_TOKENS = f"""
SELECT user_id, position, token FROM ({FRIEND_TOKENS}) t WHERE token <> 'None'
"""

TOKEN_SPACE_FLAGS = f"""
SELECT user_id, position, token, contains(token, ' ') AS contains_space FROM ({FRIEND_TOKENS}) t
"""

EDGE_ENDPOINTS = f"""
SELECT user_id AS src, trim(token, ' ') AS dst FROM ({FRIEND_TOKENS}) t WHERE token <> 'None'
"""

VERTEX_IDS_WITH_REPEATS = f"""
SELECT user_id AS id FROM users WHERE user_id IS NOT NULL
UNION ALL
SELECT dst FROM ({FRIEND_EDGES}) e
"""

# Group sizes as read back from the written CSV folder: an empty label reads back as null.
WRITTEN_GROUP_SIZES = f"""
SELECT nullif(component, '') AS component, "count" FROM ({LARGEST_FRIEND_GROUPS}) g
"""

WRITTEN_RANKING = f"""
SELECT nullif(user_id, '') AS user_id, "count" FROM ({HARBINGER_RANKING}) h
"""
