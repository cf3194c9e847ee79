"""Common table expressions (CTEs) shared by the DuckDB SQL queries."""


def key_fraction_sql(key: str) -> str:
    """Return SQL that hashes a salted key expression to a deterministic value in [0, 1)."""
    return f"(('0x' || substr(md5({key}), 1, 8))::BIGINT / 4294967296)"


RATINGS_CTE = f"""
ratings AS (
    SELECT *, {key_fraction_sql("'split:' || review_id")} < 0.8 AS trains
    FROM reviews
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars BETWEEN 1 AND 5),
cells AS (
    SELECT user_id, business_id, avg(stars) AS rating, count(*) AS n_reviews
    FROM ratings GROUP BY ALL)"""

MATCHES_CTE = """
requests AS (SELECT DISTINCT request_id, category, city, state FROM search_requests),
matches AS (
    SELECT r.request_id, r.category, r.city, r.state AS requested_state,
           b.business_id, b.name, b.state
    FROM requests r JOIN businesses b ON b.city = r.city
    WHERE list_contains(string_split(b.categories, ', '), r.category)
      AND (r.state IS NULL OR r.state = b.state))"""

GRAPH_CTE = """
vertices AS (
    SELECT user_id, name, fans FROM user_profiles
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY fans DESC NULLS LAST, name NULLS LAST) = 1),
entries AS (
    SELECT user_id AS src, unnest(string_split(friends, ', ')) AS dst
    FROM user_profiles WHERE friends != 'None'),
edges AS (SELECT * FROM entries WHERE dst IN (SELECT user_id FROM vertices)),
friends AS (SELECT DISTINCT src, dst FROM edges WHERE src != dst),
mutual AS (SELECT src, dst FROM friends INTERSECT SELECT dst, src FROM friends),
neighbors AS (SELECT src, dst FROM friends UNION SELECT dst, src FROM friends),
corners AS (
    SELECT x.src AS a, x.dst AS b, y.dst AS c
    FROM neighbors x
    JOIN neighbors y ON y.src = x.src AND x.dst < y.dst
    JOIN neighbors z ON z.src = x.dst AND z.dst = y.dst)"""

# Requires WITH RECURSIVE and GRAPH_CTE.
QUICK_PAGERANK_CTE = """
shares AS (SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS share FROM edges),
deltas(user_id, delta) AS (
    SELECT user_id, 0.15::DOUBLE FROM vertices
    UNION ALL
    SELECT dst, 0.85 * sum(delta * share)
    FROM deltas JOIN shares ON src = user_id WHERE delta > 0.1 + 1e-12 GROUP BY dst),
pageranks AS (
    SELECT user_id, sum(delta) / avg(sum(delta)) OVER () AS pagerank
    FROM deltas GROUP BY user_id)"""

FEED_CTE = r"""
objects AS (
    SELECT line_id, line,
           CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line::JSON END AS j
    FROM review_feed),
parsed AS (
    SELECT line_id, line, j IS NOT NULL AS is_object,
           j->>'review_id' AS review_id, j->>'user_id' AS user_id,
           j->>'business_id' AS business_id,
           CASE WHEN json_type(j, 'stars') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(j->>'stars' AS DOUBLE) END AS stars,
           CASE WHEN json_type(j, 'useful') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(j->>'useful' AS BIGINT) END AS useful,
           CASE WHEN json_type(j, 'funny') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(j->>'funny' AS BIGINT) END AS funny,
           CASE WHEN json_type(j, 'cool') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(j->>'cool' AS BIGINT) END AS cool,
           j->>'text' AS text, j->>'date' AS date
    FROM objects),
valid_lines AS (
    SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date, line_id
    FROM parsed
    WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL
      AND stars BETWEEN 1 AND 5)"""

# Requires FEED_CTE.
MERGED_REVIEWS_CTE = """
merged AS (
    SELECT * FROM (SELECT *, NULL::BIGINT AS line_id FROM reviews UNION ALL FROM valid_lines)
    QUALIFY row_number() OVER (
        PARTITION BY review_id ORDER BY date DESC NULLS LAST, line_id DESC NULLS LAST) = 1)"""
