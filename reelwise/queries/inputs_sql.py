"""Common table expressions and SQL builders shared by the reference SQL modules."""

INTEGER_PATTERN = "[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
CSV_FIELD_PATTERN = '((?:[^,"]|"[^"]*(?:"|$))*)'
ERROR_METRICS_EXPR = "sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae"
SCORE_EXPR = "list_dot_product(u.features::DOUBLE[], m.features::DOUBLE[])"
BLEND_EXPR = "0.7::DOUBLE * als_prediction + (1 - 0.7::DOUBLE) * cf_prediction"

HISTORY_CTE = """
history AS (
    SELECT user_id, movie_id, rating::DOUBLE AS rating, rated_at FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
)"""

SPLIT_CTE = f"""{HISTORY_CTE},
split_history AS (
    SELECT user_id, movie_id, rating,
           IF(('0x' || digest[1:8])::BIGINT % 100 < 80, 'train', 'test') AS split,
           (('0x' || digest[9:16])::BIGINT % 3)::INTEGER AS fold
    FROM (SELECT *, md5('42:' || user_id || ':' || movie_id) AS digest FROM history)
),
train AS (SELECT user_id, movie_id, rating FROM split_history WHERE split = 'train'),
test AS (SELECT user_id, movie_id, rating FROM split_history WHERE split = 'test')"""

RATE_EVENTS_CTE = """
rates AS (
    SELECT DISTINCT event_id, user_id, movie_id, rating::DOUBLE AS rating, rated_at, logged_at FROM rating_events
    WHERE event_kind = 'rate' AND user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
)"""

FEED_VERSIONS_CTE = """
feed_versions AS (
    SELECT user_id, movie_id, rating::DOUBLE AS rating, rated_at, event_id, event_kind FROM rating_events
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL
      AND (event_kind = 'retract' OR event_kind = 'rate' AND isfinite(rating))
)"""

SHOWN_ENTRIES_CTE = """
entries AS (
    SELECT list_id, user_id, shown_at, position::INTEGER AS position, entry.movie_id, entry.score::DOUBLE AS score
    FROM (SELECT *, generate_subscripts(recommendations, 1) AS position, unnest(recommendations) AS entry
          FROM shown_lists)
)"""

RATING_FILES_CTE = f"""
csv_fields AS (
    SELECT file_name, line_no = 1 OR trim(line, ' ') = '' AS is_skipped,
           [regexp_replace(text, '^"(.*)"$', '\\1') FOR text IN [raw.u, raw.m, raw.r]] AS field
    FROM (SELECT *, regexp_extract(line, '^{CSV_FIELD_PATTERN},?{CSV_FIELD_PATTERN},?{CSV_FIELD_PATTERN}', ['u', 'm', 'r']) AS raw
          FROM rating_lines)
),
csv_lines AS (
    SELECT file_name, is_skipped,
           IF(regexp_full_match(field[1], '{INTEGER_PATTERN}'), try_cast(field[1] AS BIGINT), NULL) AS user_id,
           IF(regexp_full_match(field[2], '{INTEGER_PATTERN}'), try_cast(field[2] AS BIGINT), NULL) AS movie_id,
           IF(regexp_full_match(field[3], ' *{DECIMAL_PATTERN} *') AND isfinite(try_cast(field[3] AS DOUBLE)),
              try_cast(field[3] AS DOUBLE), NULL) AS rating
    FROM csv_fields
),
file_ratings AS (
    SELECT user_id, movie_id, rating FROM csv_lines
    WHERE NOT is_skipped AND user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
)"""

CATALOG_CTE = f"""
titles AS (
    SELECT try_cast(field[1] AS BIGINT) AS movie_id, field[2] AS title
    FROM (SELECT line_no, string_split(regexp_replace(line, '[^[:ascii:]]', '', 'g'), '|') AS field FROM movie_lines)
    WHERE len(field) > 1 AND regexp_full_match(field[1], ' *{INTEGER_PATTERN} *') AND movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1
)"""

STORED_SIMILARITIES_CTE = rf"""
similarity_fields AS (
    SELECT line_id, regexp_extract(
        replace(line, ' ', ''), '^\(\(({INTEGER_PATTERN}),({INTEGER_PATTERN})\),\(({DECIMAL_PATTERN}),({INTEGER_PATTERN})\)\)$', ['a', 'b', 's', 'n']
    ) AS field FROM similarity_lines
),
accepted_similarities AS (
    SELECT line_id, try_cast(field.a AS BIGINT) AS movie_a, try_cast(field.b AS BIGINT) AS movie_b,
           try_cast(field.s AS DOUBLE) AS similarity, try_cast(field.n AS BIGINT) AS n_pairs
    FROM similarity_fields WHERE movie_a < movie_b AND isfinite(similarity) AND n_pairs IS NOT NULL
),
stored AS (
    SELECT * EXCLUDE (line_id) FROM accepted_similarities
    QUALIFY row_number() OVER (PARTITION BY movie_a, movie_b ORDER BY line_id DESC) = 1
)"""


def moments_sql(ratings: str) -> str:
    """Build a subquery for the co-rating sums and cosine similarity of each movie pair in ``ratings``."""
    return f"""(
    SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, sum(a.rating * a.rating) AS sum_xx,
           sum(b.rating * b.rating) AS sum_yy, sum(a.rating * b.rating) AS sum_xy, count(*) AS n_pairs,
           coalesce(sum_xy / nullif(sqrt(sum_xx) * sqrt(sum_yy), 0), 0) AS similarity
    FROM {ratings} a JOIN {ratings} b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
    GROUP BY 1, 2
)"""


def edges_sql(similarities: str, both_ways: bool) -> str:
    """Build a subquery of edges from the lower movie ID to the higher, plus the reverse edges if ``both_ways``."""
    return f"""(
    SELECT movie_a AS movie_id, movie_b AS neighbor_id, similarity, n_pairs FROM {similarities}
    UNION ALL SELECT movie_b, movie_a, similarity, n_pairs FROM {similarities} WHERE {both_ways}
)"""


def ranked_neighbors_sql(targets: str, ratings: str, edges: str) -> str:
    """Build a subquery that ranks the user's ratings of neighboring movies by similarity, per distinct target."""
    return f"""(
    SELECT t.user_id, t.movie_id, e.neighbor_id, e.similarity, r.rating AS neighbor_rating,
           e.similarity * r.rating AS weighted,
           (rank() OVER (PARTITION BY t.user_id, t.movie_id ORDER BY e.similarity DESC))::INTEGER AS rank
    FROM (SELECT DISTINCT user_id, movie_id FROM {targets}) t
    JOIN {ratings} r ON r.user_id = t.user_id
    JOIN {edges} e ON e.movie_id = t.movie_id AND e.neighbor_id = r.movie_id
)"""


def predictions_sql(ranked_neighbors: str, k: int = 10) -> str:
    """Build a subquery for the similarity-weighted mean rating of the top ``k`` neighbors, including ties."""
    return f"""(
    SELECT user_id, movie_id, sum(weighted) / sum(similarity) AS cf_prediction, count(*) AS n_neighbors
    FROM {ranked_neighbors} WHERE rank <= {k} GROUP BY 1, 2 HAVING sum(similarity) <> 0
)"""


def position_sql(partition_by: str, order_by: str) -> str:
    """Build the ``position`` column expression, a 1-based row number within each window partition."""
    return f"(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}))::INTEGER AS position"
