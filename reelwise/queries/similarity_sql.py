"""Reference SQL for the expected results of the queries in :mod:`reelwise.queries.similarity`."""

from reelwise.queries.inputs_sql import (
    CATALOG_CTE,
    HISTORY_CTE,
    RATE_EVENTS_CTE,
    STORED_SIMILARITIES_CTE,
    edges_sql,
    moments_sql,
    position_sql,
)

NEAREST_CTE = f"""{HISTORY_CTE},
supported AS (SELECT * FROM {moments_sql("history")} WHERE n_pairs >= 5),
nearest AS (
    SELECT *, {position_sql("movie_id", "similarity DESC, neighbor_id")} FROM {edges_sql("supported", both_ways=True)}
    QUALIFY position <= 10
)"""

COSINE_SIMILARITIES = f"WITH {HISTORY_CTE} SELECT movie_a, movie_b, similarity, n_pairs FROM {moments_sql('history')}"

STORED_EDGES = f"WITH {STORED_SIMILARITIES_CTE} SELECT movie_a AS movie_id, movie_b AS neighbor_id, similarity FROM stored"

PAIR_MOMENTS = f"WITH {HISTORY_CTE} SELECT * FROM {moments_sql('history')}"

NEIGHBORS_WITH_TITLES = f"""
WITH {NEAREST_CTE}, {CATALOG_CTE}
SELECT n.movie_id, position, neighbor_id, similarity, n_pairs, own.title, other.title AS neighbor_title
FROM nearest n LEFT JOIN titles own ON own.movie_id = n.movie_id LEFT JOIN titles other ON other.movie_id = neighbor_id
"""

UPDATED_SIMILARITIES = f"""
WITH {HISTORY_CTE}, {RATE_EVENTS_CTE},
everything AS (SELECT user_id, movie_id, rating FROM history UNION ALL SELECT user_id, movie_id, rating FROM rates)
SELECT movie_a, movie_b, earlier.similarity AS old_similarity, later.similarity, later.n_pairs,
       later.n_pairs - coalesce(earlier.n_pairs, 0) AS n_added
FROM {moments_sql("everything")} later LEFT JOIN {moments_sql("history")} earlier USING (movie_a, movie_b)
WHERE n_added > 0
"""

MERGED_SIMILARITIES = f"""
WITH {HISTORY_CTE}, {STORED_SIMILARITIES_CTE}
SELECT movie_a, movie_b, coalesce(fresh.similarity, stored.similarity) AS similarity,
       coalesce(fresh.n_pairs, stored.n_pairs) AS n_pairs, stored.similarity AS old_similarity,
       CASE WHEN stored.n_pairs IS NULL THEN 'inserted' WHEN fresh.n_pairs IS NULL THEN 'kept'
            ELSE 'replaced' END AS change
FROM {moments_sql("history")} fresh FULL JOIN stored USING (movie_a, movie_b)
"""

PEARSON_SIMILARITIES = f"""
WITH {HISTORY_CTE}
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b,
       CASE WHEN min(a.rating) = max(a.rating) OR min(b.rating) = max(b.rating) THEN NULL
            WHEN abs(corr(a.rating, b.rating)) < 1e-9 THEN 0 ELSE corr(a.rating, b.rating) END AS similarity,
       count(*) AS n_pairs
FROM history a JOIN history b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
GROUP BY 1, 2 HAVING count(*) >= 2
"""

ADJUSTED_COSINE_SIMILARITIES = f"""
WITH {HISTORY_CTE},
centred AS (SELECT user_id, movie_id, rating - avg(rating) OVER (PARTITION BY user_id) AS rating FROM history)
SELECT movie_a, movie_b, IF(abs(similarity) < 1e-9, 0, similarity) AS similarity, n_pairs FROM {moments_sql("centred")}
"""

RECENT_SIMILARITIES = f"""
WITH {HISTORY_CTE},
recent AS (
    SELECT *, {position_sql("user_id", "rated_at DESC NULLS LAST, movie_id, rating DESC")} FROM history
    QUALIFY position <= 100
)
SELECT movie_a, movie_b, similarity, n_pairs FROM {moments_sql("recent")}
"""

ALL_AUDIENCE_OVERLAPS = f"""
WITH {HISTORY_CTE},
audiences AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS size FROM (SELECT DISTINCT user_id, movie_id FROM history)
    QUALIFY size >= 5
)
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS n_common,
       n_common / (a.size + b.size - n_common) AS jaccard
FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
GROUP BY a.movie_id, b.movie_id, a.size, b.size HAVING jaccard >= 0.3::DOUBLE
"""

CONNECTED_COMPONENTS = f"""
WITH RECURSIVE {NEAREST_CTE},
links AS (
    SELECT a.movie_id, a.neighbor_id
    FROM nearest a JOIN nearest b ON a.movie_id = b.neighbor_id AND a.neighbor_id = b.movie_id
    WHERE a.position <= 3 AND b.position <= 3
),
reachable AS (
    SELECT movie_id, movie_id AS other_id FROM links
    UNION SELECT r.movie_id, l.neighbor_id FROM reachable r JOIN links l ON l.movie_id = r.other_id
)
SELECT movie_id, min(other_id) AS component_id, count(*) AS component_size FROM reachable GROUP BY 1
"""

CENTRALITY = f"""
WITH RECURSIVE {NEAREST_CTE},
nodes AS (SELECT movie_id, count(*) AS n_outgoing, count(*) OVER () AS n_nodes FROM nearest GROUP BY 1),
flows AS (
    SELECT movie_id, neighbor_id, 1 / n_outgoing AS share, n_nodes FROM nearest JOIN nodes USING (movie_id)
    UNION ALL SELECT movie_id, movie_id, 0, n_nodes FROM nodes
),
rounds AS (
    SELECT 0 AS round_no, movie_id, 1 / n_nodes AS centrality, 0::BIGINT AS n_incoming FROM nodes
    UNION ALL
    SELECT round_no + 1, neighbor_id, 0.15::DOUBLE / n_nodes + 0.85::DOUBLE * sum(centrality * share), count(*) - 1
    FROM rounds JOIN flows USING (movie_id) WHERE round_no < 20 GROUP BY round_no, neighbor_id, n_nodes
)
SELECT movie_id, centrality, n_incoming FROM rounds WHERE round_no = 20
"""
