"""Reference SQL for the expected results of the queries in :mod:`reelwise.queries.neighborhood`."""

from reelwise.queries.inputs_sql import (
    ERROR_METRICS_EXPR,
    HISTORY_CTE,
    SHOWN_ENTRIES_CTE,
    SPLIT_CTE,
    STORED_SIMILARITIES_CTE,
    edges_sql,
    moments_sql,
    position_sql,
    predictions_sql,
    ranked_neighbors_sql,
)
from reelwise.queries.similarity_sql import NEAREST_CTE

HELD_OUT_CTE = f"""{SPLIT_CTE},
all_pairs AS {moments_sql("history")},
train_pairs AS {moments_sql("train")},
neighbors AS {ranked_neighbors_sql("test", "train", edges_sql("all_pairs", both_ways=False))},
cf AS {predictions_sql("neighbors")}"""


def _test_errors_sql(similarities: str, both_ways: bool, k: int = 10) -> str:
    predictions = predictions_sql(
        ranked_neighbors_sql("test", "train", edges_sql(similarities, both_ways)), k
    )
    return f"(SELECT cf_prediction - rating AS error FROM test JOIN {predictions} USING (user_id, movie_id))"


TOP_NEIGHBORS = f"WITH {HELD_OUT_CTE} SELECT * FROM neighbors WHERE rank <= 10"

WEIGHT_SUMS = f"""
WITH {HELD_OUT_CTE}
SELECT user_id, movie_id, sum(similarity) AS sum_weight, sum(weighted) AS sum_weighted, count(*) AS n_neighbors
FROM neighbors WHERE rank <= 10 GROUP BY 1, 2
"""

PREDICTIONS = f"""
WITH {HELD_OUT_CTE}
SELECT user_id, movie_id, rating, cf_prediction AS prediction, n_neighbors FROM test JOIN cf USING (user_id, movie_id)
"""

ERRORS_BY_SOURCE = f"WITH {HELD_OUT_CTE}" + "UNION ALL".join(f"""
    SELECT '{source}' AS source, {both_ways} AS both_ways, (SELECT count(*) FROM test) AS n_test,
           count(*) AS n_scored, {ERROR_METRICS_EXPR}
    FROM {_test_errors_sql(f"{source}_pairs", both_ways)}
    """ for source in ("all", "train") for both_ways in (False, True))

ERRORS_BY_SIZE_AND_SUPPORT = f"WITH {HELD_OUT_CTE}" + "UNION ALL".join(f"""
    SELECT {k} AS k, {min_pairs} AS min_pairs, count(*) AS n_scored,
           count(*) / (SELECT nullif(count(*), 0) FROM test) AS coverage, {ERROR_METRICS_EXPR}
    FROM {_test_errors_sql(f"(SELECT * FROM train_pairs WHERE n_pairs >= {min_pairs})", True, k)}
    """ for k in (5, 10, 20, 50) for min_pairs in (1, 5, 20))

ITEM_BASED_RECOMMENDATIONS = f"""
WITH {NEAREST_CTE},
votes AS (
    SELECT user_id, neighbor_id AS movie_id, sum(similarity * rating) AS score, count(*) AS n_votes
    FROM history JOIN nearest USING (movie_id) WHERE rating > 2 GROUP BY user_id, neighbor_id
)
SELECT user_id, {position_sql("user_id", "round(score, 6) DESC, movie_id")}, movie_id, score, n_votes
FROM votes ANTI JOIN history USING (user_id, movie_id) QUALIFY position <= 10
"""

RECOMMENDATION_EXPLANATIONS = f"""
WITH {HISTORY_CTE}, {STORED_SIMILARITIES_CTE}, {SHOWN_ENTRIES_CTE}
SELECT list_id, position, s.movie_id, neighbor_id AS reason_id, similarity
FROM entries s JOIN history h ON h.user_id = s.user_id AND rating > 2
JOIN {edges_sql("stored", both_ways=True)} e ON e.movie_id = s.movie_id AND neighbor_id = h.movie_id
QUALIFY row_number() OVER (PARTITION BY list_id, position ORDER BY similarity DESC, neighbor_id) = 1
"""

POPULAR_UNSEEN = f"""
WITH {HISTORY_CTE},
fans AS (SELECT movie_id, count(DISTINCT user_id) AS n_fans FROM history WHERE rating > 2 GROUP BY 1),
chart AS (SELECT *, row_number() OVER (ORDER BY n_fans DESC, movie_id) AS place FROM fans)
SELECT user_id, {position_sql("user_id", "place")}, movie_id, n_fans
FROM (SELECT user_id, count(*) AS n FROM history GROUP BY 1) JOIN chart ON place <= n + 10
ANTI JOIN history USING (user_id, movie_id) QUALIFY position <= 10
"""

ASSOCIATION_RULES = f"""
WITH RECURSIVE {HISTORY_CTE},
fans AS (SELECT movie_id, list(DISTINCT user_id) AS users FROM history WHERE rating > 2 GROUP BY movie_id),
everyone AS (SELECT count(DISTINCT user_id) AS n, greatest(5, n / 200) AS needed FROM history WHERE rating > 2),
frequent AS (SELECT * FROM fans, everyone WHERE len(users) >= needed),
sets(movies, users) AS (
    SELECT [movie_id], users FROM frequent
    UNION ALL
    SELECT list_append(movies, movie_id), list_intersect(s.users, f.users) AS common
    FROM sets s JOIN frequent f ON movie_id > movies[-1] WHERE len(common) >= needed
)
SELECT array_to_string(movies, ',') AS liked_ids, movie_id, len(list_intersect(s.users, f.users)) AS n_users,
       n_users / len(s.users) AS confidence, confidence * n / len(f.users) AS lift
FROM sets s JOIN frequent f ON NOT list_contains(movies, movie_id) WHERE n_users >= needed AND confidence >= 0.5
"""
