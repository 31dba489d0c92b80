from itertools import combinations

from pyspark.ml.fpm import FPGrowth

from reelwise.operators import rules
from reelwise.session import create_small_df
from tests.comparison import rows


def test_rule_support_is_counted_across_blocks_without_fp_growth(spark, monkeypatch):
    monkeypatch.setattr(rules, "LIKES_PER_BLOCK", 250)
    monkeypatch.setattr(FPGrowth, "fit", None)
    users_by_movie = {
        movie: {user for user in range(1, 200) if user % movie} for movie in (2, 3, 7)
    } | {2**40: {1, 5}}
    likes = [
        (user, movie, 5.0) for movie in users_by_movie for user in users_by_movie[movie]
    ]

    def count_support(itemset):
        return len(set.intersection(*(users_by_movie[movie] for movie in itemset)))

    expected = [
        (list(antecedent), consequent, count_support([*antecedent, consequent]))
        for size in (1, 2, 3)
        for antecedent in combinations(users_by_movie, size)
        for consequent in users_by_movie.keys() - set(antecedent)
        if count_support([*antecedent, consequent])
        >= max(2, count_support(antecedent) / 2)
    ]
    rules_df = rules.mine_association_rules(
        create_small_df(spark, likes, "user_id bigint, movie_id bigint, rating double"),
        2,
    )
    assert sorted(rows(rules_df, "liked_ids", "movie_id", "n_users")) == sorted(
        expected
    )
