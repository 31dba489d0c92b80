from reelwise.operators.similarity import cosine_similarity
from reelwise.operators.similarity_estimates import sampled_cosine_similarity
from tests.comparison import assert_same_table
from tests.plans import get_shuffle_columns
from tests.random_ratings import make_random_ratings


def test_sampling_is_exact_for_rare_movies_and_does_not_shuffle_full_histories(spark):
    ratings_df = make_random_ratings(spark)
    estimates_df = sampled_cosine_similarity(ratings_df, min_pairs=10)
    assert_same_table(
        estimates_df.toArrow(),
        cosine_similarity(ratings_df).filter("n_pairs >= 5").toArrow(),
    )
    assert not any("cells" in columns for columns in get_shuffle_columns(estimates_df))
