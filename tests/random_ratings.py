"""Small synthetic rating datasets."""

import random

from reelwise.session import create_small_df


def make_random_ratings(spark, n_users=40, n_movies=30):
    """Generate half-star ratings with duplicates, a hot movie key, and a user with a 64-bit ID who rated every movie."""
    rng = random.Random(11)
    pairs = [
        (rng.randrange(n_users), rng.randrange(n_movies)) for _ in range(8 * n_users)
    ]
    pairs += (
        [(user, 0) for user in range(2 * n_users)]
        + [(2**40, movie) for movie in range(n_movies)]
        + [(1, 1)] * 12
    )
    records = [(user, movie, rng.randrange(11) / 2) for user, movie in pairs]
    return create_small_df(
        spark, records, "user_id bigint, movie_id bigint, rating double"
    )
