"""Latent factor model that predicts a rating as the dot product of a user vector and a movie vector."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelwise import defaults
from reelwise.functions.predicates import has_ids
from reelwise.functions.vectors import dot
from reelwise.operators.skew import skew_aware_join
from reelwise.operators.vector_search import (
    flatten_matches,
    find_approx_top_k_matches,
    find_top_k_matches,
)
from reelwise.sources.dataset import read_table
from reelwise.sources.storage import write_parquet

RECOMMENDATIONS_EXPR = (
    "CAST(matches AS array<struct<movie_id: bigint, score: double>>) AS recommendations"
)


@dataclass(frozen=True)
class FactorModel:
    """User factors (``user_id, features``) and movie factors (``movie_id, features``). Set ``rank`` for faster scoring."""

    users: DataFrame
    movies: DataFrame
    rank: int | None = None

    @classmethod
    def from_factors(cls, factors: DataFrame, rank: int | None = None) -> FactorModel:
        """Build a model from ``side, id, features`` rows, preserving any additional columns."""
        users, movies = (
            factors.filter(f"side = '{side}'")
            .drop("side")
            .withColumnRenamed("id", f"{side}_id")
            for side in ("user", "movie")
        )
        return cls(users, movies, rank)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, rank: int | None = None
    ) -> FactorModel:
        """Load a model from the ``user_factors`` and ``movie_factors`` tables under ``path``."""
        return cls(
            read_table(spark, path, "user_factors"),
            read_table(spark, path, "movie_factors"),
            rank,
        )

    def save(self, path: str) -> FactorModel:
        """Write both factor tables to a new directory and return a model backed by the written files."""
        users = write_parquet(self.users, f"{path}/user_factors.parquet")
        return FactorModel(
            users,
            write_parquet(self.movies, f"{path}/movie_factors.parquet"),
            self.rank,
        )

    def factors(self) -> DataFrame:
        """Return the union of the user and movie factors, with ``side, id`` as the leading columns."""
        users = self.users.selectExpr("'user' AS side", "*").withColumnRenamed(
            "user_id", "id"
        )
        return users.unionByName(
            self.movies.selectExpr("'movie' AS side", "*").withColumnRenamed(
                "movie_id", "id"
            )
        )

    def for_users(self, df: DataFrame) -> FactorModel:
        """Return a model restricted to the users present in ``df``."""
        users = self.users.join(df.select("user_id").distinct(), "user_id", "left_semi")
        return FactorModel(users, self.movies, self.rank)

    def score(self, targets: DataFrame, keep_cold: bool = False) -> DataFrame:
        """Add ``als_prediction`` to user-movie pairs. Cold-start rows are dropped, or get null if ``keep_cold`` is set."""
        how = "left" if keep_cold else "inner"
        joined = skew_aware_join(
            targets,
            self.users.selectExpr("user_id", "features AS user_vector"),
            "user_id",
            how,
        )
        joined = skew_aware_join(
            joined,
            self.movies.selectExpr("movie_id", "features AS movie_vector"),
            "movie_id",
            how,
        )
        return joined.select(
            *targets.columns,
            dot("user_vector", "movie_vector", self.rank).alias("als_prediction"),
        )

    def recommend(
        self, k: int = defaults.NUM_RECOMMENDATIONS, seen: DataFrame | None = None
    ) -> DataFrame:
        """Return each user's top ``k`` movies, best first, as ``user_id, recommendations``, excluding ``seen`` pairs."""
        excluded = _excluded_pairs(seen, "user_id", "movie_id")
        matches = find_top_k_matches(
            *self._search_tables("user_id", "movie_id"), k, excluded
        )
        return matches.selectExpr("query_id AS user_id", RECOMMENDATIONS_EXPR)

    def recommend_from_shortlist(self, k: int = defaults.PAGE_SIZE) -> DataFrame:
        """Approximate :meth:`recommend` by scoring only a candidate shortlist for each cluster of similar users."""
        matches = find_approx_top_k_matches(
            *self._search_tables("user_id", "movie_id"), k
        )
        return matches.selectExpr("query_id AS user_id", RECOMMENDATIONS_EXPR)

    def likely_fans(
        self, k: int = defaults.PAGE_SIZE, seen: DataFrame | None = None
    ) -> DataFrame:
        """Return each movie's top ``k`` users as ``movie_id, position, user_id, score``, excluding ``seen`` pairs."""
        excluded = _excluded_pairs(seen, "movie_id", "user_id")
        matches = find_top_k_matches(
            *self._search_tables("movie_id", "user_id"), k, excluded
        )
        return flatten_matches(matches).toDF("movie_id", "position", "user_id", "score")

    def _search_tables(
        self, query_col: str, item_col: str
    ) -> tuple[DataFrame, DataFrame]:
        tables = {"user_id": self.users, "movie_id": self.movies}
        queries = tables[query_col].selectExpr(f"{query_col} AS query_id", "features")
        return queries, tables[item_col].selectExpr(
            f"{item_col} AS item_id", "features"
        )


def _excluded_pairs(
    seen: DataFrame | None, query_col: str, item_col: str
) -> DataFrame | None:
    if seen is None:
        return None
    return seen.filter(has_ids()).selectExpr(
        f"{query_col} AS query_id", f"{item_col} AS item_id"
    )
