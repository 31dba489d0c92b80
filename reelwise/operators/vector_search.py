"""Top-k search by dot product between a table of queries and a table of items.

Queries are ``query_id, features`` and items are ``item_id, features``. Both tables are partitioned into blocks of bounded
size. Each pair of blocks (a tile) is multiplied as matrices in one task, which emits only the top ``k`` per query. Neither
table is broadcast, and the full score matrix is never materialized as rows. Results are ``query_id, matches``, where
``matches`` is an array of ``item_id, score`` sorted by descending score, with ties broken by the lower id.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, expr, lit, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from reelwise import defaults
from reelwise.functions.columns import select_without_inlining
from reelwise.functions.vectors import norm
from reelwise.kernels.top_scores import (
    TOP_K_SCHEMA,
    EXCLUDED,
    ITEM,
    QUERY,
    top_k_in_tile,
)
from reelwise.operators.ordering import top_k_per_group
from reelwise.operators.skew import (
    assign_tiles,
    skew_aware_join,
    count_rows_per_key,
    compute_strip_counts,
    strip_index_expr,
)
from reelwise.session import cores, get_shuffle_partitions
from reelwise.sources.storage import materialize

BLOCK_ROWS = 32_768
MIN_SCORES_PER_TASK = 4_000_000


def find_top_k_matches(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    excluded_pairs: DataFrame | None = None,
    decimals: int | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the exact top ``k`` items for each query, skipping the ``query_id, item_id`` pairs in ``excluded_pairs``.

    If ``decimals`` is set, items are ranked by their scores rounded to that many decimal places.
    """
    spark = queries.sparkSession
    n_queries = queries.count()
    n_items = items.count()
    n_tasks = min(cores(spark), math.ceil(n_queries * n_items / MIN_SCORES_PER_TASK))
    n_item_blocks = max(1, math.ceil(n_items / block_rows))
    n_query_blocks = max(
        1, math.ceil(n_queries / block_rows), math.ceil(n_tasks / n_item_blocks)
    )
    n_tiles = n_query_blocks * n_item_blocks
    if n_tiles > cores(spark):
        # A small input may have a single partition, which would leave one task to replicate all its rows across tiles.
        queries, items = (
            df.repartition(get_shuffle_partitions(spark), df.columns[0])
            for df in (queries, items)
        )
    strip_counts = {
        "left_strips": lit(n_query_blocks),
        "right_strips": lit(n_item_blocks),
    }
    tile_inputs = _union_tile_inputs(
        queries.withColumns(strip_counts), items.withColumns(strip_counts)
    )
    if excluded_pairs is not None:
        tile_expr = f"{strip_index_expr('query_id', n_query_blocks)} * {n_item_blocks} + {strip_index_expr('item_id', n_item_blocks)} AS tile"
        exclusions = excluded_pairs.groupBy("query_id", expr(tile_expr)).agg(
            collect_set("item_id").alias("excluded")
        )
        exclusions = exclusions.selectExpr(
            "tile",
            f"{EXCLUDED} AS role",
            "query_id AS id",
            "array() AS features",
            "excluded",
        )
        tile_inputs = tile_inputs.unionByName(exclusions)
    n_partitions = min(n_tiles, max(cores(spark), get_shuffle_partitions(spark)))
    tile_inputs = tile_inputs.withColumn("tile", expr("int(tile)")).repartitionById(
        n_partitions, "tile"
    )
    tile_matches = _top_k_per_tile(tile_inputs, ["tile"], k, decimals)
    return (
        tile_matches
        if n_item_blocks == 1
        else _merge_matches(tile_matches, k, decimals)
    )


def find_approx_top_k_matches(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    candidates_per_match: int = 20,
    n_top_components: int = 2,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the approximate top ``k`` items for each query, from candidates shared by queries of a similar direction.

    Queries are grouped by the indices of their ``n_top_components`` largest components, so even outliers have a group.
    Only each group's centroid direction is scored against all items, yielding ``candidates_per_match * k`` candidates.
    Every query is covered by a candidate set, and the same algorithm is used at every input size.
    """
    argsort_expr = (
        "sort_array(transform(features, (x, place) -> struct(-x AS size, place))).place"
    )
    region_queries = queries.select(
        "*", expr(f"xxhash64(slice({argsort_expr}, 1, {n_top_components})) AS region")
    )
    vectors = region_queries.select(
        "region", norm("features").alias("length"), "features"
    )
    by_component = vectors.selectExpr("*", "posexplode(features)").groupBy(
        "region", "pos"
    )
    centroids = by_component.agg(
        expr("nvl(sum(try_divide(col, length)), 0) AS total")
    ).groupBy("region")
    centroids = centroids.agg(
        expr("CAST(sort_array(collect_list(struct(pos, total))).total AS array<float>)")
    )
    centroids = materialize(_as_queries(centroids), "directions")
    matches = flatten_matches(
        find_top_k_matches(
            centroids, items, candidates_per_match * k, block_rows=block_rows
        )
    )
    candidates = materialize(
        skew_aware_join(
            matches.selectExpr("query_id AS region", "item_id"), items, "item_id"
        ),
        "shortlists",
    )
    return _top_k_per_region(
        region_queries, candidates, k, max(block_rows, candidates_per_match * k)
    )


def find_cosine_neighbors(
    vectors: DataFrame, k: int, decimals: int | None = None
) -> DataFrame:
    """Return the exact ``k`` nearest neighbours of each non-zero ``id, features`` vector, flattened and without self-matches."""
    unit_vectors = normalize_vectors(vectors)
    self_pairs = unit_vectors.selectExpr("id AS query_id", "id AS item_id")
    return flatten_matches(
        find_top_k_matches(
            _as_queries(unit_vectors), _as_items(unit_vectors), k, self_pairs, decimals
        )
    )


def find_approx_cosine_neighbors(
    vectors: DataFrame,
    k: int,
    n_probes: int = 6,
    seed: int = defaults.SEED,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Approximate :func:`find_cosine_neighbors` by searching only the ``n_probes`` regions closest to each vector.

    About sqrt(n) vectors are sampled as pivots, and every other vector is assigned to the region of its nearest pivot. A
    vector's nearest pivots are also candidates, so it gets ``k`` neighbours even if the probed regions are empty.
    """
    unit_vectors = materialize(normalize_vectors(vectors), "units")
    # Only the first k + 1 vectors with the same direction can be returned. Drop the rest so duplicates cannot skew a region.
    hashed = unit_vectors.selectExpr(
        "*", "xxhash64(CAST(features AS array<float>)) AS direction"
    )
    candidates = materialize(
        top_k_per_group(hashed, "direction", ["id"], k + 1).select("id", "features"),
        "members",
    )
    n_pivots = max(k + 1, math.isqrt(candidates.count()))
    pivots = materialize(
        candidates.orderBy(xxhash64("id", lit(seed)), "id").limit(n_pivots), "pivots"
    )
    nearest_pivots = find_top_k_matches(
        _as_queries(unit_vectors),
        _as_items(pivots),
        max(n_probes, k + 1),
        block_rows=block_rows,
    )
    assignments = materialize(
        _as_queries(unit_vectors).join(nearest_pivots, "query_id"), "regions"
    )

    queries = assignments.selectExpr(
        "query_id",
        "features",
        f"explode(slice(matches.item_id, 1, {n_probes})) AS region",
    )
    items = (
        assignments.selectExpr(
            "query_id AS id", "features", "matches[0].item_id AS region"
        )
        .join(candidates.join(pivots, "id", "left_anti"), "id", "left_semi")
        .withColumnRenamed("id", "item_id")
    )
    matches = flatten_matches(
        _top_k_per_region(queries, items, k + 1, block_rows)
    ).union(flatten_matches(assignments))
    return top_k_per_group(
        matches.where("query_id <> item_id"), "query_id", [desc("score"), "item_id"], k
    )


def flatten_matches(matches: DataFrame) -> DataFrame:
    """Explode ``matches`` into one ``query_id, position, item_id, score`` row per match, with 1-based positions."""
    return matches.selectExpr("query_id", "posexplode(matches)").selectExpr(
        "query_id", "pos + 1 AS position", "col.*"
    )


def normalize_vectors(vectors: DataFrame) -> DataFrame:
    """Scale a table of ids and vectors to unit length and return ``id, features``. Zero vectors are dropped."""
    with_norm = vectors.toDF("id", "features").select(
        "*", select_without_inlining(norm("features").alias("length"))
    )
    return with_norm.where("length > 0").selectExpr(
        "id", "transform(features, x -> try_divide(x, length)) AS features"
    )


def _as_queries(vectors: DataFrame) -> DataFrame:
    return vectors.toDF("query_id", "features")


def _as_items(vectors: DataFrame) -> DataFrame:
    return vectors.toDF("item_id", "features")


def _union_tile_inputs(queries: DataFrame, items: DataFrame) -> DataFrame:
    queries, items = assign_tiles(queries, items, "query_id", "item_id")
    queries = queries.withColumnRenamed("query_id", "id").withColumn("role", lit(QUERY))
    items = items.withColumnRenamed("item_id", "id").withColumn("role", lit(ITEM))
    return queries.unionByName(items).withColumn(
        "excluded", expr("CAST(array() AS array<bigint>)")
    )


def _top_k_per_region(
    queries: DataFrame, items: DataFrame, k: int, block_rows: int
) -> DataFrame:
    """Return each query's top ``k`` items in the same ``region``, with one row per item block of that region."""
    strip_counts = compute_strip_counts(
        count_rows_per_key(queries, items, "region"), "region", block_rows
    )
    tile_inputs = _union_tile_inputs(
        *(
            skew_aware_join(df, strip_counts, "region", "left")
            for df in (queries, items)
        )
    )
    tile_inputs = tile_inputs.repartition(
        get_shuffle_partitions(tile_inputs.sparkSession), "region", "tile"
    )
    return _top_k_per_tile(tile_inputs, ["region", "tile"], k, None)


def _top_k_per_tile(
    tile_inputs: DataFrame, tile_key: list[str], k: int, decimals: int | None
) -> DataFrame:
    return tile_inputs.groupBy(*tile_key).applyInArrow(
        lambda table: top_k_in_tile(k, decimals, table), from_arrow_schema(TOP_K_SCHEMA)
    )


def _merge_matches(tile_matches: DataFrame, k: int, decimals: int | None) -> DataFrame:
    score = col("score") if decimals is None else F.round("score", decimals)
    top_matches = top_k_per_group(
        flatten_matches(tile_matches), "query_id", [score.desc(), "item_id"], k
    )
    sorted_matches_expr = "sort_array(collect_list(struct(position, struct(item_id, score) AS entry))).entry"
    return top_matches.groupBy("query_id").agg(
        expr(sorted_matches_expr).alias("matches")
    )
