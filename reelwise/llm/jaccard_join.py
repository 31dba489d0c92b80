"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are deduplicated, with the lowest id as their representative.
2. Prefix filtering: similar sets share several of their rarest shingles, so sets that share too few are pruned. The
   rest are grouped by the lowest id containing each such shingle, so near-duplicates are compared in a few groups
   rather than once per shingle.
3. Each group is partitioned into bands by set size, and each band into tiles with bounded row and shingle counts.
4. Within a tile, popcounts of hashed bitmaps give an upper bound on each overlap. Only the remaining candidates are
   joined to their text and verified by exact intersection of sorted arrays.

Words are separated by ASCII whitespace, with A-Z lower-cased. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, expr, lit, nvl

from reelwise.llm.kernels import shingle_sets
from reelwise.llm.tasks import map_blocks, to_utf8_bytes
from reelwise.operators.graph import connected_components
from reelwise.operators.skew import skew_aware_join
from reelwise.session import get_shuffle_partitions
from reelwise.sources.storage import (
    materialize,
    new_scratch_path,
    scratch_scope,
    write_parquet,
)

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
STRIP_ROWS = 256
STRIP_SHINGLES = 500_000
SIZE_BANDS_PER_DOUBLING = 2

BAND_KEYS = ["leader", "band"]
TILE_KEYS = [*BAND_KEYS, "tile_row", "tile_column"]
PROFILE_SCHEMA = "doc_id bigint, n_shingles bigint, digest binary, bitmap binary, prefix array<bigint>"


def similarity_components(
    docs: DataFrame,
    threshold: float = MIN_SIMILARITY,
    width: int = SHINGLE_WORDS,
    strip_rows: int = STRIP_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` per row, labelling each connected component by its lowest id.

    Pairs with similarity at or above the threshold form an edge. A text with fewer than ``width`` words forms a single
    shingle. Null, empty and blank texts have no shingles and no edges. A row with a null id has no edges and a null
    component. Rows that share an id are treated as one document that can match through any of its texts. Other columns
    are ignored, and empty input returns no rows. ``strip_rows`` only affects the tile size.

    A band that is too large for one tile is first compared against a single strip of its rows. This connects a large
    cluster of near-duplicates in linear time, and remaining pairs within the band's largest component are skipped.
    """
    path = new_scratch_path(docs.sparkSession, "components")
    with scratch_scope(docs.sparkSession):
        join = _TiledJoin(docs, threshold, width, strip_rows, id_col, text_col)
        members = skew_aware_join(
            join.members,
            join.strips_per_band(join.members, "true", "n_strips"),
            BAND_KEYS,
        )
        members = members.withColumn(
            "probes", expr("pmod(xxhash64(doc_id, leader), n_strips) = 0")
        )
        members = materialize(members.drop("n_strips"), "members")
        deferred = members.filter("NOT probes").drop("probes")
        first_pass_tiles = materialize(join.screened_tiles(members), "tiles")
        texts = join.texts_of(
            first_pass_tiles.select("doc_id").union(deferred.select("doc_id"))
        )

        def find_edges(tiles: DataFrame) -> DataFrame:
            return join.compare(
                tiles, texts, shingle_sets.spanning_links, "high bigint, low bigint"
            )

        duplicate_edges = join.sets.filter("doc_id > representative").selectExpr(
            "doc_id AS high", "representative AS low"
        )
        components = _find_components(
            find_edges(first_pass_tiles).union(duplicate_edges)
        )
        if not deferred.isEmpty():
            second_pass_edges = find_edges(
                join.screened_tiles(
                    _probe_outside_largest_component(deferred, components)
                )
            )
            components = _find_components(
                second_pass_edges.union(components.filter("doc_id > component_id"))
            )
        labelled = join.sets.join(components, "doc_id", "left")
        result = labelled.selectExpr(
            "doc_id", "n_shingles", "nvl(component_id, doc_id) AS component_id"
        )
        return write_parquet(result, path)


def find_similar_pairs(
    docs: DataFrame,
    threshold: float = MIN_SIMILARITY,
    width: int = SHINGLE_WORDS,
    strip_rows: int = STRIP_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return similar pairs ``low, high, jaccard`` of distinct sets, and ``doc_id, n_shingles, representative`` per row.

    Pairs refer to sets by their representative ids, so exact duplicates are not expanded into pairs. Edge cases are
    handled as in :func:`similarity_components`, which is cheaper when only the clusters are needed.
    """
    join = _TiledJoin(docs, threshold, width, strip_rows, id_col, text_col)
    tiles = materialize(
        join.screened_tiles(join.members.withColumn("probes", lit(True))), "tiles"
    )
    pairs = join.compare(
        tiles,
        join.texts_of(tiles),
        shingle_sets.all_links,
        "low bigint, high bigint, jaccard double",
    )
    pairs = (
        pairs.filter("low < high")
        .groupBy("low", "high")
        .agg(F.max("jaccard").alias("jaccard"))
    )
    return pairs, join.sets


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = MIN_SIMILARITY,
    width: int = SHINGLE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep rows whose id is null or the lowest in its :func:`similarity_components` cluster, preserving all columns."""
    components = similarity_components(
        docs, threshold, width, id_col=id_col, text_col=text_col
    )
    duplicates = components.filter("doc_id > component_id")
    return docs.join(duplicates, docs[id_col] == duplicates["doc_id"], "left_anti")


class _TiledJoin:
    """Stages of the similarity join. ``sets`` has one row per document, and ``members`` one per representative and band."""

    def __init__(
        self,
        docs: DataFrame,
        threshold: float,
        width: int,
        strip_rows: int,
        id_col: str,
        text_col: str,
    ):
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and a shingle needs at least one word."
            )
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        self.width = width
        self.strip_rows = strip_rows
        self.spark = docs.sparkSession
        self.texts = docs.select(
            col(id_col).cast("bigint").alias("doc_id"),
            to_utf8_bytes(text_col).alias("text"),
        )
        sets_path, members_path = (
            new_scratch_path(self.spark, name) for name in ("sets", "bands")
        )
        with scratch_scope(self.spark):
            profiles = materialize(self._profiles(), "profiles")
            representatives = (
                profiles.filter("n_shingles > 0")
                .groupBy("digest")
                .agg(F.min("doc_id").alias("representative"))
            )
            sets = skew_aware_join(
                profiles.select("doc_id", "n_shingles", "digest"),
                representatives,
                "digest",
                "left",
            )
            self.sets = write_parquet(sets.drop("digest"), sets_path)
            self.members = write_parquet(self._band_members(profiles), members_path)

    def _profiles(self) -> DataFrame:
        """Profile each document. Ordering frequent shingles last keeps groups small but does not affect the result."""
        width, threshold = self.width, self.threshold
        repeat_counts = map_blocks(
            self.texts,
            partial(shingle_sets.repeated_shingles, width=width),
            "slot int, repeats int",
        )
        log_counts = (
            repeat_counts.groupBy("slot")
            .agg(expr("tinyint(log2(sum(repeats)) + 1) AS grade"))
            .toArrow()
        )
        log_frequencies = np.zeros(shingle_sets.FREQUENCY_BUCKETS, np.uint8)
        log_frequencies[log_counts["slot"].to_numpy()] = log_counts["grade"].to_numpy()
        frequencies_bc = self.spark.sparkContext.broadcast(log_frequencies)
        build_profiles = shingle_sets.profiles
        return map_blocks(
            self.texts,
            lambda block: build_profiles(block, width, threshold, frequencies_bc.value),
            PROFILE_SCHEMA,
        )

    def _groups(self, profiles: DataFrame, representatives: DataFrame) -> DataFrame:
        """Return ``doc_id, leader`` candidate groups such that any two similar representatives share a leader.

        After pruning, each group is re-keyed by its lowest remaining id. This merges groups of the same near-duplicates
        that were separate only because an unrelated document contains one of their shingles.
        """
        postings = profiles.filter("doc_id IS NOT NULL").select(
            "doc_id", explode("prefix").alias("shingle")
        )
        shingle_stats = postings.groupBy("shingle").agg(
            F.min("doc_id").alias("holder"), count("*").alias("n_holders")
        )
        shared_postings = skew_aware_join(
            postings, shingle_stats.filter("n_holders > 1").drop("n_holders"), "shingle"
        )
        doc_stats = shared_postings.groupBy("doc_id").agg(
            count("*").alias("n_shared"), collect_set("holder").alias("holders")
        )
        prefix_filter = f"n_shared > smallest_partner div {shingle_sets.SHINGLES_PER_EXTRA_PREFIX_ITEM}"
        candidates = doc_stats.join(representatives, "doc_id").filter(prefix_filter)
        members = materialize(
            candidates.selectExpr("doc_id", "explode(holders) AS holder"), "groups"
        )
        leaders = members.groupBy("holder").agg(
            F.min("doc_id").alias("leader"), count("*").alias("n_members")
        )
        return (
            skew_aware_join(members, leaders.filter("n_members > 1"), "holder")
            .select("doc_id", "leader")
            .distinct()
        )

    def _band_members(self, profiles: DataFrame) -> DataFrame:
        """Assign each set to its own size band (``is_home``) and replicate it to lower bands that may hold a match."""
        min_match_size = f"greatest(1, n_shingles * {self.threshold.numerator} div {self.threshold.denominator})"
        representative_profiles = profiles.join(
            self.sets.filter("doc_id = representative"), "doc_id", "left_semi"
        )
        representatives = representative_profiles.selectExpr(
            "doc_id", "n_shingles", "bitmap", f"{min_match_size} AS smallest_partner"
        )
        groups = self._groups(
            profiles, representatives.select("doc_id", "smallest_partner").distinct()
        )
        members = groups.join(representatives.distinct(), "doc_id")
        min_band, home_band = (
            f"int(log2({size_col}) * {SIZE_BANDS_PER_DOUBLING})"
            for size_col in ("smallest_partner", "n_shingles")
        )
        banded = members.selectExpr(
            "*", f"explode(sequence({min_band}, {home_band})) AS band"
        )
        return banded.withColumn("is_home", expr(f"band = {home_band}")).drop(
            "smallest_partner"
        )

    def strips_per_band(
        self, members: DataFrame, condition: str, output_col: str
    ) -> DataFrame:
        """Count the strips needed for the rows matching ``condition``, in each band that can contain a pair."""
        strips_by_rows = f"count_if({condition}) / {self.strip_rows}"
        strips_by_shingles = f"least(count_if({condition}), sum(IF({condition}, n_shingles, 0)) / {STRIP_SHINGLES})"
        bands = members.groupBy(*BAND_KEYS).agg(
            expr(f"ceil(greatest({strips_by_rows}, {strips_by_shingles}))").alias(
                output_col
            ),
            expr("count(*) > 1 AND bool_or(is_home) AS has_pairs"),
        )
        return bands.filter("has_pairs").drop("has_pairs")

    def screened_tiles(self, members: DataFrame) -> DataFrame:
        """Build tiles that pair each ``probes`` row with every other row in its band, pruned by the bitmap upper bound.

        Probe strips are numbered first. Strip ``i`` is the row side of tiles ``(i, j >= i)`` if it is a probe strip,
        and the column side of tiles ``(j < i, i)`` for every probe strip ``j``.
        """
        strip_counts = self.strips_per_band(members, "probes", "n_probing").filter(
            "n_probing > 0"
        )
        strip_counts = strip_counts.join(
            self.strips_per_band(members, "NOT probes", "n_resting"), BAND_KEYS
        )
        strip_expr = "IF(probes, 0, n_probing) + pmod(xxhash64(doc_id), IF(probes, n_probing, n_resting)) AS strip"
        paired_strip_expr = "explode(sequence(0L, n_probing + IF(probes, n_resting, 0) - 1)) AS opposite"
        tiles = skew_aware_join(members, strip_counts, BAND_KEYS).selectExpr(
            "*", strip_expr, paired_strip_expr
        )
        tiles = tiles.selectExpr(
            *BAND_KEYS,
            "least(strip, opposite) AS tile_row",
            "greatest(strip, opposite) AS tile_column",
            "strip <= opposite AS is_row",
            "strip = opposite AS meets_own",
            *("is_home", "doc_id", "n_shingles", "bitmap"),
        )
        return self._per_tile(
            tiles,
            partial(shingle_sets.rows_with_partners, threshold=self.threshold),
            tiles.schema,
        )

    def texts_of(self, candidates: DataFrame) -> DataFrame:
        return materialize(
            self.texts.join(candidates.select("doc_id"), "doc_id", "left_semi"), "texts"
        )

    def compare(
        self, tiles: DataFrame, texts: DataFrame, kernel: Callable, schema: str
    ) -> DataFrame:
        verify_tile = partial(kernel, width=self.width, threshold=self.threshold)
        return self._per_tile(tiles.join(texts, "doc_id"), verify_tile, schema)

    def _per_tile(
        self, tiles: DataFrame, kernel: Callable[[pa.Table], pa.Table], schema
    ) -> DataFrame:
        """Apply ``kernel`` to each tile. The partition count is fixed because byte size does not predict a tile's cost."""
        repartitioned = tiles.repartition(
            get_shuffle_partitions(self.spark), *TILE_KEYS
        )
        return repartitioned.groupBy(*TILE_KEYS).applyInArrow(
            lambda tile: kernel(tile), schema
        )


def _probe_outside_largest_component(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    labelled = members.join(components, "doc_id", "left").withColumn(
        "component_id", nvl("component_id", "doc_id")
    )
    labelled = materialize(labelled, "labelled")
    sizes = labelled.groupBy(*BAND_KEYS, "component_id").count()
    largest = sizes.groupBy(*BAND_KEYS).agg(
        expr("max(struct(count, component_id)).component_id AS largest")
    )
    return materialize(
        skew_aware_join(labelled, largest, BAND_KEYS).withColumn(
            "probes", expr("component_id != largest")
        ),
        "late",
    )


def _find_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges.distinct(), "doc_id").select(
        "doc_id", "component_id"
    )
