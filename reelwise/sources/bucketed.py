"""Tables hash-partitioned into buckets by key, so that a small batch reads and rewrites only the affected buckets."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, row_number, xxhash64
from pyspark.sql.types import StructType

from reelwise.operators.skew import skew_aware_join
from reelwise.session import cores
from reelwise.sources.storage import child_names
from reelwise.sources.tables import DELTA, SNAPSHOT, Commit, Table

BUCKETS_OPTION = "spark.reelwise.table.buckets"
FOLD_AT = 8
SNAPSHOT_LEVEL = -1


class Segment(NamedTuple):
    """The live buckets of one commit. ``level`` is the number of times its rows have been compacted."""

    folder: str
    level: int
    buckets: list[int]

    def within(self, bucket_ids: Collection[int]) -> Segment:
        return self._replace(
            buckets=[bucket for bucket in self.buckets if bucket in bucket_ids]
        )


class BucketedTable(Table):
    """A table whose writes are hash-partitioned and sorted by the ``bucket_by`` columns.

    Uses tiered compaction: once a bucket has eight segments at one level, they are merged into one at the next level.
    This keeps the file count per bucket low and write amplification logarithmic. A new table takes its bucket count
    from the session option ``spark.reelwise.table.buckets``, defaulting to one per core. The count stays fixed until
    the table is replaced.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        bucket_by: Sequence[str],
    ):
        super().__init__(spark, path, schema)
        self.bucket_by = list(bucket_by)

    def append(self, df: DataFrame, label: str) -> None:
        if not self.has(label):
            self._fold_crowded_buckets()
            super().append(df, label)

    def replace_unshuffled(self, df: DataFrame, label: str | None = None) -> None:
        """Like :meth:`replace`, without a shuffle. Use on large, balanced partitions: each writes a file per bucket."""
        self._commit(df, SNAPSHOT, label or uuid.uuid4().hex, gather=False)

    def read(
        self, before: str | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest version of the table, or the version preceding the commit labelled ``before``.

        If ``among`` is given, scan only the buckets that its ``bucket_by`` values hash to, and return only the rows
        matching those values.
        """
        n_buckets, segments = self._layout(self._version(before))
        if among is None or not segments:
            return self._rows_of(segments)
        keys_df = among.select(
            *(col(name).cast(self.schema[name].dataType) for name in self.bucket_by)
        )
        bucket_ids = {
            bucket
            for (bucket,) in keys_df.select(self._bucket(n_buckets))
            .distinct()
            .collect()
        }
        return self._rows_of(
            [seg.within(bucket_ids) for seg in segments], keys_df.distinct()
        )

    def _merge(self, df: DataFrame) -> DataFrame:
        """Merge rows from multiple commits, each tagged with its ``commit_no``. The default keeps every row."""
        return df

    def _rows_of(
        self, parts: Sequence[Segment], keys_df: DataFrame | None = None
    ) -> DataFrame:
        folders = [
            f"{seg.folder}/bucket={bucket}" for seg in parts for bucket in seg.buckets
        ]
        df = self._scan(folders, StructType(list(self.schema)).add("commit_no", "long"))
        if keys_df is not None:
            df = skew_aware_join(df, keys_df, self.bucket_by, "left_semi")
        is_overlapping = len(folders) > len(
            {bucket for seg in parts for bucket in seg.buckets}
        )
        return (self._merge(df) if is_overlapping else df).select(*self.schema.names)

    def _fold_crowded_buckets(self) -> None:
        while True:
            _, segments = self._layout(self.latest())
            segment_counts = Counter(
                (seg.level, bucket) for seg in segments for bucket in seg.buckets
            )
            candidates = [
                level_bucket
                for level_bucket, count in segment_counts.items()
                if count >= FOLD_AT
            ]
            if not candidates:
                return
            level = min(candidates)[0]
            buckets = {
                bucket for bucket_level, bucket in candidates if bucket_level == level
            }
            to_compact = [seg.within(buckets) for seg in segments if seg.level == level]
            self._commit(
                self._rows_of(to_compact),
                DELTA,
                f"fold-{uuid.uuid4().hex}",
                folded=to_compact,
            )

    def _write(
        self,
        df: DataFrame,
        commit: Commit,
        folded: Sequence[Segment] = (),
        gather: bool = True,
    ) -> Commit:
        n_buckets, segments = self._layout(
            None if commit.kind == SNAPSHOT else self.latest()
        )
        folder = f"{self.path}/{commit.folder}"
        tagged_df = df.withColumns(
            {
                "commit_no": lit(commit.number).cast("long"),
                "bucket": self._bucket(n_buckets),
            }
        )
        # Rebalancing keeps the file count per bucket low while still splitting a skewed bucket across tasks.
        output_df = tagged_df.hint("rebalance", "bucket") if gather else tagged_df
        output_df.sortWithinPartitions("bucket", *self.bucket_by).write.partitionBy(
            "bucket"
        ).parquet(folder)

        written_buckets = [
            int(name[7:])
            for name in child_names(self.spark, folder)
            if name.startswith("bucket=")
        ]
        level = (
            SNAPSHOT_LEVEL
            if commit.kind == SNAPSHOT
            else folded[0].level + 1 if folded else 0
        )
        compacted_buckets = {seg.folder: seg.buckets for seg in folded}
        segments = [
            seg.within(
                set(seg.buckets).difference(compacted_buckets.get(seg.folder, ()))
            )
            for seg in segments
        ]
        segments = [
            seg
            for seg in [*segments, Segment(commit.folder, level, written_buckets)]
            if seg.buckets
        ]
        return commit._replace(layout={"n_buckets": n_buckets, "parts": segments})

    def _layout(self, commit: Commit | None) -> tuple[int, list[Segment]]:
        if commit is None:
            return (
                int(self.spark.conf.get(BUCKETS_OPTION, None) or cores(self.spark)),
                [],
            )
        return commit.layout["n_buckets"], [
            Segment(*seg) for seg in commit.layout["parts"]
        ]

    def _live_folders(self, commit: Commit | None) -> list[str]:
        return [seg.folder for seg in self._layout(commit)[1]]

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(xxhash64(*self.bucket_by), lit(n_buckets))


class MergeOnReadTable(BucketedTable):
    """A table with one row per key. An upsert writes only the changed rows, which are merged at read time.

    Bucketed by the full key, or by the subset of key columns given in ``bucket_by``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        bucket_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, bucket_by or key)
        self.key = list(key)

    def upsert(self, df: DataFrame, label: str) -> None:
        """Upsert rows, unless this label is already committed. Keys must be unique within ``df``."""
        self.append(df, label)


class UpsertTable(MergeOnReadTable):
    """A table that keeps the most recently written row for each key."""

    def _merge(self, df: DataFrame) -> DataFrame:
        return _deduplicate_by_key(df, self.key, ["commit_no"])


class VersionedTable(MergeOnReadTable):
    """A table that keeps the row with the highest ``version`` per key, regardless of write order. Nulls sort lowest."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        version: Sequence[str],
        bucket_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, key, bucket_by)
        self.version = list(version)

    def _merge(self, df: DataFrame) -> DataFrame:
        return _deduplicate_by_key(df, self.key, self.version)


class AggregatingTable(MergeOnReadTable):
    """A table that sums the non-key columns of all rows written for a key."""

    def _merge(self, df: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name)
            for name in self.schema.names
            if name not in self.key
        )
        return df.groupBy(*self.key).agg(*sums)


def _deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest ``order_by`` values for each key.

    A key has at most one row per commit, so the window partitions stay small.
    """
    window = Window.partitionBy(*key).orderBy(*map(desc, order_by))
    return df.withColumn("age", row_number().over(window)).filter("age = 1")
