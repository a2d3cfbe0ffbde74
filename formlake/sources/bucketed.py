"""Tables that support upserts by key, overwriting only the affected partitions."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import cached_property
from typing import TYPE_CHECKING, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, collect_set, lit, pmod

from formlake.operators.joins import null_safe_semi_join, null_safe_anti_join
from formlake.session import cached
from formlake.sources.folders import Marker, build_commit_options
from formlake.sources.tables import LOAD_ID

if TYPE_CHECKING:
    from formlake.sources.lakehouse import Lakehouse

BUCKET_COLUMN = "bucket"
# Number of extra hash buckets for rows with a null position, such as those with malformed ids.
MAX_OUTLIER_BUCKETS = 4

type Combine = Callable[[DataFrame, DataFrame], DataFrame]


class _PruningBounds(NamedTuple):
    """A DataFrame's buckets and the min/max of its first key column, used to prune scans."""

    buckets: list[int]
    lowest: int | str | None
    highest: int | str | None


class BucketedTable:
    """A table unique on ``keys``, range-partitioned by ``position`` into buckets of equal ``width``.

    ``position`` must depend only on the keys, so that a row never changes partition. It should increase
    over time, like a timestamp or a sequence number: a micro-batch then reads and rewrites only a few
    recent buckets, regardless of history size. Set ``deletes`` if merges may also delete rows and
    leave a bucket empty. Concurrent writers are not supported.
    """

    def __init__(
        self,
        lake: Lakehouse,
        name: str,
        keys: Sequence[str],
        position: Column,
        width: int,
        deletes: bool,
    ):
        if min(width, lake.buckets) < 1:
            raise ValueError("The width and the number of buckets must be positive.")
        self.keys = list(keys)
        self._lake = lake
        self._position = position
        self._width = width
        self._deletes = deletes
        self._table = lake.table(name, [BUCKET_COLUMN])
        self.journal = self._table.journal
        self._last_change = Marker(self.journal / "last_change")

    def exists(self) -> bool:
        """Return whether the table exists."""
        return self._table.exists()

    def read(self) -> DataFrame:
        """Read the table's current contents, without the bucket column."""
        return self._table.read().drop(BUCKET_COLUMN)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the table, pruned to the buckets of ``df`` and the range of its first key column."""
        return self._read_within(self._reach_of(df))

    def lacking(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose keys are not in the table.

        The pruned scan is usually empty. The anti join is then skipped, so a cached result survives the next write.
        """
        if not self.exists() or (existing_df := self.read_near(df)).isEmpty():
            return df
        return null_safe_anti_join(df, existing_df, self.keys)

    def create_if_absent(self, df: DataFrame) -> None:
        """Create the table from ``df`` if it doesn't exist."""
        self._table.create_if_absent(self._with_bucket(df))

    def append_new(self, df: DataFrame) -> DataFrame:
        """Append rows with new keys and return the result of :meth:`read_near` after the write."""
        if not self.exists():
            self.create_if_absent(df)
            return self.read()
        with cached(df):
            bounds = self._reach_of(df)
            new_df = null_safe_anti_join(df, self._read_within(bounds), self.keys)
            self._table.append(self._with_bucket(new_df), bounds.buckets)
        return self._read_within(bounds)

    def first_seen(self, df: DataFrame, load_id: int) -> DataFrame:
        """Append and return rows with new keys. Replaying a load returns the same rows."""
        stored_df = self.append_new(df.withColumn(LOAD_ID, lit(load_id)))
        return stored_df.filter(f"{LOAD_ID} = {load_id}").drop(LOAD_ID)

    def extend(self, df: DataFrame, group_by: Sequence[str]) -> DataFrame:
        """Append rows with new keys and return the full groups of ``df``. A group's rows must share the first key."""
        if self.exists():
            return null_safe_semi_join(self.append_new(df), df, group_by)
        return self.append_new(df)

    def upsert(self, df: DataFrame) -> None:
        """Insert rows, replacing existing rows with matching keys."""
        self.merge(
            df,
            lambda target, source: null_safe_anti_join(
                target, source, self.keys
            ).unionByName(source),
        )

    def merge(
        self, changes_df: DataFrame, merge_fn: Combine, change_id: str | None = None
    ) -> None:
        """Overwrite the affected buckets with ``merge_fn(existing_df, changes_df)``.

        File overwrites aren't atomic, so the new buckets are staged first, and an interrupted
        overwrite is recovered from the staged copy. A change that repeats the last ``change_id``,
        such as a replayed micro-batch, is skipped, so ``merge_fn`` can safely accumulate counts.
        If the table doesn't exist, it is created from ``changes_df``.
        """
        change_id = change_id or uuid.uuid4().hex
        if not self.exists():
            # Record the change id before writing; it is ignored until the table exists.
            self._last_change.advance(change_id)
            self.create_if_absent(changes_df)
            return
        self.finish_interrupted()
        if self._last_change.label == change_id:
            return
        staging_dir = self.journal / "staged" / change_id
        owns_staging_dir = not staging_dir.exists()
        with cached(changes_df):
            buckets = self._reach_of(changes_df).buckets
            for bucket in buckets if self._deletes else ():
                (staging_dir / "buckets" / str(bucket)).create()
            merged_df = self._with_bucket(
                merge_fn(self._read_buckets(buckets), changes_df)
            )
            merged_df.write.options(**build_commit_options()).parquet(
                (staging_dir / "rows").path, mode="overwrite"
            )
        self._apply_staged(change_id, buckets)
        if owns_staging_dir:
            staging_dir.remove()

    def finish_interrupted(self) -> None:
        """Complete any interrupted overwrite, so that the table is safe to read."""
        for change_id in (self.journal / "staged").names():
            staging_dir = self.journal / "staged" / change_id
            if (staging_dir / "rows").is_committed() and not (
                staging_dir / "applied"
            ).exists():
                if self._last_change.label != change_id:
                    self._apply_staged(change_id)
                (staging_dir / "applied").create()

    def _apply_staged(
        self, change_id: str, buckets: Sequence[int] | None = None
    ) -> None:
        staging_dir = self.journal / "staged" / change_id
        staged_df = self._lake.spark.read.schema(self._table.read().schema).parquet(
            (staging_dir / "rows").path
        )
        self._table.replace_partitions(staged_df, buckets)
        if self._deletes:
            for empty_bucket in {*map(int, (staging_dir / "buckets").names())} - {
                *self._reach_of(staged_df).buckets
            }:
                self._table.empty_partition(BUCKET_COLUMN, empty_bucket)
        self._last_change.advance(change_id)

    @cached_property
    def _bucket(self) -> Column:
        """The bucket id expression. Width and count are fixed at table creation; later settings are ignored."""
        layout = Marker(self.journal / "layout")
        if not layout.count:
            layout.advance(f"{self._width}x{self._lake.buckets}")
        width, num_buckets = map(int, layout.label.split("x"))
        range_bucket = pmod(
            call_function("div", self._position, lit(width)), num_buckets
        )
        return coalesce(
            range_bucket, num_buckets + pmod(F.hash(self.keys[0]), MAX_OUTLIER_BUCKETS)
        ).cast("int")

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn(BUCKET_COLUMN, self._bucket)

    def _reach_of(self, df: DataFrame) -> _PruningBounds:
        return _PruningBounds(
            *df.agg(
                collect_set(self._bucket), F.min(self.keys[0]), F.max(self.keys[0])
            ).first()
        )

    def _read_within(self, bounds: _PruningBounds) -> DataFrame:
        """Read within ``bounds``. Appends write a file per batch, so first-key statistics skip most of a bucket."""
        key = col(self.keys[0])
        return self._read_buckets(bounds.buckets).filter(
            key.between(bounds.lowest, bounds.highest) | key.isNull()
        )

    def _read_buckets(self, buckets: Sequence[int]) -> DataFrame:
        """Read ``buckets`` without a refresh, which would invalidate cached DataFrames derived from this table."""
        predicate = (
            f"{BUCKET_COLUMN} IN ({', '.join(map(str, buckets))})"
            if buckets
            else "false"
        )
        return (
            self._lake.spark.table(self._table.full_name)
            .filter(predicate)
            .drop(BUCKET_COLUMN)
        )
