"""Catalog tables with writes that are safe to retry after a failure."""

from __future__ import annotations

from collections.abc import Sequence
from typing import TYPE_CHECKING

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import lit

from formlake.functions.columns import create_empty_df
from formlake.operators.joins import filter_new_rows
from formlake.session import cached
from formlake.sources.folders import Folder, Marker, build_commit_options

if TYPE_CHECKING:
    from formlake.sources.lakehouse import Lakehouse

# Plain file formats, which have no transaction log.
FILE_FORMATS = ("parquet", "orc")

# Identifies the micro-batch that wrote a row. History loaded before the stream started uses -1,
# and rebuilt rows that supersede all earlier batches use -2.
LOAD_ID = "load_id"
INITIAL_LOAD = -1
REBUILT_LOAD = -2

# Full overwrites alternate between two directories; this is the suffix of the second.
_ALTERNATE_FOLDER_SUFFIX = "-2"


class Table:
    """A lakehouse table, created on first write."""

    def __init__(self, lake: Lakehouse, name: str, partition_by: Sequence[str] = ()):
        self.lake = lake
        self.spark = lake.spark
        self.name = name
        self.full_name = lake.full_name(name)
        self.journal = lake.root / "journal" / name
        self.partition_by = list(partition_by)
        self._is_files = lake.table_format in FILE_FORMATS
        self._current = Marker(self.journal / "generation")

    @property
    def generation(self) -> int:
        """The number of times the table has been written in full."""
        return self._current.count

    @property
    def folder(self) -> Folder:
        """The table's active data directory."""
        return self._folder_ending(self._current.label)

    def sink_options(self) -> dict[str, str]:
        """Return options for a streaming sink that creates the table. Transactional catalogs choose the location."""
        return (
            {"path": self._claimed_folder(self._current.label).path}
            if self._is_files
            else {}
        )

    def exists(self) -> bool:
        """Return whether the table has been created, in this session or an earlier one."""
        if self.name not in self.lake.open_tables and self._open():
            self.lake.open_tables.add(self.name)
        return self.name in self.lake.open_tables

    def read(self) -> DataFrame:
        """Refresh the table and read its current contents."""
        if self.exists():
            self.spark.catalog.refreshTable(self.full_name)
        return self.spark.table(self.full_name)

    def count(self) -> int:
        """Return the row count, or 0 if the table doesn't exist."""
        return self.read().count() if self.exists() else 0

    def replace(self, df: DataFrame) -> Table:
        """Overwrite the whole table with ``df``, which may be derived from the table itself.

        The data is written to the inactive directory. Readers see the old data until the write
        completes, and a failed write leaves it intact.
        """
        is_primary_active = self._claim("").exists() and not self._current.label
        return self._write_whole(
            df, _ALTERNATE_FOLDER_SUFFIX if is_primary_active else ""
        )

    def create_if_absent(self, df: DataFrame) -> Table:
        """Create the table from ``df`` if it doesn't exist. Otherwise ``df`` is not evaluated."""
        return self if self.exists() else self._write_whole(df)

    def append(self, df: DataFrame, partitions: Sequence[int] | None = None) -> Table:
        """Append rows. Pass the affected ``partitions`` to avoid a full partition listing."""
        if not self.exists():
            return self._write_whole(df)
        if self._is_files:
            self._writer(self._conformed(df)).save(self.folder.path, mode="append")
            self._sync_catalog(partitions)
        else:
            self._arranged(df).writeTo(self.full_name).append()
        return self

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> Table:
        """Append the rows whose keys are not already in the table."""
        if not self.exists():
            return self._write_whole(df)
        with cached(df):
            return self.append(filter_new_rows(df, self.read(), keys))

    def replace_partitions(
        self, df: DataFrame, partitions: Sequence[int] | None = None
    ) -> Table:
        """Dynamically overwrite the partitions present in ``df``. See :meth:`append` for ``partitions``."""
        if not self.exists():
            return self._write_whole(df)
        if self._is_files:
            writer = self._writer(self._conformed(df))
            writer.save(
                self.folder.path, mode="overwrite", partitionOverwriteMode="dynamic"
            )
            self._sync_catalog(partitions)
        else:
            self._arranged(df).writeTo(self.full_name).overwritePartitions()
        return self

    def empty_partition(self, column: str, value: int) -> None:
        """Truncate a partition by overwriting it with an empty DataFrame."""
        self.spark.sql(
            f"INSERT OVERWRITE {self.full_name} PARTITION ({column} = {value}) TABLE {{nothing}}",
            nothing=create_empty_df(self.spark, self.read().drop(column).schema),
        )

    def append_load(self, df: DataFrame, load_id: int) -> Table:
        """Write a micro-batch to its own partition. Idempotent: a replay overwrites that partition."""
        partitioned_table = self.lake.table(self.name, [LOAD_ID])
        return partitioned_table.replace_partitions(
            df.withColumn(LOAD_ID, lit(load_id)), [load_id]
        )

    def has_loads(self) -> bool:
        """Return whether the table exists and has the load id column added by :meth:`append_load`."""
        return self.exists() and LOAD_ID in self.read().columns

    def _folder_ending(self, suffix: str) -> Folder:
        return self.lake.root / (self.name.replace(".", "/") + suffix)

    def _write_whole(self, df: DataFrame, suffix: str = "") -> Table:
        self.lake.create_namespace_of(self.name)
        if self._is_files:
            is_registered = self._is_listed()
            data_dir = self._claimed_folder(suffix)
            self._writer(df).save(
                data_dir.path, mode="overwrite", partitionOverwriteMode="static"
            )
            self._current.advance(suffix)
            self.lake.open_tables.discard(self.name)
            self._point_catalog(df, data_dir, is_registered)
        else:
            self._writer(df).saveAsTable(self.full_name, mode="overwrite")
            self._current.advance()
        self.lake.open_tables.add(self.name)
        return self

    def _point_catalog(
        self, df: DataFrame, data_dir: Folder, is_registered: bool
    ) -> None:
        """Point the catalog entry at the directory that ``df`` was written to. This only changes metadata."""
        name = self.full_name
        location_clause = f"LOCATION {data_dir.as_literal()}"
        if is_registered:
            if (
                self.spark.table(name).dtypes == df.dtypes
                and not self._is_partitioned()
            ):
                self.spark.sql(f"ALTER TABLE {name} SET {location_clause}")
                return
            self.spark.sql(f"DROP TABLE {name}")
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )
        ddl = df.schema.toNullable().toDDL()
        self.spark.sql(
            f"CREATE TABLE {name} ({ddl}) USING {self.lake.table_format} {partition_clause} {location_clause}"
        )
        if self.partition_by:
            self.spark.catalog.recoverPartitions(name)

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns to avoid small files and split skewed partitions."""
        columns = [column for column in self.partition_by if column != LOAD_ID]
        return df.hint("rebalance", *columns) if columns else df

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.to(self.spark.table(self.full_name).schema)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = self._arranged(df).write.format(self.lake.table_format)
        writer = writer.partitionBy(self.partition_by) if self.partition_by else writer
        return writer.options(**build_commit_options())

    def _open(self) -> bool:
        """Return whether the table exists, syncing the catalog with any previously written files."""
        if not self._is_files:
            return self.spark.catalog.tableExists(self.full_name)
        if not (self._is_listed() or self._register_files()):
            return False
        self._sync_catalog()
        return True

    def _claim(self, suffix: str) -> Folder:
        return self.journal / f"claimed{suffix}"

    def _claimed_folder(self, suffix: str) -> Folder:
        """Mark a data directory as owned by this table and return it. Raise if it contains unrelated files."""
        data_dir = self._folder_ending(suffix)
        ownership_marker = self._claim(suffix)
        if not ownership_marker.exists():
            if data_dir.names():
                raise FileExistsError(
                    f"{data_dir.path} holds files that this lakehouse didn't write."
                )
            ownership_marker.create()
        return data_dir

    def _is_listed(self) -> bool:
        """Return whether the table or view is registered. Drop a stale entry; raise if it is stored elsewhere."""
        if not self.spark.catalog.tableExists(self.full_name):
            return False
        location = self._description().get("Location")
        if not location or self.folder.is_at(location):
            return True
        if not any(
            self._folder_ending(suffix).is_at(location)
            for suffix in ("", _ALTERNATE_FOLDER_SUFFIX)
        ):
            raise ValueError(
                f"{self.full_name} is stored at {location}; choose another prefix."
            )
        self.spark.sql(f"DROP TABLE {self.full_name}")
        return False

    def _description(self) -> dict[str, str]:
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.full_name}").collect()
        return {row.col_name: row.data_type for row in details}

    def _is_partitioned(self) -> bool:
        return "# Partition Information" in self._description()

    def _sync_catalog(self, partitions: Sequence[int] | None = None) -> None:
        if partitions:
            partition_specs = " ".join(
                f"PARTITION ({self.partition_by[0]} = {value})" for value in partitions
            )
            self.spark.sql(
                f"ALTER TABLE {self.full_name} ADD IF NOT EXISTS {partition_specs}"
            )
        elif partitions is None and self._is_partitioned():
            self.spark.catalog.recoverPartitions(self.full_name)
        self.spark.catalog.refreshTable(self.full_name)

    def _register_files(self) -> bool:
        """Re-register the table from its files when the catalog wasn't persisted across sessions."""
        if not (
            self.folder.is_committed() or (self.folder / "_spark_metadata").names()
        ):
            return False
        self.lake.create_namespace_of(self.name)
        try:
            self.spark.catalog.createTable(
                self.full_name, self.folder.path, self.lake.table_format
            )
        except AnalysisException as error:
            # An empty partitioned table has no files to infer a schema from; the next write recreates it.
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return False
            raise
        return True
