"""The lakehouse: namespaces, tables, views, checkpoints and models under one root directory."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Sequence
from datetime import timedelta
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_seconds

from formlake import names
from formlake.session import get_checkpoint_dir
from formlake.sources.bucketed import BucketedTable
from formlake.sources.datasets import Dataset
from formlake.sources.folders import Folder
from formlake.sources.tables import Table
from formlake.sources.topics import Topics

# Maps the inputs that the intake and ingest jobs also produce to their lakehouse table names.
_PRODUCED_INPUTS = {
    "templates": names.TEMPLATES,
    "questions": names.QUESTIONS,
    "submissions": names.SUBMISSIONS,
    "responses": names.RESPONSES,
    "submission_facts": names.SILVER_SUBMISSIONS,
    "response_facts": names.SILVER_RESPONSES,
}

PARTITION_PERIOD = timedelta(days=28)
MAX_BUCKETS = 4096


class Lakehouse:
    """Catalog tables named ``namespace.name`` and stored under ``root``.

    Args:
        root: A directory accessible to all executors.
        prefix: Prepended to every namespace: a catalog (``"lake."``) or an environment (``"dev_"``).
        table_format: The format of new tables, such as parquet, orc or iceberg.
        period: The time span of one bucket in new time-partitioned tables. Updates rewrite
            whole buckets, so keep it short enough that each holds a few gigabytes at most.
        buckets: The maximum number of buckets per table. Bucket ids wrap around at this limit, so it
            should exceed the number of periods in the table's lifetime.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        prefix: str = "",
        table_format: str = "parquet",
        period: timedelta = PARTITION_PERIOD,
        buckets: int = MAX_BUCKETS,
    ):
        self.spark = spark
        self.root = Folder(spark, root).absolute()
        self.prefix = prefix
        self.table_format = table_format
        self.period = period
        self.buckets = buckets
        self.open_tables: set[str] = set()
        self._namespaces: set[str] = set()
        self._namespace_lock = threading.Lock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lakehouse:
        """Create an empty lakehouse in the shared checkpoint directory, with a unique namespace prefix."""
        run_id = f"run_{uuid.uuid4().hex[:12]}"
        return cls(
            spark, f"{get_checkpoint_dir(spark)}/formlake/{run_id}", prefix=f"{run_id}_"
        )

    def full_name(self, name: str) -> str:
        """Return the qualified SQL name of a table or view in this lakehouse."""
        return self.prefix + name

    def create_namespace_of(self, name: str) -> None:
        """Create the namespace of a table or view if it doesn't exist."""
        namespace = self.full_name(name).rpartition(".")[0]
        with self._namespace_lock:
            if namespace not in self._namespaces:
                location = (self.root / name.partition(".")[0]).as_literal()
                self.spark.sql(
                    f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {location}"
                )
                self._namespaces.add(namespace)

    def table(self, name: str, partition_by: Sequence[str] = ()) -> Table:
        """Return a table that supports appends and overwrites."""
        return Table(self, name, partition_by)

    def bucketed(
        self,
        name: str,
        keys: Sequence[str],
        position: Column,
        width: int = 1,
        *,
        deletes: bool = False,
    ) -> BucketedTable:
        """Open a :class:`BucketedTable` for writing, recovering any interrupted merge."""
        table = BucketedTable(self, name, keys, position, width, deletes)
        table.finish_interrupted()
        return table

    def by_period(
        self,
        name: str,
        keys: Sequence[str],
        timestamp: Column,
        *,
        deletes: bool = False,
    ) -> BucketedTable:
        """Open a :meth:`bucketed` table with one bucket per ``period``. ``timestamp`` must derive from the keys."""
        period_seconds = self.period // timedelta(seconds=1)
        return self.bucketed(
            name, keys, unix_seconds(timestamp), period_seconds, deletes=deletes
        )

    def by_hash(
        self, name: str, keys: Sequence[str], columns: Sequence[str], buckets: int = 8
    ) -> BucketedTable:
        """Open a :meth:`bucketed` table hash-partitioned by ``columns``, for data that doesn't grow over time."""
        return self.bucketed(
            name, keys, F.hash(*columns) + 2**31, ceil(2**32 / buckets)
        )

    def create_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a view and return it as a DataFrame."""
        self.create_namespace_of(name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.full_name(name)} AS {query}")
        return self.spark.table(self.full_name(name))

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location of a streaming query."""
        return (self.root / "checkpoints" / stream_name).path

    def model_path(self, version: str) -> str:
        """Return the storage path of a fitted model version."""
        return (self.root / "models" / version).path

    def topics(self) -> Topics:
        """Return file-backed topics inside the lakehouse, for publishing without a broker."""
        return Topics.in_folder((self.root / "topics").path)

    def as_source(self, folder: str) -> Dataset:
        """Return a dataset in which this lakehouse's store and silver tables override those in ``folder``."""
        tables = {
            name: self.table(table_name)
            for name, table_name in _PRODUCED_INPUTS.items()
        }
        return Dataset(
            folder,
            {name: table.full_name for name, table in tables.items() if table.exists()},
        )
