"""Batch and streaming readers for job inputs, stored as Parquet files or catalog tables."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from formlake.schemas import TABLE_SCHEMAS
from formlake.session import configure
from formlake.sources.folders import Folder
from formlake.sources.tables import LOAD_ID

# Limits micro-batch size, so that a large backlog is committed incrementally.
FILES_PER_BATCH = 10_000
# By default, the file source skips files more than a week older than the newest it has seen.
_MAX_FILE_AGE = "365000d"


@dataclass(frozen=True)
class Dataset:
    """A directory containing a ``NAME.parquet`` file or subdirectory for each input table.

    ``tables`` maps input names to catalog tables that are read instead, such as the silver tables
    of a lakehouse or the operational store behind a JDBC catalog.
    """

    folder: str
    tables: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if unknown_tables := sorted(self.tables.keys() - TABLE_SCHEMAS.keys()):
            raise ValueError(f"No job reads a table named {', '.join(unknown_tables)}.")


# A job's input: a Dataset or the path to its directory.
type Source = str | Dataset


def get_table_path(source: Source, name: str) -> str:
    """Return the Parquet path of a table within the dataset directory."""
    return f"{_to_dataset(source).folder.rstrip('/')}/{name}.parquet"


def get_table_relation(spark: SparkSession, source: Source, name: str) -> str:
    """Return a table's SQL identifier. For path-based tables, every query lists the files again."""
    if catalog_table := _to_dataset(source).tables.get(name):
        return catalog_table
    path = Folder(spark, get_table_path(source, name)).absolute().path
    return "parquet.`{}`".format(path.replace("`", "``"))


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    configure(spark)
    if catalog_table := _to_dataset(source).tables.get(name):
        spark.catalog.refreshTable(catalog_table)
        return spark.table(catalog_table).to(StructType.fromDDL(TABLE_SCHEMAS[name]))
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(get_table_path(source, name))


def read_snapshot(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a snapshot that stays consistent across actions while a stream appends to the table.

    A scan reuses its file listing but looks up partitions again, so later loads are filtered out.
    """
    df = read_table(spark, source, name)
    catalog_table = _to_dataset(source).tables.get(name)
    if not catalog_table or LOAD_ID not in spark.table(catalog_table).columns:
        return df
    max_load_id = spark.table(catalog_table).agg(F.max(LOAD_ID)).first()[0]
    return (
        spark.table(catalog_table)
        .filter(col(LOAD_ID) <= lit(max_load_id))
        .to(df.schema)
    )


def read_tables(spark: SparkSession, source: Source, *names: str) -> list[DataFrame]:
    """Read multiple tables and return them in the order given."""
    return [read_table(spark, source, name) for name in names]


def read_answer_tables(spark: SparkSession, source: Source) -> list[DataFrame]:
    """Read the submissions, responses and questions tables needed to interpret answers."""
    return read_tables(spark, source, "submissions", "responses", "questions")


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Read a Parquet file or directory as a stream, oldest files first."""
    # The file source treats a plain path as a directory; a glob pattern can also match a single file.
    glob_pattern = re.sub(r"([^/])/*$", r"[\1]", path)
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(glob_pattern)
    )


def stream_table(
    spark: SparkSession,
    source: Source,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a stream of appended rows."""
    if table := _to_dataset(source).tables.get(name):
        return (
            _create_stream_reader(spark, files_per_batch)
            .table(table)
            .to(StructType.fromDDL(TABLE_SCHEMAS[name]))
        )
    return stream_parquet(
        spark, get_table_path(source, name), TABLE_SCHEMAS[name], files_per_batch
    )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    return configure(spark).readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )


def _to_dataset(source: Source) -> Dataset:
    return source if isinstance(source, Dataset) else Dataset(str(source))
