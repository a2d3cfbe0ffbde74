"""Start checkpointed streaming queries and monitor them until all terminate or one fails."""

import threading
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from formlake.functions.columns import create_empty_df
from formlake.session import overridden
from formlake.sources.folders import Folder
from formlake.sources.lakehouse import Lakehouse
from formlake.sources.tables import INITIAL_LOAD, LOAD_ID, REBUILT_LOAD, Table

type ApplyBatch = Callable[[DataFrame, int], object]

# A query copies the session config when it starts, so only one may override the config at a time.
_START_LOCK = threading.Lock()
_FAILURE_CHECK_SECONDS = 1


def start_append(
    rows: DataFrame, table: Table, interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends a stream to a table with exactly-once semantics.

    Spark's file sink hides files that it didn't write, so a table initialized by a batch load
    (a backfill or a rebuild) is appended to with ``foreachBatch`` instead, one load per micro-batch.
    """
    lake = table.lake
    has_loads = table.has_loads()
    name = _get_stream_name(table, table.generation)
    if has_loads:
        return _start_batches(lake, name, rows, table.append_load, interval)
    lake.create_namespace_of(table.name)
    writer = _writer(lake, name, rows, interval)
    return writer.toTable(
        table.full_name, lake.table_format, "append", **table.sink_options()
    )


def rebuild_append_table(table: Table, rows: DataFrame, origin: Table) -> None:
    """Overwrite a :func:`start_append` target table with ``rows``, derived from all of ``origin``.

    Both tables must consume the same source, and their streams must be stopped. The table's stream
    will resume from the checkpointed offsets of ``origin``, so no row is duplicated or skipped.
    """
    lake = table.lake
    origin_checkpoint = Folder(
        lake.spark, lake.checkpoint(_get_stream_name(origin, origin.generation))
    )
    if _get_last_batch_id(origin_checkpoint / "offsets") != _get_last_batch_id(
        origin_checkpoint / "commits"
    ):
        raise RuntimeError(
            f"The stream into {origin.full_name} stopped within a batch. Resume it first."
        )
    new_checkpoint = Folder(
        lake.spark, lake.checkpoint(_get_stream_name(table, table.generation + 1))
    )
    for log_name in {"sources", "offsets", "commits"}.intersection(
        origin_checkpoint.names()
    ):
        (origin_checkpoint / log_name).copy_into(new_checkpoint)
    lake.table(table.name, [LOAD_ID]).replace(
        rows.withColumn(LOAD_ID, lit(REBUILT_LOAD))
    )


def run_batches(
    lake: Lakehouse,
    name: str,
    rows: DataFrame,
    apply_batch: ApplyBatch,
    interval: str | None,
    spark_conf: Mapping[str, str] | None = None,
) -> None:
    """Call ``apply_batch`` with each micro-batch's new or updated rows and its batch ID.

    After a restart, the last micro-batch may be replayed with the same ID. If no data has ever
    arrived, an empty batch is applied so that the stream's tables exist.
    """
    run_streams(
        lake.spark,
        [partial(_start_batches, lake, name, rows, apply_batch, interval)],
        spark_conf,
    )
    if not (Folder(lake.spark, lake.checkpoint(name)) / "commits").names():
        apply_batch(create_empty_df(lake.spark, rows.schema), INITIAL_LOAD)


def run_streams(
    spark: SparkSession,
    query_factories: Sequence[Callable[[], StreamingQuery]],
    spark_conf: Mapping[str, str] | None = None,
) -> None:
    """Run streaming queries concurrently. If one fails, stop the others and raise its error."""
    with ExitStack() as cleanup:
        active_queries = []
        with _START_LOCK, overridden(spark, spark_conf or {}):
            for start_query in query_factories:
                active_queries.append(start_query())
                cleanup.callback(active_queries[-1].stop)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_FAILURE_CHECK_SECONDS)
            ]


def _get_stream_name(table: Table, generation: int) -> str:
    """Return a generation-specific stream name, so a table and its checkpoint switch atomically."""
    return f"{table.name}-{generation}" if generation else table.name


def _get_last_batch_id(log_dir: Folder) -> int | None:
    return max(
        (int(name) for name in log_dir.names() if name.isdecimal()), default=None
    )


def _start_batches(
    lake: Lakehouse,
    name: str,
    rows: DataFrame,
    apply_batch: ApplyBatch,
    interval: str | None,
) -> StreamingQuery:
    return (
        _writer(lake, name, rows, interval)
        .outputMode("update")
        .foreachBatch(apply_batch)
        .start()
    )


def _writer(
    lake: Lakehouse, name: str, rows: DataFrame, interval: str | None
) -> DataStreamWriter:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = rows.writeStream.queryName(lake.full_name(name)).trigger(**trigger)
    return writer.option("checkpointLocation", lake.checkpoint(name))
