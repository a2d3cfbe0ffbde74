"""Reporting for non-blocking data quality checks."""

import logging

from pyspark.sql.functions import current_timestamp, lit

from formlake.sources.lakehouse import Lakehouse

log = logging.getLogger(__name__)


def report_finding(
    lake: Lakehouse,
    table_name: str,
    check_name: str,
    failing_row_count: int,
    load_id: int | None = None,
) -> None:
    """Log the result of a check and append it to the job's audit table.

    If ``load_id`` is given, the result overwrites any earlier result for that micro-batch.
    """
    if failing_row_count:
        log.warning("%s: failed for %d rows", check_name, failing_row_count)
    else:
        log.info("%s: passed", check_name)
    finding_df = lake.spark.range(1, numPartitions=1).select(
        lit(check_name).alias("check"),
        lit(failing_row_count).cast("bigint").alias("failing_rows"),
        lit(failing_row_count == 0).alias("passed"),
        current_timestamp().alias("reported_at"),
    )
    if load_id is None:
        lake.table(table_name).append(finding_df)
    else:
        lake.table(table_name).append_load(finding_df, load_id)
