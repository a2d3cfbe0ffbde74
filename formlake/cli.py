"""Run a job from the command line: ``python -m formlake JOB DATA_DIR [options]``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from formlake.jobs import JOBS
from formlake.operators.constraints import Constraint
from formlake.session import build_session
from formlake.sources.datasets import Dataset
from formlake.sources.lakehouse import MAX_BUCKETS, PARTITION_PERIOD, Lakehouse
from formlake.sources.topics import Topics


def _parse_duration(text: str) -> timedelta:
    """Parse a duration such as ``90 days`` or ``1 hour``."""
    amount, unit = text.split()
    return timedelta(**{unit.removesuffix("s") + "s": int(amount)})


def _read_text_file(path: str) -> str:
    return Path(path).read_text(encoding="utf-8").strip()


def _load_constraints(path: str) -> list[Constraint]:
    return [Constraint(**fields) for fields in json.loads(_read_text_file(path))]


# Keyword arguments for add_argument, keyed by the job parameter's type annotation.
_ARGUMENT_KWARGS = {
    bool: {"action": "store_true"},
    int: {"type": int, "metavar": "N"},
    float: {"type": float, "metavar": "X"},
    str: {"metavar": "TEXT"},
    Sequence[str]: {"nargs": "*", "metavar": "TEXT"},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    timedelta: {"type": _parse_duration, "metavar": "'N UNIT'"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected on the command line, and show or write its result."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.from_lake and not args.lake:
        parser.error("--from-lake needs --lake")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("formlake").setLevel(logging.INFO)
    result_df = run_job(build_session(args.master), args)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a job, passing only the parsed arguments that its signature accepts."""
    lake = args.lake and Lakehouse(
        spark,
        args.lake,
        prefix=args.prefix,
        table_format=args.table_format,
        period=args.period,
        buckets=args.buckets,
    )
    tables = lake.as_source(args.data_dir).tables if args.from_lake else {}
    source = Dataset(args.data_dir, {**tables, **dict(args.table)})
    job = JOBS[args.job]
    settings = vars(args) | {"lake": lake, "topics": resolve_topics(args)}
    job_params = inspect.signature(job).parameters
    return job(
        spark,
        source,
        **{name: settings[name] for name in job_params if name in settings}
    )


def resolve_topics(args: argparse.Namespace) -> Topics | None:
    """Return the topics specified by the arguments, or None to use the job's default."""
    if args.brokers:
        return Topics.on_kafka(args.brokers, **dict(args.kafka_option))
    return Topics.in_folder(args.topic_folder) if args.topic_folder else None


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each job-specific parameter."""
    parser = argparse.ArgumentParser(
        prog="formlake", description="Questionnaire analytics on Spark."
    )
    parser.set_defaults(brokers=None, topic_folder=None)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_common_options(subparser.add_argument)
        _add_job_options(subparser.add_argument, job)
    return parser


def _add_common_options(add_argument: Callable) -> None:
    add_argument("data_dir", help="folder with the input tables, as NAME.parquet")
    add_argument(
        "--table",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "TABLE"),
        help="read an input from a catalog table instead",
    )
    add_argument("--lake", help="root folder of the lakehouse; a scratch one if absent")
    add_argument(
        "--from-lake",
        action="store_true",
        help="read the lakehouse's own store and silver tables",
    )
    add_argument(
        "--prefix", default="", help="put before every namespace of the lakehouse"
    )
    add_argument(
        "--table-format",
        default="parquet",
        help="format of new tables; default: parquet",
    )
    add_argument(
        "--period",
        type=_parse_duration,
        default=PARTITION_PERIOD,
        metavar="'N UNIT'",
        help="time per bucket of new tables",
    )
    add_argument(
        "--buckets",
        type=int,
        default=MAX_BUCKETS,
        help="the most buckets that a new table gets",
    )
    add_argument("--master", help="Spark master, unless spark-submit names it")
    add_argument("--output", help="new folder for the result, which is otherwise shown")


def _add_job_options(add_argument: Callable, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if name == "topics":
            add_argument(
                "--brokers",
                metavar="HOSTS",
                help="use the topics on this Kafka cluster",
            )
            add_argument(
                "--kafka-option",
                nargs=2,
                action="append",
                default=[],
                metavar=("NAME", "VALUE"),
            )
            add_argument(
                "--topic-folder", metavar="PATH", help="use the topics in this folder"
            )
        elif name == "constraints":
            add_argument(
                "--constraints",
                type=_load_constraints,
                default=parameter.default,
                metavar="JSON_FILE",
            )
        elif name == "interval":
            add_argument(
                "--interval", help="keep running, with a batch every '1 minute' or so"
            )
        elif name == "secret":
            add_argument(
                "--secret-file", dest=name, type=_read_text_file, metavar="PATH"
            )
        elif parameter.annotation in _ARGUMENT_KWARGS:
            flag = "--" + name.replace("_", "-")
            kwargs = _ARGUMENT_KWARGS[parameter.annotation]
            add_argument(
                flag, default=parameter.default, help="default: %(default)s", **kwargs
            )
