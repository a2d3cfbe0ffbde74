"""Test CLI argument parsing and job execution in a subprocess."""

import subprocess
import sys
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import formlake
from formlake.cli import build_parser
from formlake.jobs import JOBS
from formlake.operators.constraints import Constraint
from tests.support.dataset import DataFolder


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [job for job in JOBS if f"| `{job}` |" not in readme] == []


def test_job_parameters_are_exposed_as_cli_options():
    arguments = [
        "outcome_labels",
        "data",
        "--cutoff",
        "2025-03-01",
        "--horizon",
        "30 days",
    ]
    options = build_parser().parse_args(arguments)
    assert (options.cutoff, options.horizon) == (date(2025, 3, 1), timedelta(days=30))


def test_loads_constraints_from_file(tmp_path):
    config_path = tmp_path / "constraints.json"
    config_path.write_text('[{"kind": "max_picks", "bound": 2, "template_id": "t"}]')
    options = build_parser().parse_args(
        ["check_answer_constraints", "data", "--constraints", str(config_path)]
    )
    assert options.constraints == [Constraint("max_picks", 2, template_id="t")]


@pytest.mark.parametrize(
    "arguments",
    [
        "no_such_job data",
        "dim_time data --brokers host",
        "outcome_labels data --horizon long",
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        build_parser().parse_args(arguments.split())


def test_second_process_resumes_from_existing_lakehouse(awkward, tmp_path):
    dataset = DataFolder.create(
        tmp_path / "data", response_facts=awkward["response_facts"][:10]
    )
    for run in (1, 2):
        dataset.add("response_messages", awkward["response_messages"][:5])
        output = tmp_path / f"result-{run}"
        command = [
            sys.executable,
            "-m",
            "formlake",
            "merge_question_metrics",
            dataset.path,
        ]
        command += [
            "--master",
            "local[2]",
            "--lake",
            tmp_path / "lake",
            "--output",
            output,
        ]
        subprocess.run(
            command, check=True, timeout=300, cwd=Path(formlake.__file__).parents[1]
        )
        assert sum(pq.read_table(output)["response_count"].to_pylist()) == 10 + 5 * run
