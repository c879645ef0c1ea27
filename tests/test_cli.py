import os
import shlex
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import scoremill
from scoremill import cli, schemas
from tests.awkward import write_files
from tests.rows import to_multiset
from tests.school import STEWARD, answer, attempt, minute, submission


@pytest.fixture
def run(spark, namespace, csv_folder, capsys):
    """Run the daily job, then return a helper that runs a CLI command and returns its stdout."""

    def run_cli(command):
        args = cli.build_parser().parse_args(
            [*shlex.split(command), "--warehouse", namespace.warehouse]
        )
        cli.run_command(spark, args)
        return capsys.readouterr().out

    run_cli(f"daily {csv_folder} --steward {STEWARD}")
    return run_cli


@pytest.fixture
def parquet(frame, tmp_path_factory):
    def write(table_name, *rows):
        folder = str(tmp_path_factory.mktemp("input") / table_name)
        frame(schemas.BY_TABLE[table_name], *rows).write.parquet(folder)
        return folder

    return write


def test_batch_commands(run, parquet, namespace, csv_folder, tmp_path):
    assert "no new files" in run(f"cycle {csv_folder}")
    assert run("status").count("succeeded") == 6
    assert "fact_attempt" in run("repair")
    landing_dir = write_files(
        tmp_path / "landing", {"a.csv": "attempt_id,user_id,question_id\n8,1,10\n"}
    )
    assert "rows_total=1" in run(f"load-exports {landing_dir}")
    assert "rows_total=2" in run(f"load-exports {landing_dir} --force")
    assert "question_id" in run("export-types")
    run(f"stream-exports {landing_dir} --schema streamed")
    assert "bronze_exports" in run("tables --schema streamed")
    run("mix-in-exports")
    run(f"merge {parquet('raw_attempts', attempt(9, 1, 10, 1))} 2")
    run("extend-fact")
    assert namespace.read("fact_attempt_extended").count() == 7
    assert "clustering_after=('user_id',)" in run("recluster fact_attempt user_id")
    assert len(run("superseded fact_attempt").split()) == 2


def test_live_commands(run, parquet, namespace, csv_folder):
    assert "questions_app" in run(f"load-app {csv_folder}")
    assert "app_user" in run(
        f"grade {parquet('app_submissions', submission('t', 20, 1))}"
    )
    run(f"append app_attempts {parquet('app_attempts', answer('a', result=0))}")
    assert "all_rules" in run("stream live-metrics")
    assert to_multiset(namespace.read("live_domain_accuracy")) == to_multiset(
        [("optics", 4, 2, 50.0), ("law", 3, 2, 66.7)]
    )

    assert (
        run(f"open-sessions {parquet('app_attempts', answer('a'))} monday").count(
            "app-"
        )
        == 2
    )
    run(f"submit {parquet('app_submissions', submission('untimed', 10, 0, at=None))}")
    run("stream answer-loop")
    raw_question_domain = " Optics"
    assert (raw_question_domain, 1, 1, 100.0) in to_multiset(
        namespace.read("live_domain_accuracy")
    )


def test_governance_commands(run, parquet):
    coach_query = "sql 'SELECT email FROM silver_users WHERE user_id >= :least' --param least=1 --viewer coach"
    run("grant coach north")
    assert "silver_users" in run("allow coach SELECT --on silver_users")
    run("tag silver_users class.email_address --column email")
    run("protect --filter silver_users=region")
    assert [line.strip("|") for line in run(coach_query).split() if "@" in line] == [
        "***@north.test"
    ]
    run(
        f"policy replay {parquet('policy_changes', (1, minute(0), 'update', 'coach', True, 'south'))}"
    )
    assert [line.strip("|") for line in run(coach_query).split() if "@" in line] == [
        "bo@south.test"
    ]
    run("protect --rules silver_users=levels")
    run("create-mask names hidden --column silver_users=display_name")
    assert "Bo" not in run("sql 'SELECT * FROM silver_users' --viewer coach")
    run("drop-mask names")
    run("revoke coach SELECT --on silver_users")
    with pytest.raises(scoremill.AccessDeniedError):
        run(coach_query)


def test_query_command_runs_in_subprocess(sample_dir, tmp_path):
    command = [
        sys.executable,
        "-m",
        "scoremill",
        "query",
        "source_accuracy",
        sample_dir,
        "--output",
        "result",
    ]
    environment = os.environ | {"PYTHONPATH": str(Path(scoremill.__file__).parents[1])}
    subprocess.run(
        command,
        cwd=tmp_path,
        env=environment,
        check=True,
        capture_output=True,
        timeout=300,
    )
    assert sorted(pq.read_table(tmp_path / "result")["source"].to_pylist()) == [
        "app",
        "seed",
    ]
