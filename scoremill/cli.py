"""Run the jobs and queries from a shell or a scheduler. A command that fails ends with a non-zero status."""

from __future__ import annotations

import argparse
import inspect
import logging
import math
from collections.abc import Callable, Sequence
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from scoremill import schemas
from scoremill.functions.masks import MASK_FUNCTIONS
from scoremill.jobs import (
    app,
    arrival,
    daily,
    exports,
    gold,
    governance,
    grants,
    incremental,
    maintenance,
    policy,
)
from scoremill.jobs.sessions import open_sessions, save_sessions
from scoremill.plans.privileges import PRIVILEGES
from scoremill.queries import access, data_quality, layers, models, quiz, reports
from scoremill.queries import governance as governed_reads
from scoremill.queries import policy as policy_queries
from scoremill.reader import Reader, session_user
from scoremill.session import build_session
from scoremill.sources.namespace import DEFAULT_CATALOG, DEFAULT_SCHEMA, Namespace
from scoremill.streaming import answers, audit, metrics, pacing
from scoremill.streaming.files import ingest_files

QUERIES = {
    name: query
    for module in (
        layers,
        reports,
        governed_reads,
        access,
        policy_queries,
        quiz,
        data_quality,
        models,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
STREAMS = {
    "gate": answers.gate_answers,
    "deduplicate": answers.deduplicate_answers,
    "live-metrics": metrics.refresh_live_metrics,
    "answer-loop": metrics.run_answer_loop,
    "hourly-accuracy": metrics.update_hourly_accuracy,
    "principal-accuracy": metrics.update_principal_accuracy,
    "hard-questions": metrics.update_hard_questions,
    "sensitive-reads": audit.count_sensitive_reads,
}
POLICY_OPERATIONS = {
    "register": policy.register_principals,
    "update": policy.update_principals,
    "delete": policy.revoke_principals,
    "replay": policy.replay_changes,
}
# Tables populated by external systems; jobs only read or update them.
APPENDABLE_TABLES = (
    app.ANSWER_TABLE,
    audit.AUDIT_TABLE,
    policy.POLICY_TABLE,
    grants.GROUP_TABLE,
)

Options = argparse.Namespace
Job = Callable[[Namespace, Options], object]
AddJob = Callable[[str, str, Job], argparse.ArgumentParser]


def _read_parquet_with_table_schema(
    table: str, namespace: Namespace, options: Options
) -> DataFrame:
    return namespace.spark.read.schema(schemas.BY_TABLE[table]).parquet(options.parquet)


def _build_run_settings(namespace: Namespace, options: Options) -> daily.RunSettings:
    return daily.RunSettings(
        options.csv_folder,
        options.steward or session_user(namespace),
        options.steward_region,
    )


def _run_daily(namespace: Namespace, options: Options) -> DataFrame:
    daily.run_daily(namespace, _build_run_settings(namespace, options))
    return daily.build_run_report(namespace)


def _run_cycle(namespace: Namespace, options: Options) -> str:
    return (
        "ran the daily job"
        if arrival.run_cycle(namespace, _build_run_settings(namespace, options))
        else "no new files"
    )


def _repair(namespace: Namespace, _: Options) -> DataFrame:
    daily.repair_run(namespace)
    return daily.build_run_report(namespace)


def _merge(namespace: Namespace, options: Options) -> None:
    incremental.merge_attempts(
        namespace,
        _read_parquet_with_table_schema("raw_attempts", namespace, options),
        options.batch_no,
    )
    incremental.update_aggregate(namespace)


def _extend_fact(namespace: Namespace, _: Options) -> None:
    gold.build_extended_fact(
        namespace,
        *map(namespace.read, ["silver_attempts", app.ANSWER_TABLE, "silver_questions"]),
    )


def _append(namespace: Namespace, options: Options) -> None:
    namespace.table(options.table).append(
        _read_parquet_with_table_schema(options.table, namespace, options)
    )


def _open_sessions(namespace: Namespace, options: Options) -> DataFrame:
    return open_sessions(
        namespace, namespace.spark.read.parquet(options.parquet), options.occasion
    )


def _submit(namespace: Namespace, options: Options) -> None:
    app.submit(
        namespace,
        _read_parquet_with_table_schema(app.SUBMISSION_TABLE, namespace, options),
    )


def _grade(namespace: Namespace, options: Options) -> DataFrame:
    submissions = _read_parquet_with_table_schema(
        app.SUBMISSION_TABLE, namespace, options
    )
    return app.grade_and_save(
        namespace, submissions, namespace.read(app.QUESTION_TABLE)
    )


def _change_policy(namespace: Namespace, options: Options) -> None:
    POLICY_OPERATIONS[options.job](
        namespace, _read_parquet_with_table_schema("policy_changes", namespace, options)
    )


def _tag(namespace: Namespace, options: Options) -> None:
    governance.set_tags(
        namespace,
        [governance.Tag(options.table, options.column, options.tag, options.value)],
    )


def _protect(namespace: Namespace, options: Options) -> governance.Protections:
    governance.add_protections(
        namespace,
        governance.Protections(dict(options.filter), options.mask, dict(options.rules)),
    )
    return governance.get_protections(namespace)


def _create_mask(namespace: Namespace, options: Options) -> None:
    mask_policy = governance.MaskPolicy(
        options.name, options.mask, options.tag, *options.column or ()
    )
    governance.add_protections(
        namespace, governance.Protections(mask_policies=[mask_policy])
    )


def _change_privileges(namespace: Namespace, options: Options) -> DataFrame:
    options.change(
        namespace,
        [
            grants.Grant(options.grantee, privilege, options.on)
            for privilege in options.privilege
        ],
    )
    return namespace.read(grants.GRANT_TABLE)


def _watch(namespace: Namespace, options: Options) -> None:
    pacing.RefreshOnChange(
        namespace, options.apart, options.quiet, options.max_wait
    ).watch(stop=Event())


def _name_and_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _add_batch_jobs(add: AddJob) -> None:
    for command in (
        add("daily", "run the daily job, from CSV feeds to governed views", _run_daily),
        add(
            "cycle",
            "run the daily job if files have arrived, and refresh the live metric",
            _run_cycle,
        ),
    ):
        command.add_argument(
            "csv_folder", help="holds each of the four feeds as NAME.csv or NAME/"
        )
        command.add_argument(
            "--steward",
            help="the principal to give full access (default: the Spark user)",
        )
        command.add_argument(
            "--steward-region",
            help="leave the steward limited to this region, with addresses masked",
        )
    add("repair", "resume the latest daily run at the task that failed", _repair)
    add(
        "status",
        "show the tasks of the latest daily run",
        lambda namespace, _: daily.get_task_states(namespace),
    )
    command = add(
        "merge",
        "merge one delivery of attempts into silver and update the aggregate",
        _merge,
    )
    command.add_argument("parquet")
    command.add_argument("batch_no", type=int)
    add(
        "extend-fact",
        "rebuild the fact over history and app answers together",
        _extend_fact,
    )


def _add_export_jobs(add: AddJob) -> None:
    command = add(
        "load-exports",
        "load the uploaded CSV exports that are new",
        lambda namespace, options: exports.load_exports(
            namespace, options.folder, options.force
        ),
    )
    command.add_argument("folder")
    command.add_argument(
        "--force",
        action="store_true",
        help="append files again even if they are on record",
    )
    add(
        "stream-exports",
        "take the exports that are waiting as a stream, then stop",
        lambda namespace, options: ingest_files(
            namespace.table(exports.BRONZE_EXPORTS), options.folder
        ),
    ).add_argument("folder")
    add(
        "export-types",
        "infer the exports' column types",
        lambda namespace, _: exports.infer_export_schema(namespace),
    )
    add(
        "mix-in-exports",
        "rebuild the fact with the exports",
        lambda namespace, _: exports.rebuild_with_exports(namespace),
    )


def _add_live_jobs(add: AddJob) -> None:
    add(
        "load-app",
        "reload the app's questions and make sure of its answer table",
        lambda namespace, options: app.load_app_tables(namespace, options.csv_folder),
    ).add_argument("csv_folder")
    command = add(
        "open-sessions",
        "draw a session of questions for each of some learners",
        _open_sessions,
    )
    command.add_argument("parquet", help="rows with a column principal")
    command.add_argument(
        "occasion", help="any text; the same one gives the same sessions"
    )
    add(
        "save-sessions",
        "grade and save opened sessions",
        lambda namespace, options: save_sessions(
            namespace, namespace.spark.read.parquet(options.parquet)
        ),
    ).add_argument(
        "parquet", help="rows with visit_id, slot, selected and submitted_at"
    )
    add(
        "submit", "hand in choices for the stream answer-loop to grade", _submit
    ).add_argument("parquet")
    add(
        "grade", "grade a batch of submissions at once and save the new answers", _grade
    ).add_argument("parquet")
    command = add("append", "add rows to a table that is fed from outside", _append)
    command.add_argument("table", choices=APPENDABLE_TABLES)
    command.add_argument("parquet")
    add(
        "stream",
        "let a streaming job take all that is waiting, then stop",
        lambda namespace, options: STREAMS[options.job](namespace),
    ).add_argument("job", choices=STREAMS)
    command = add(
        "watch", "keep refreshing the live metric as answers are saved", _watch
    )
    command.add_argument(
        "--apart",
        type=float,
        default=pacing.MIN_SECONDS_BETWEEN_REFRESHES,
        metavar="SECONDS",
    )
    command.add_argument(
        "--quiet", type=float, default=pacing.QUIET_SECONDS, metavar="SECONDS"
    )
    command.add_argument(
        "--max-wait",
        type=float,
        default=math.inf,
        metavar="SECONDS",
        help="longest wait for quiet",
    )


def _add_governance_jobs(add: AddJob) -> None:
    command = add(
        "grant",
        "give a principal one region, or ALL, in place of their earlier rights",
        lambda namespace, options: policy.register_principal(
            namespace, options.principal, options.pii, options.region
        ),
    )
    command.add_argument("principal")
    command.add_argument("region")
    command.add_argument(
        "--pii", action="store_true", help="also show them personal data"
    )
    command = add(
        "policy",
        "apply one kind of change from a log to the policy, or replay all kinds",
        _change_policy,
    )
    command.add_argument("job", choices=POLICY_OPERATIONS)
    command.add_argument("parquet")
    command = add("tag", "tag a table or one of its columns", _tag)
    command.add_argument("table")
    command.add_argument("tag")
    command.add_argument("--column")
    command.add_argument("--value", default="")
    command = add(
        "protect", "put row filters and masks in force, and show all that are", _protect
    )
    command.add_argument(
        "--filter",
        action="append",
        default=[],
        type=_name_and_value,
        metavar="TABLE=REGION_COLUMN",
    )
    command.add_argument("--mask", action="append", default=[], metavar="TAG")
    command.add_argument(
        "--rules",
        action="append",
        default=[],
        type=_name_and_value,
        metavar="TABLE=RULE_SET",
    )
    command = add("create-mask", "create or replace a named mask policy", _create_mask)
    command.add_argument("name")
    command.add_argument("mask", choices=MASK_FUNCTIONS)
    target_group = command.add_mutually_exclusive_group(required=True)
    target_group.add_argument("--tag")
    target_group.add_argument("--column", type=_name_and_value, metavar="TABLE=COLUMN")
    add(
        "drop-mask",
        "drop a named mask policy",
        lambda namespace, options: governance.drop_mask_policy(namespace, options.name),
    ).add_argument("name")
    for name, operation in (("allow", grants.grant), ("revoke", grants.revoke)):
        command = add(
            name,
            f"{operation.__name__} privileges, and show all that are in force",
            _change_privileges,
        )
        command.set_defaults(change=operation)
        command.add_argument("grantee", help="a principal, a group, or * for anyone")
        command.add_argument("privilege", nargs="+", choices=PRIVILEGES)
        command.add_argument(
            "--on", metavar="OBJECT", help="default: the whole namespace"
        )


def _add_table_jobs(add: AddJob) -> None:
    command = add(
        "sql",
        "run a SELECT under a viewer's row filters and masks",
        lambda namespace, options: Reader(namespace, options.viewer).sql(
            options.query, **dict(options.param)
        ),
    )
    command.add_argument("query")
    command.add_argument("--viewer", help="default: the Spark user")
    command.add_argument(
        "--param",
        action="append",
        default=[],
        type=_name_and_value,
        metavar="NAME=VALUE",
    )
    add(
        "tables",
        "list the tables with their sizes",
        lambda namespace, _: maintenance.build_table_inventory(namespace),
    )
    command = add(
        "recluster",
        "compact a table into files that hold consecutive ranges of some columns",
        lambda namespace, options: maintenance.recluster(
            namespace.table(options.table), options.columns
        ),
    )
    command.add_argument("table")
    command.add_argument("columns", nargs="+")
    add(
        "superseded",
        "list the folders of a table that may be expired",
        lambda namespace, options: "\n".join(
            maintenance.list_superseded_folders(namespace.table(options.table))
        ),
    ).add_argument("table")


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand sets a ``run`` handler that takes the Spark session and parsed options."""
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output",
        help="write a tabular result to this new Parquet folder instead of showing it",
    )
    output_parser.add_argument(
        "--rows", type=int, default=50, help="how many rows of a result to show"
    )
    namespace_parser = argparse.ArgumentParser(add_help=False)
    namespace_parser.add_argument(
        "--warehouse", required=True, help="the folder that holds the catalogs"
    )
    namespace_parser.add_argument("--catalog", default=DEFAULT_CATALOG)
    namespace_parser.add_argument("--schema", default=DEFAULT_SCHEMA)

    parser = argparse.ArgumentParser(prog="scoremill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_job(name: str, summary: str, job: Job) -> argparse.ArgumentParser:
        def run(spark: SparkSession, options: Options) -> object:
            return job(
                Namespace(spark, options.warehouse, options.catalog, options.schema),
                options,
            )

        command = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            parents=[namespace_parser, output_parser],
        )
        command.set_defaults(run=run)
        return command

    for add_jobs in (
        _add_batch_jobs,
        _add_export_jobs,
        _add_live_jobs,
        _add_governance_jobs,
        _add_table_jobs,
    ):
        add_jobs(add_job)
    command = subparsers.add_parser(
        "query",
        help="run a ready-made query over Parquet extracts",
        parents=[output_parser],
    )
    command.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of: %(choices)s"
    )
    command.add_argument("data_dir")
    command.set_defaults(
        run=lambda spark, options: QUERIES[options.name](spark, options.data_dir)
    )
    return parser


def run_command(spark: SparkSession, options: Options) -> None:
    """Run a parsed command and print its result or write it to Parquet."""
    result = options.run(spark, options)
    if not isinstance(result, DataFrame):
        print("done" if result is None else result)
    elif options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=80)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command in its own Spark session."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("scoremill").setLevel(logging.INFO)
    with build_session() as spark:
        run_command(spark, options)
