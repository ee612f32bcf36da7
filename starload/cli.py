"""Command-line interface. Exits with a non-zero status on any failure so a scheduler can retry the command."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date
from pathlib import Path

from starload.functions.calendar import (
    HOLIDAYS_FROM,
    HOLIDAYS_THROUGH,
    us_federal_holidays,
)
from starload.jobs import JOBS, Job
from starload.maintenance.compaction import TARGET_FILE_BYTES, compact_tables
from starload.maintenance.repairs import withdraw
from starload.plans.load import load_batch, load_staged
from starload.plans.steps import STEPS, run_step
from starload.plans.warehouse import Warehouse
from starload.quality.monitoring import summarize_rejects
from starload.schema import STAGED_SALES
from starload.session import build_session
from starload.sources.locations import read_table
from starload.streaming.ingest import stage_arrived_files

_LOCATION_HELP = "a folder, catalog:<namespace> or a jdbc: URL"
_PARAMETER_PARSERS = {int: int, float: float, date: date.fromisoformat}


def _load(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    options = (
        us_federal_holidays(spark, *arguments.holidays),
        arguments.staging,
        arguments.names,
    )
    for load_stats in load_batch(
        spark, arguments.source, arguments.warehouse, *options
    ):
        print(json.dumps(asdict(load_stats)))


def _step(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    options = (
        us_federal_holidays(spark, *arguments.holidays),
        arguments.staging,
        arguments.names,
    )
    rows_added = run_step(
        spark, arguments.step, arguments.warehouse, arguments.source, *options
    )
    print(json.dumps({"step": arguments.step, "rows_added": rows_added}))


def _backfill(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    staged = read_table(spark, arguments.feed, STAGED_SALES)
    holidays = us_federal_holidays(spark, *arguments.holidays)
    warehouse = Warehouse(spark, arguments.warehouse, dated=True).create()
    for table, result in load_staged(staged, warehouse, holidays).items():
        counts = {
            "rows_inserted": result.rows_inserted,
            "rows_rejected": result.rows_rejected,
        }
        print(json.dumps({"table_name": table.name, **counts}))


def _withdraw(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    staged = read_table(spark, arguments.feed, STAGED_SALES)
    holidays = us_federal_holidays(spark, *arguments.holidays)
    for day in withdraw(
        Warehouse(spark, arguments.warehouse, dated=True),
        staged,
        arguments.load_dates,
        holidays,
    ):
        print(
            json.dumps(
                {
                    "load_date": day.isoformat(),
                    "reloaded": day not in arguments.load_dates,
                }
            )
        )


def _stage(arguments: argparse.Namespace) -> None:
    staged = stage_arrived_files(
        build_session(arguments.master), arguments.landing, arguments.folder
    )
    print(json.dumps({"staged_rows": staged.count()}))


def _list_rejects(arguments: argparse.Namespace) -> None:
    summary = summarize_rejects(
        Warehouse(build_session(arguments.master), arguments.warehouse)
    )
    for row in sorted(
        summary.collect()
    ):  # Safe to collect: at most one row per declared rule.
        print(json.dumps(row.asDict()))


def _compact(arguments: argparse.Namespace) -> None:
    for path in compact_tables(
        build_session(arguments.master), arguments.warehouse, arguments.target_bytes
    ):
        print(json.dumps({"obsolete_path": path}))


def _run(arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    parameters = _parse_parameters(job, arguments.parameters)
    result = job(build_session(arguments.master), arguments.location, **parameters)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(truncate=40)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        options = "".join(
            f" [{option.name}={option.default}]"
            for option in _get_job_options(job).values()
        )
        print(f"{name}{options}\n    {inspect.getdoc(job).splitlines()[0]}")


def _get_job_options(job: Job) -> dict[str, inspect.Parameter]:
    return dict(list(inspect.signature(job, eval_str=True).parameters.items())[2:])


def _parse_parameters(job: Job, assignments: Sequence[str]) -> dict[str, object]:
    options, parameters = _get_job_options(job), {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in options:
            raise SystemExit(
                f"{job.__name__} has no parameter {name!r}; it takes: {', '.join(options) or 'none'}"
            )
        parameters[name] = _PARAMETER_PARSERS.get(options[name].annotation, str)(
            raw_value
        )
    return parameters


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starload", description="Load and query a retail star schema."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set one"
    )
    commands = parser.add_subparsers(required=True)

    load = commands.add_parser(
        "load", help="load one delivery of CSV files into a warehouse"
    )
    load.add_argument("source", help="a CSV file, or a folder of them")
    load.set_defaults(command=_load)

    step = commands.add_parser(
        "step",
        help="run one step of a load; the tables load from the stored staging table",
    )
    step.add_argument("step", choices=STEPS)
    step.add_argument("--source", help="the CSV file or folder for the step 'stage'")
    step.set_defaults(command=_step)

    for subparser in (load, step):
        subparser.add_argument(
            "--staging",
            help="another location than the warehouse for the staging table",
        )
        subparser.add_argument(
            "--names",
            type=lambda path: json.loads(Path(path).read_text(encoding="utf-8")),
            help='a JSON file with the names of an existing warehouse, such as {"date_dim.full_date": "Date"}',
        )

    backfill = commands.add_parser(
        "backfill", help="load a backlog of deliveries as if they had come day by day"
    )
    backfill.add_argument("feed", help="the location of the table staged_sales")
    backfill.set_defaults(command=_backfill)

    rollback = commands.add_parser(
        "withdraw",
        help="take backfilled deliveries out again, as if they had never come",
    )
    rollback.add_argument(
        "feed", help="the location of the table staged_sales, with all later deliveries"
    )
    rollback.set_defaults(command=_withdraw)

    for subparser in (load, step, backfill, rollback):
        subparser.add_argument("warehouse", help=_LOCATION_HELP)
        subparser.add_argument(
            "--holidays",
            nargs=2,
            type=date.fromisoformat,
            default=(HOLIDAYS_FROM, HOLIDAYS_THROUGH),
            metavar=("FROM", "THROUGH"),
            help=f"the range in which new dates are flagged as holidays (default: {HOLIDAYS_FROM} {HOLIDAYS_THROUGH})",
        )
    rollback.add_argument(
        "load_dates", nargs="+", type=date.fromisoformat, metavar="load_date"
    )

    stage = commands.add_parser(
        "stage", help="stage the CSV files that have arrived since the last call"
    )
    stage.add_argument("landing", help="the folder in which files arrive")
    stage.add_argument(
        "folder", help="the folder for the staging table and its checkpoint"
    )
    stage.set_defaults(command=_stage)

    rejects = commands.add_parser(
        "rejects", help="count the rows that a warehouse has refused, by rule"
    )
    rejects.add_argument("warehouse", help=_LOCATION_HELP)
    rejects.set_defaults(command=_list_rejects)

    compact = commands.add_parser(
        "compact",
        help="merge the small files of many loads, and list those that can expire",
    )
    compact.add_argument("warehouse", help="a warehouse folder")
    compact.add_argument(
        "--target-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="the wanted size of a file",
    )
    compact.set_defaults(command=_compact)

    run = commands.add_parser("run", help="run one job on the tables at a location")
    run.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the names that 'jobs' lists"
    )
    run.add_argument("location", help=_LOCATION_HELP)
    run.add_argument(
        "parameters",
        nargs="*",
        metavar="name=value",
        help="the job's optional parameters",
    )
    run.add_argument(
        "--save",
        help="a new folder for the result as Parquet; otherwise its first rows are shown",
    )
    run.set_defaults(command=_run)

    commands.add_parser("jobs", help="list the jobs and their parameters").set_defaults(
        command=_list_jobs
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (``sys.argv[1:]`` by default) and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starload").setLevel(logging.INFO)
    arguments.command(arguments)
