"""Command-line interface for ingesting exports, running jobs and querying the warehouse."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame

from starloom.catalog import Job, jobs
from starloom.plans.crime.mart import reconcile_reports
from starloom.plans.landing.exports import (
    load_csv_export,
    load_opinion_exports,
    load_questionnaire_export,
)
from starloom.plans.landing.extracts import load_extract_files
from starloom.plans.places.editing import (
    EDITS_SCHEMA,
    edit_and_reload,
    edit_corrections,
)
from starloom.runtime.session import build_session
from starloom.sources import layout
from starloom.sources.csv_files import read_csv
from starloom.sources.landing import Landing
from starloom.sources.warehouse import Warehouse

LOADERS = {
    **{table.name: partial(load_csv_export, table=table) for table in layout.TABLES},
    layout.RESPONSES.name: load_questionnaire_export,
    layout.OPINIONS.name: load_opinion_exports,
    layout.EXTRACT_LINES.name: load_extract_files,
}


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(levelname)s %(message)s")
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("starloom", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    commands.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)

    land = commands.add_parser(
        "land", help="load CSV files into the warehouse's landing layer"
    )
    land.add_argument("table", choices=LOADERS)
    land.add_argument("files", help="a file, folder or pattern")
    land.set_defaults(command=_land)

    run = commands.add_parser("run", help="run a job")
    run.add_argument("job", choices=jobs(), metavar="JOB")
    run.add_argument(
        "--source",
        required=True,
        help="the folder of the landing tables, or a warehouse that has them",
    )
    run.add_argument("--warehouse", help="where the job keeps its tables")
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    run.set_defaults(command=_run)

    reconcile = commands.add_parser(
        "reconcile", help="list the crime reports that the published fact lacks"
    )
    reconcile.add_argument("--source", required=True)
    reconcile.set_defaults(command=_reconcile)

    correct = commands.add_parser(
        "correct", help="add, replace or withdraw the warehouse's place corrections"
    )
    correct.add_argument(
        "edits", help="a CSV file with the columns action, originale and corretto"
    )
    correct.add_argument("--source", required=True)
    correct.add_argument(
        "--reload",
        action="store_true",
        help="also load the questionnaire and show the effect",
    )
    correct.set_defaults(command=_correct)

    tables = commands.add_parser(
        "tables", help="list the published tables and their folders"
    )
    tables.add_argument(
        "--retired",
        action="store_true",
        help="list the folders that no table uses instead",
    )
    tables.set_defaults(command=_list_tables)

    compact = commands.add_parser(
        "compact", help="gather a table's many appends into one folder"
    )
    compact.add_argument("table")
    compact.set_defaults(command=_compact)

    sql = commands.add_parser(
        "sql", help="query the published tables, named with _ in place of /"
    )
    sql.add_argument("query")
    sql.set_defaults(command=_query)

    for command in (land, reconcile, correct, tables, compact, sql):
        command.add_argument("--warehouse", required=True)
    for command in (run, reconcile, correct, sql):
        command.add_argument(
            "--output",
            help="a new folder for the whole result; without it, the first rows are shown",
        )
    return parser


def _list_jobs(_: Namespace) -> None:
    print("# Jobs\n\nThis is the output of `python -m starloom jobs`.")
    for module, module_jobs in groupby(jobs().values(), inspect.getmodule):
        print(f"\n## {module.__name__}\n\n{_docstring_summary(module)}\n")
        for job in module_jobs:
            options = ", ".join(
                f"{name}={default}" for name, default in _get_job_options(job).items()
            )
            print(
                f"- `{job.__name__}`: {_docstring_summary(job)}"
                + (f" ({options})" if options else "")
            )


def _docstring_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _land(arguments: Namespace) -> None:
    loaded_df = LOADERS[arguments.table](_warehouse(arguments), arguments.files)
    print(f"{arguments.table}: {loaded_df.count()} rows")


def _run(arguments: Namespace) -> None:
    job = jobs()[arguments.job]
    options = dict(_parse_job_option(job, setting) for setting in arguments.set)
    if "warehouse_dir" in inspect.signature(job).parameters:
        options["warehouse_dir"] = arguments.warehouse
    _write_or_show(
        job(build_session(arguments.master), arguments.source, **options),
        arguments.output,
    )


def _get_job_options(job: Job) -> dict[str, date | int]:
    """Return the parameters that `--set` can override, with their defaults."""
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if isinstance(param.default, date | int)
    }


def _parse_job_option(job: Job, setting: str) -> tuple[str, date | int]:
    """Parse a `name=value` argument. The value is an ISO date or an integer (0 or 1 for a boolean flag)."""
    name, _, raw_value = setting.partition("=")
    defaults = _get_job_options(job)
    if name not in defaults:
        raise SystemExit(
            f"{job.__name__} has no parameter {name}; it has: {', '.join(defaults) or 'none'}"
        )
    try:
        return name, (
            date.fromisoformat(raw_value)
            if isinstance(defaults[name], date)
            else int(raw_value)
        )
    except ValueError:
        example = (
            defaults[name] if isinstance(defaults[name], date) else int(defaults[name])
        )
        raise SystemExit(
            f"{name} takes a value like {example}, not {raw_value!r}"
        ) from None


def _reconcile(arguments: Namespace) -> None:
    warehouse = _warehouse(arguments)
    _write_or_show(
        reconcile_reports(warehouse, Landing(warehouse.spark, arguments.source)),
        arguments.output,
    )


def _correct(arguments: Namespace) -> None:
    warehouse = _warehouse(arguments)
    apply_edits = edit_and_reload if arguments.reload else edit_corrections
    edits_df = read_csv(warehouse.spark, arguments.edits, EDITS_SCHEMA)
    _write_or_show(
        apply_edits(warehouse, Landing(warehouse.spark, arguments.source), edits_df),
        arguments.output,
    )


def _list_tables(arguments: Namespace) -> None:
    warehouse = _warehouse(arguments)
    if arguments.retired:
        print(*warehouse.retired_folders(), sep="\n")
        return
    for name in warehouse.names():
        print(name, *warehouse.folders(name), sep="\t")


def _compact(arguments: Namespace) -> None:
    with _warehouse(arguments).load() as load:
        load.compact(arguments.table)


def _query(arguments: Namespace) -> None:
    warehouse = _warehouse(arguments)
    warehouse.register_views()
    _write_or_show(warehouse.spark.sql(arguments.query), arguments.output)


def _warehouse(arguments: Namespace) -> Warehouse:
    return Warehouse(build_session(arguments.master), arguments.warehouse)


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(truncate=60)
