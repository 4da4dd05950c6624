"""Command-line interface for listing and running jobs, querying metric views and ingesting data."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
import tomllib
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import replace
from datetime import date
from types import NoneType
from typing import get_args, get_type_hints

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.audits.readiness import source_readiness
from musterbook.metrics.model import Metrics
from musterbook.metrics.questions import tag_questions, build_vocabulary
from musterbook.metrics.store import metric_views_of, open_metrics
from musterbook.plans.roster import build_roster
from musterbook.plans.setup import build_views
from musterbook.registry import JOBS, JOBS_BY_TOPIC
from musterbook.rules import REPORT_DATE
from musterbook.session import build_session, cached, remove_scratch
from musterbook.settings import TODAY, Settings, load_settings
from musterbook.sources.change_feed import merge_feed
from musterbook.sources.extracts import load_extracts
from musterbook.sources.files import (
    CSV_WRITE_OPTIONS,
    READ_OPTIONS,
    detect_file_format,
    is_path,
)
from musterbook.sources.inspection import checked_mapping
from musterbook.sources.mapping import (
    MAPPING_TABLE,
    SourceTable,
    TableMapping,
    discover_tables,
)
from musterbook.sources.standard import TABLE_SCHEMAS, REQUIRED_TABLES
from musterbook.sources.target import open_existing_target, open_target, trial_target
from musterbook.streaming.runner import Pace

_MAX_DISPLAY_ROWS = 50
# Jobs that onboard a new source. All other jobs use the target's saved mapping if it has one.
_MAPPING_JOBS = {job.__name__ for job in JOBS_BY_TOPIC["Setup"]} - {
    build_views.__name__
}


def main() -> None:
    """Run the command given in ``sys.argv``, then clean up this process's intermediate results."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("musterbook").setLevel(logging.INFO)
    try:
        execute(sys.argv[1:])
    finally:
        if spark := SparkSession.getActiveSession():
            remove_scratch(spark)


def execute(argv: Sequence[str]) -> None:
    """Run one command, exiting with a short error message if the arguments, settings or mapping are invalid."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        print(_format_job_list(options.job))
        return
    try:
        settings = _resolve_settings(options)
        options.action(build_session(settings=settings.spark), settings, options)
    except AnalysisException as error:
        raise SystemExit(f"musterbook: {str(error).splitlines()[0]}") from error
    except (ValueError, LookupError, FileNotFoundError) as error:
        raise SystemExit(f"musterbook: {error}") from error


def _run(spark: SparkSession, settings: Settings, options: argparse.Namespace) -> None:
    """Run the requested jobs. Multiple jobs share a cached roster, and each writes under its own name in the output."""
    overrides = dict(options.set)
    valid_params = sorted(
        {parameter for name in options.jobs for parameter in _get_job_parameters(name)}
    )
    if unknown_params := sorted(overrides.keys() - valid_params):
        raise ValueError(
            f"There is no parameter {', '.join(unknown_params)}, only {', '.join(valid_params)}."
        )
    raw_mapping = _resolve_table_mapping(
        spark, settings, afresh=not _MAPPING_JOBS.isdisjoint(options.jobs)
    )
    # The readiness check reports table problems itself, so it takes the unvalidated mapping.
    tables = (
        raw_mapping
        if options.jobs == [source_readiness.__name__]
        else checked_mapping(raw_mapping)
    )
    has_multiple_jobs = len(options.jobs) > 1
    with ExitStack() as stack:
        base_kwargs = {
            "target": settings.target,
            "pace": Pace(options.every, options.files_per_batch),
            **settings.stated,
        }
        if "target" in valid_params and not settings.target:
            base_kwargs["target"] = stack.enter_context(trial_target(spark))
        if has_multiple_jobs and set(REQUIRED_TABLES) <= set(tables):
            stack.enter_context(
                cached(
                    build_roster(tables, settings.day or REPORT_DATE, settings.rules)
                )
            )
        for name in options.jobs:
            date_kwargs = _get_date_kwargs(name, settings)
            job_kwargs = {
                key: value
                for key, value in (base_kwargs | date_kwargs | overrides).items()
                if key in _get_job_parameters(name)
            }
            result_df = JOBS[name](spark, tables, **job_kwargs)
            if result_df is not None:
                _output_result(result_df, options, name if has_multiple_jobs else None)


def _get_job_parameters(job_name: str) -> dict[str, inspect.Parameter]:
    """Return a job's parameters, excluding the leading session and source."""
    return dict(list(inspect.signature(JOBS[job_name]).parameters.items())[2:])


def _get_date_kwargs(job_name: str, settings: Settings) -> dict[str, date | None]:
    """Return the ``as_of`` kwarg if set. For today, jobs that publish views get None so the views track the current date."""
    if settings.as_of == TODAY and NoneType in get_args(
        get_type_hints(JOBS[job_name]).get("as_of")
    ):
        return {"as_of": None}
    return {"as_of": settings.day} if settings.day else {}


def _ask(spark: SparkSession, settings: Settings, options: argparse.Namespace) -> None:
    metrics = _load_metrics(spark, settings, options.view)
    result_df = (metrics.where(options.where) if options.where else metrics).query(
        options.measures, options.by
    )
    if options.having:
        result_df = result_df.where(options.having)
    sort_cols = [
        *map(F.desc_nulls_last, options.highest),
        *map(F.asc_nulls_last, [*options.lowest, *options.by]),
    ]
    result_df = result_df.orderBy(*sort_cols) if sort_cols else result_df
    _output_result(result_df.limit(options.top) if options.top else result_df, options)


def _load(spark: SparkSession, settings: Settings, options: argparse.Namespace) -> None:
    load_result = load_extracts(
        spark,
        options.landing,
        options.table,
        _require_target(settings),
        options.files_per_batch,
    )
    _output_result(load_result.quarantined, options)


def _merge(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> None:
    merge_feed(
        _read(spark, options.feed),
        options.table,
        open_target(spark, _require_target(settings)),
        options.sequence,
    )


def _tag(spark: SparkSession, settings: Settings, options: argparse.Namespace) -> None:
    use_published = settings.target and "metric_views" not in settings.stated
    views = (
        metric_views_of(open_existing_target(spark, settings.target))
        if use_published
        else settings.metric_views
    )
    vocabulary = build_vocabulary(views)
    _output_result(
        tag_questions(
            _read(spark, options.questions), vocabulary, options.by, options.text
        ),
        options,
    )


def _resolve_settings(options: argparse.Namespace) -> Settings:
    """Load the settings file, if any, and apply command-line overrides."""
    overrides = {
        name: value
        for name in ("source", "target", "as_of")
        if (value := getattr(options, name))
    }
    return replace(
        load_settings(options.settings) if options.settings else Settings(), **overrides
    )


def _require_target(settings: Settings) -> str:
    if not settings.target:
        raise ValueError("Name a --target schema.")
    return settings.target


def _resolve_table_mapping(
    spark: SparkSession, settings: Settings, afresh: bool = False
) -> TableMapping:
    """Use the target's saved mapping, falling back to the source, then the database. ``afresh`` tries the saved one last."""
    db_mapping = (
        settings.database.attach(spark, settings.tables) if settings.database else None
    )
    has_saved_mapping = settings.target and spark.catalog.tableExists(
        f"{settings.target}.{MAPPING_TABLE}"
    )
    if has_saved_mapping and not (afresh and (settings.source or settings.database)):
        return discover_tables(
            spark,
            TableMapping.load(open_existing_target(spark, settings.target)),
            settings.tables,
        )
    if settings.source:
        return discover_tables(spark, settings.source, settings.tables)
    if settings.database:
        return db_mapping
    raise ValueError("Name a --source, or a --target whose sources are configured.")


def _load_metrics(spark: SparkSession, settings: Settings, view_name: str) -> Metrics:
    """Load the published metric view, or build it directly on the source if no target is set."""
    if settings.target:
        if settings.database:
            settings.database.attach(spark)
        return open_metrics(open_existing_target(spark, settings.target), view_name)
    views = {view.name: view for view in settings.metric_views}
    if view_name not in views:
        raise ValueError(f"The metric views are {', '.join(views)}, not {view_name}.")
    return views[view_name].on(
        checked_mapping(_resolve_table_mapping(spark, settings)),
        settings.day or REPORT_DATE,
        settings.rules,
    )


def _read(spark: SparkSession, location: str) -> DataFrame:
    return SourceTable(
        location, detect_file_format(spark, location) if is_path(location) else None
    ).read(spark)


def _output_result(
    result_df: DataFrame, options: argparse.Namespace, job_name: str | None = None
) -> None:
    """Show the first rows, or write the full result to a new path or table, nested under ``job_name`` if given."""
    output = options.output
    writer = result_df.write.format(options.format)
    if options.format == "csv":
        writer = writer.options(**CSV_WRITE_OPTIONS)
    if output is None:
        if job_name:
            print(job_name)
        result_df.show(_MAX_DISPLAY_ROWS, truncate=40)
    elif is_path(output):
        writer.save(f"{output.rstrip('/')}/{job_name}" if job_name else output)
    else:
        writer.saveAsTable(f"{output}.{job_name}" if job_name else output)


def _format_job_list(job_name: str | None) -> str:
    if job_name:
        param_lines = (
            f"  {parameter.name}: {parameter.annotation}"
            for parameter in _get_job_parameters(job_name).values()
        )
        return "\n".join(
            [inspect.getdoc(JOBS[job_name]), "", "Parameters:", *param_lines]
        )
    lines = []
    for topic, jobs in JOBS_BY_TOPIC.items():
        lines += [
            topic,
            *(
                f"  {job.__name__:36}{inspect.getdoc(job).splitlines()[0]}"
                for job in jobs
            ),
        ]
    return "\n".join(lines)


def _parameter(assignment: str) -> tuple[str, object]:
    """Parse ``name=value``, reading the value as TOML and falling back to a plain string."""
    name, _, raw_value = assignment.partition("=")
    try:
        return name, tomllib.loads(f"value = {raw_value}")["value"]
    except tomllib.TOMLDecodeError:
        return name, raw_value


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--settings", help="a TOML file of settings; options take precedence"
    )
    common_parser.add_argument(
        "--source",
        help="the folder (with a slash) or catalog schema that holds the HR tables",
    )
    common_parser.add_argument(
        "--target",
        help="the schema for views and tables; without one, a job makes a trial run",
    )
    common_parser.add_argument(
        "--as-of", help=f"the reporting date as YYYY-MM-DD, or '{TODAY}'"
    )
    common_parser.add_argument(
        "--output",
        help="a new path or table for the result; without one its first rows are shown",
    )
    common_parser.add_argument(
        "--format",
        choices=READ_OPTIONS,
        default="parquet",
        help="the format of the output",
    )

    parser = argparse.ArgumentParser(
        prog="musterbook", description="Workforce analytics over HR tables, on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    list_parser = subparsers.add_parser("list", help="list the jobs, or describe one")
    list_parser.add_argument("job", nargs="?", choices=JOBS, metavar="job")

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run one or more jobs"
    )
    run_parser.add_argument("jobs", nargs="+", choices=JOBS, metavar="job")
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parameter,
        metavar="NAME=VALUE",
        help="a parameter",
    )
    run_parser.add_argument(
        "--every",
        help="keep a stream running, with this time between batches, such as '5 minutes'",
    )
    run_parser.add_argument(
        "--files-per-batch",
        type=int,
        help="the most files that one batch of a stream takes",
    )
    run_parser.set_defaults(action=_run)

    ask_parser = subparsers.add_parser(
        "ask", parents=[common_parser], help="ask a metric view a question"
    )
    ask_parser.add_argument("view", help="the name of the metric view")
    ask_parser.add_argument("--measures", nargs="+", help="by default all")
    ask_parser.add_argument(
        "--by", nargs="+", default=[], help="the dimensions to group by"
    )
    ask_parser.add_argument(
        "--where", help="a SQL condition on dimensions, applied before the measures"
    )
    ask_parser.add_argument("--having", help="a SQL condition on the answer")
    ask_parser.add_argument(
        "--highest",
        nargs=1,
        default=[],
        metavar="MEASURE",
        help="sort by a measure, descending",
    )
    ask_parser.add_argument(
        "--lowest",
        nargs=1,
        default=[],
        metavar="MEASURE",
        help="sort by a measure, ascending",
    )
    ask_parser.add_argument(
        "--top", type=int, help="how many of the first rows to return"
    )
    ask_parser.set_defaults(action=_ask)

    load_parser = subparsers.add_parser(
        "load",
        parents=[common_parser],
        help="load new CSV extracts; the result is the quarantine",
    )
    load_parser.add_argument(
        "table",
        choices=TABLE_SCHEMAS,
        metavar="table",
        help="the standard table that they belong to",
    )
    load_parser.add_argument("landing", help="the folder in which the extracts land")
    load_parser.add_argument(
        "--files-per-batch", type=int, help="the most files that one commit takes"
    )
    load_parser.set_defaults(action=_load)

    merge_parser = subparsers.add_parser(
        "merge",
        parents=[common_parser],
        help="merge a change feed into the target's copy of a table",
    )
    merge_parser.add_argument(
        "table",
        choices=TABLE_SCHEMAS,
        metavar="table",
        help="the standard table that it changes",
    )
    merge_parser.add_argument(
        "feed",
        help="a path or table with that table's columns, and optionally 'deleted'",
    )
    merge_parser.add_argument(
        "--sequence",
        help="the column that orders the changes to one row; by default lastupddttm",
    )
    merge_parser.set_defaults(action=_merge)

    tag_parser = subparsers.add_parser(
        "tag",
        parents=[common_parser],
        help="find the dimensions and measures that questions mention",
    )
    tag_parser.add_argument("questions", help="a path or table of questions")
    tag_parser.add_argument(
        "--text", default="text", help="the column that holds the question"
    )
    tag_parser.add_argument(
        "--by", nargs="+", default=[], help="the columns by which mentions are counted"
    )
    tag_parser.set_defaults(action=_tag)
    return parser
