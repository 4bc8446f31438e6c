"""Command-line interface: refresh one market, run any other job, or list the jobs.

All arguments are validated before a Spark session is started.
"""

import argparse
import inspect
import json
import logging
import pkgutil
import re
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import SparkSession

from segmentry.catalog import JOBS
from segmentry.functions.vectors import METRICS
from segmentry.operators.markets import MarketConfig
from segmentry.operators.scoring import LINKS
from segmentry.plans.refresh import steps
from segmentry.plans.refresh.settings import DEFAULT_SETTINGS, RefreshSettings
from segmentry.session import build_session
from segmentry.sources import deliveries
from segmentry.sources.delimited import load_unload, read_lookup
from segmentry.sources.files import MissingInputError
from segmentry.sources.refresh_store import RefreshStore
from segmentry.sources.tables import Tables

_UNLOAD_FILE_FORMATS = {
    "viewer_profiles": deliveries.PROFILE_LAYOUT,
    "title_streams": deliveries.TITLE_LAYOUT,
}
_LOOKUP_TABLES = ["genre_centroids", "habit_centroids", "segment_names"]


def _parse_country_code(text: str) -> str:
    if not re.fullmatch("[A-Za-z]{2}", text):
        raise argparse.ArgumentTypeError(f"{text!r} is not a two-letter country code")
    return text.upper()


def _parse_whole_number(text: str) -> int:
    if not re.fullmatch("[0-9]{1,18}", text):
        raise argparse.ArgumentTypeError(f"{text!r} is not a whole number")
    return int(text)


def _parse_period(text: str) -> int:
    if not 1 <= _parse_whole_number(text) <= 1000:
        raise argparse.ArgumentTypeError(f"{text!r} is not between 1 and 1000")
    return int(text)


def _parse_end_date(text: str) -> date:
    try:
        return date.fromisoformat(text)
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a date such as 20240331"
        ) from None


def _parse_delimiter(text: str) -> str:
    try:
        return deliveries.PROFILE_LAYOUT.delimited_by(
            text.replace("\\t", "\t")
        ).delimiter
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from None


def _parse_json_parameter(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _parse_object_parameter(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, pkgutil.resolve_name(value)
    except (ImportError, AttributeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"cannot import {value!r}: {error}") from None


def _add_refresh_arguments(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--market",
        "-m",
        type=_parse_country_code,
        required=True,
        help="country code, such as XA",
    )
    add("--market-id", "-i", type=_parse_whole_number, required=True)
    add(
        "--end-date",
        "-e",
        type=_parse_end_date,
        required=True,
        help="last day of the profile window",
    )
    add(
        "--refresh-months",
        type=_parse_period,
        default=MarketConfig.monthly_refresh_rate,
    )
    add("--window-years", type=_parse_period, default=MarketConfig.yearly_cadence)
    add("--min-customers", type=_parse_whole_number, default=MarketConfig.min_customers)
    add(
        "--max-minutes-per-day",
        type=float,
        default=DEFAULT_SETTINGS.max_minutes_per_day,
    )
    add(
        "--max-titles-viewed",
        type=_parse_whole_number,
        default=DEFAULT_SETTINGS.max_titles_viewed,
    )
    add("--metric", choices=list(METRICS), default=DEFAULT_SETTINGS.metric)
    add("--link", choices=list(LINKS), default=DEFAULT_SETTINGS.link)
    add("--top-titles", type=_parse_whole_number, default=DEFAULT_SETTINGS.top_titles)
    add(
        "--delimiter",
        type=_parse_delimiter,
        default="\t",
        help="of the profile and title files",
    )
    add(
        "--data-dir",
        default=".",
        help="folder of the tables that are not given as files",
    )
    add("--output-dir", required=True)
    add("--step", choices=["both", "score", "report"], default="both")
    add(
        "--resume",
        action="store_true",
        help="keep the scores of a run that got that far",
    )
    for table in _UNLOAD_FILE_FORMATS:
        add(
            f"--{table.replace('_', '-')}",
            metavar="PATH",
            help="headerless delimited files",
        )
    for table in _LOOKUP_TABLES:
        add(
            f"--{table.replace('_', '-')}",
            metavar="PATH",
            help="a CSV file with a header",
        )


def _add_run_arguments(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("job", choices=list(JOBS), metavar="JOB")
    add("--data-dir", default=".", help="folder of the input tables")
    add("--output-dir", help="folder for the files that the job publishes")
    add(
        "--result",
        metavar="PATH",
        help="a new Parquet table for the result; else it is shown",
    )
    shared_kwargs = {"dest": "parameters", "action": "append", "default": []}
    add(
        "--set",
        type=_parse_json_parameter,
        metavar="NAME=JSON",
        help="a parameter",
        **shared_kwargs,
    )
    add(
        "--use",
        type=_parse_object_parameter,
        metavar="NAME=MODULE:NAME",
        help="a plug-in",
        **shared_kwargs,
    )


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse and validate the arguments, exiting with a message if any are missing or invalid."""
    parser = argparse.ArgumentParser(prog="segmentry")
    subparsers = parser.add_subparsers(dest="command", required=True)
    _add_refresh_arguments(
        subparsers.add_parser("refresh", help="refresh one market's segments")
    )
    _add_run_arguments(subparsers.add_parser("run", help="run a job on all markets"))
    subparsers.add_parser("jobs", help="list the jobs")
    options = parser.parse_args(argv)
    if options.command == "refresh":
        settings_kwargs = {
            name: getattr(options, name) for name in asdict(DEFAULT_SETTINGS)
        }
        try:
            options.settings = RefreshSettings(**settings_kwargs)
        except ValueError as error:
            parser.error(str(error))
    if options.command == "run":
        options.parameters = dict(options.parameters)
        if options.output_dir:
            options.parameters["output_dir"] = options.output_dir
        try:
            inspect.signature(JOBS[options.job]).bind(
                None, options.data_dir, **options.parameters
            )
        except TypeError as error:
            parser.error(f"{options.job}: {error}")
    return options


def _load_market_tables(spark: SparkSession, options: argparse.Namespace) -> Tables:
    """Load the inputs for one market and end date. Explicit file paths override default tables."""
    market_args = (options.refresh_months, options.window_years, options.min_customers)
    market = MarketConfig(options.market, options.market_id, *market_args)
    end_date = options.end_date
    overrides = {}
    for table, layout in _UNLOAD_FILE_FORMATS.items():
        if path := getattr(options, table):
            layout = layout.delimited_by(options.delimiter)
            overrides[table] = load_unload(
                spark, path, layout, market, end_date, options.output_dir
            )
    for table in _LOOKUP_TABLES:
        if path := getattr(options, table):
            overrides[table] = read_lookup(spark, path, table, options.market)
    return Tables(spark, options.data_dir, overrides, market).with_profiles_of(
        options.market, end_date
    )


def refresh_market(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the scoring step, the report step, or both for one market and end date."""
    tables = _load_market_tables(spark, options)
    store = RefreshStore(spark, options.output_dir)
    windows = tables.windows("viewer_profiles")
    if not windows:
        raise SystemExit(f"no profiles of {options.market} end on {options.end_date}")
    if options.step != "report":
        pending = (
            steps.find_unscored_windows(store, windows, options.settings)
            if options.resume
            else windows
        )
        steps.run_scoring_step(tables, store, pending, options.settings)
    if options.step != "score":
        outputs_df = steps.ReportStep(tables, store, windows, options.settings).run()
        outputs_df.orderBy("output").show(truncate=False)


def run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a job and either write its result to Parquet or show the first rows."""
    result_df = JOBS[options.job](spark, options.data_dir, **options.parameters)
    if options.result:
        result_df.write.parquet(options.result)
    else:
        result_df.show()


def main(argv: Sequence[str] | None = None) -> None:
    """Run the ``segmentry`` command."""
    options = parse_arguments(argv)
    if options.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("segmentry").setLevel(logging.INFO)
    command = refresh_market if options.command == "refresh" else run_job
    try:
        command(build_session(), options)
    except MissingInputError as error:
        raise SystemExit(str(error)) from None
