"""Command-line interface for ``python -m wardlens``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wardlens.plans.importing import make_data_folder
from wardlens.plans.registry import JOBS, run_job
from wardlens.plans.study import run_full_study
from wardlens.session import start_session
from wardlens.sources.results import ResultsFolder


def _create_session(options: argparse.Namespace) -> SparkSession:
    return start_session(
        options.master, dict(setting.split("=", 1) for setting in options.conf)
    )


def _list_jobs(_: argparse.Namespace) -> int:
    for name, job in JOBS.items():
        print(f"{name:36} {inspect.getdoc(job).splitlines()[0]}")
    return 0


def _import_data(options: argparse.Namespace) -> int:
    hourly_df = make_data_folder(
        _create_session(options), options.source_dir, options.data_dir
    )
    print(f"{options.data_dir} holds {hourly_df.count():,} hourly rows.")
    return 0


def _run_job(options: argparse.Namespace) -> int:
    spark = _create_session(options)
    result_df = run_job(options.job, spark, options.data_dir, options.results_dir)
    saved_df = ResultsFolder(spark, options.results_dir).save_table(
        f"{options.job}.parquet", result_df
    )
    saved_df.show(truncate=False)
    return 0


def _run_study(options: argparse.Namespace) -> int:
    status_df = run_full_study(
        _create_session(options), options.data_dir, options.results_dir
    )
    status_df.show(truncate=False)
    failed_jobs = [row.job for row in status_df.collect() if row.status == "failed"]
    if failed_jobs:
        print(f"Failed jobs: {', '.join(failed_jobs)}", file=sys.stderr)
    return 1 if failed_jobs else 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardlens", description="Analyse hourly ICU records."
    )
    parser.add_argument(
        "--master", help="Spark master URL; by default the environment's"
    )
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="list the jobs").set_defaults(action=_list_jobs)

    import_parser = subparsers.add_parser(
        "import", help="make a data folder from raw records"
    )
    import_parser.add_argument(
        "source_dir", help="holds combined_data.csv or training/training_set[AB]"
    )
    import_parser.add_argument(
        "data_dir", help="gets icu_hours.parquet and feature_catalog.parquet"
    )
    import_parser.set_defaults(action=_import_data)

    run_parser = subparsers.add_parser("run", help="run one job and save its result")
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.set_defaults(action=_run_job)

    study_parser = subparsers.add_parser(
        "study", help="run, or resume, the whole study"
    )
    study_parser.set_defaults(action=_run_study)
    for subparser in (run_parser, study_parser):
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "results_dir", help="folder for everything that is saved"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardlens").setLevel(logging.INFO)
    return options.action(options)
