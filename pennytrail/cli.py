"""Command-line interface for running any job by name."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from pennytrail.plans import (
    analyses,
    audits,
    categories,
    flows,
    ingest,
    ledgers,
    models,
    retention,
    segments,
    upkeep,
)
from pennytrail.session import build_session
from pennytrail.sources.store import Store
from pennytrail.streaming import ledgers as ledger_streams
from pennytrail.streaming import models as model_streams
from pennytrail.streaming import rollover

_MODULES = (
    ingest,
    ledgers,
    upkeep,
    categories,
    segments,
    models,
    audits,
    analyses,
    flows,
    retention,
    ledger_streams,
    rollover,
    model_streams,
)

Jobs = dict[str, Callable[..., DataFrame]]

JOBS: Jobs = {
    name: getattr(module, name) for module in _MODULES for name in module.__all__
}


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run a job, then write its result to `<output>/results/<job>` or show its first rows."""
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job, options = jobs[args.job], dict(args.option)
    valid_options = list(inspect.signature(job).parameters)[2:]
    if unknown_options := sorted(set(options) - set(valid_options)):
        parser.error(f"{args.job} has no option {', '.join(unknown_options)}")
    if "output_dir" in valid_options:
        options["output_dir"] = args.output

    spark = build_session(args.master)
    result_df = job(spark, args.input, **options)
    if args.output:
        store = Store(spark, f"{args.output}/results/{args.job}")
        store.replace(result_df)
        print(*store.folders())
    else:
        result_df.show(truncate=60)


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    job_help = (
        f"  {name:<28}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="pennytrail",
        description="Run a job over a folder of tables.",
        epilog="jobs:\n" + "\n".join(job_help),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("--input", required=True, help="folder of input tables")
    parser.add_argument("--output", help="folder for the result and the job's stores")
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--option",
        action="append",
        default=[],
        type=_parse_option,
        metavar="NAME=VALUE",
        help="a parameter of the job, as JSON or plain text",
    )
    return parser


def _parse_option(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
