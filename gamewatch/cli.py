"""Command-line interface: ``python -m gamewatch JOB DATA_DIR [options]``.

Subcommands, options and help text are generated from the job functions to keep them in sync.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from gamewatch.errors import GamewatchError
from gamewatch.plans import (
    activity,
    behavior_clusters,
    cluster_training,
    deployment,
    estimates,
    exploits,
    feature_store,
    ingestion,
    live,
    network_scoring,
    network_training,
    rate_rule,
)
from gamewatch.plans.inputs import Tables
from gamewatch.session import build_session

JOB_MODULES = (
    ingestion,
    feature_store,
    rate_rule,
    cluster_training,
    behavior_clusters,
    activity,
    network_training,
    deployment,
    network_scoring,
    exploits,
    estimates,
    live,
)

OPTION_HELP = {
    "as_of": "run time in ISO 8601, if not now; history ends a day earlier",
    "bins": "number of bins per axis",
    "candidate": "the model that would replace the one in use",
    "checkpoint_dir": "where the stream keeps its position, if not in the output folder",
    "cluster_model": "the cluster model: a name in the model tables or a model folder",
    "contamination": "share of rows expected to be anomalies",
    "creating": "event types that bring units into the game",
    "days_per_step": "days built by one write, and so the most that a stop loses",
    "deliveries": "event tables to apply, in order; a name is applied only once",
    "destroying": "event types that take units out of the game",
    "dump_price": "highest price that counts as giving an item away",
    "end": "end of the extract in ISO 8601, if not now",
    "epochs": "passes over the training history",
    "factor": "multiple of an item's median volume above which a minute is a spike",
    "function": "name of the SQL function, as schema.function",
    "grains": "window lengths: second, minute, hour or day",
    "half_life_days": "days of event time in which a minute loses half of its weight",
    "high_skill": "actions per minute from which play counts as skilled",
    "interval": "keep running, with a micro-batch this often, such as '10 seconds'",
    "iterations": "times that the centroids are moved",
    "k": "number of clusters",
    "lateness_seconds": "how long to wait for late events",
    "max_dispersion": "how uneven a timer can be, where random timing is 1",
    "max_k": "largest number of clusters to try",
    "min_minutes": "fewest minutes that make a finding",
    "minutes": "length of the extract",
    "model": "a name in the model tables, a model folder or a serving address",
    "models": "autoencoders to deploy, oldest first",
    "name": "name to store the model under",
    "network": "the autoencoder: a name in the model tables, a folder or a serving address",
    "normal_rate": "actions per minute of ordinary play",
    "output_dir": "folder for models, tables, reports and stream state; reuse it to resume",
    "percents": "percentiles to estimate",
    "player_id": "a single player, matched exactly",
    "rebuild": "finished days to build again",
    "refit": "cluster models to fit: item_behavior, minute_activity or both",
    "seed": "seed of all random choices",
    "serving_name": "name by which scoring jobs find the deployed model",
    "serving_preset": "serve with the fixed player baseline and threshold",
    "share": "share of a column's rows above which a value must be listed",
    "size": "rows in the sample",
    "step": "distance between candidate thresholds",
    "steps": "number of candidate thresholds",
    "threshold": "actions per minute above which a rate is banned",
    "top": "length of the ranking",
    "updates": "number of gradient steps",
    "view": "name of the view; with a schema in front, it outlasts the session",
}


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``JOB_MODULES``, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="gamewatch", description="Run one detection job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in all_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="folder with the input tables as NAME.parquet"
        )
        for option in _get_job_options(job):
            _add_option(subparser, option)
        _add_common_options(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified in ``argv`` and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gamewatch").setLevel(logging.INFO)

    spark = build_session(args.master, dict(args.conf))
    source = Tables(args.data_dir, dict(args.table), args.since, args.before)
    options = {o.name: getattr(args, o.name) for o in _get_job_options(args.job)}
    try:
        result = args.job(spark, source, **options)
    except GamewatchError as error:
        print(f"gamewatch: {error}", file=sys.stderr)
        return 1
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=120)
    return 0


def _get_job_options(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return [
        p
        for p in inspect.signature(job).parameters.values()
        if p.kind is p.KEYWORD_ONLY
    ]


def _add_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    """Add a CLI option for a parameter annotated as ``T``, ``T | None`` or ``tuple[T, ...]``."""
    value_type = next(iter(get_args(option.annotation)), option.annotation)
    if value_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        is_tuple = get_origin(option.annotation) is tuple
        parse = {datetime: _moment, date: date.fromisoformat}.get(
            value_type, value_type
        )
        kwargs = {"type": parse, "nargs": "+" if is_tuple else None}
    parser.add_argument(
        f"--{option.name.replace('_', '-')}",
        default=option.default,
        help=f"{OPTION_HELP[option.name]} (default: %(default)s)",
        **kwargs,
    )


def _add_common_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument_group("options of every job").add_argument
    kv_kwargs = {"type": _pair, "action": "append", "default": []}
    add(
        "--table",
        metavar="NAME=LOCATION",
        help="an input table outside the folder",
        **kv_kwargs,
    )
    add(
        "--since",
        type=date.fromisoformat,
        metavar="DAY",
        help="first day of the log to read",
    )
    add(
        "--before",
        type=date.fromisoformat,
        metavar="DAY",
        help="first day not to read any more",
    )
    add("--conf", metavar="KEY=VALUE", help="a Spark setting", **kv_kwargs)
    add("--master", help="Spark master URL, unless run by spark-submit")
    add("--save", metavar="PATH", help="write the result to a new Parquet folder")
    add(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="rows to print if it is not saved",
    )


def _moment(text: str) -> datetime:
    return datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value
