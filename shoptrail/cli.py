"""Command-line interface: ``shoptrail <job> [options]``, with one subcommand per job.

A job's options are derived from its parameter names; see ``COMPOSITE_PARAMETERS`` below.
"""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal, InvalidOperation
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.money import EURO_RATE
from shoptrail.operators.geolocation import Locator
from shoptrail.operators.resolver import ResolverLocator
from shoptrail.plans import Job, discover_jobs
from shoptrail.plans.inputs import get_custom_lookup_service, build_dual_stack_locator
from shoptrail.session import open_session
from shoptrail.sources.scratch import resolve_job_folder, scratch_scope
from shoptrail.sources.topics import (
    TOPIC_PREFIX,
    FolderTopics,
    KafkaTopics,
    StoredTopics,
    Topics,
)
from shoptrail.streaming.counting import CountOptions, OnError
from shoptrail.streaming.running import Feed


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


def _rate(text: str) -> Decimal:
    try:
        if (rate := Decimal(text)).is_finite() and rate > 0:
            return rate
    except InvalidOperation:
        pass
    raise argparse.ArgumentTypeError(f"{text!r} is not a positive number")


_DATE_ARG = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_KEY_VALUE_ARG = {
    "type": _parse_key_value,
    "action": "append",
    "default": [],
    "metavar": "KEY=VALUE",
}
_BOOLEAN_ARG = {"action": "store_true"}

FLAGS: dict[str, dict[str, Any]] = {
    "data": {"metavar": "DIR", "default": ".", "help": "folder of the input tables"},
    "save": {"metavar": "DIR", "help": "write the result to this new folder"},
    "format": {
        "choices": ["parquet", "csv", "json"],
        "default": "parquet",
        "help": "for --save",
    },
    "show": {
        "type": int,
        "default": 20,
        "metavar": "N",
        "help": "rows to print without --save",
    },
    "conf": {**_KEY_VALUE_ARG, "help": "a Spark setting"},
    "output": {"metavar": "DIR", "help": "folder of the tables that the job keeps"},
    "counts": {
        "metavar": "DIR",
        "help": "read the counts that streams keep under this --output",
    },
    "catalog_file": {
        "metavar": "CSV",
        "help": "take the product catalog from this file",
    },
    "rate": {
        "type": _rate,
        "default": EURO_RATE,
        "help": "euros per unit of the shop's currency",
    },
    "kafka": {"metavar": "SERVERS", "help": "the topics are on this Kafka cluster"},
    "kafka_option": {**_KEY_VALUE_ARG, "help": "an option of Spark's Kafka connector"},
    "topic_folder": {
        "metavar": "DIR",
        "help": "the topics are subfolders of this folder",
    },
    "prefix": {
        "default": TOPIC_PREFIX,
        "help": "the topics are PREFIX-view and PREFIX-purchase",
    },
    "every": {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch every '30 seconds', say",
    },
    "on_error": {
        "type": OnError,
        "choices": list(OnError),
        "help": "what to do if a batch fails",
    },
    "preview": {**_BOOLEAN_ARG, "help": "print the first counts of each batch"},
    "ipv6": {**_BOOLEAN_ARG, "help": "locate IPv6 addresses too"},
    "resolver": {
        "type": pkgutil.resolve_name,
        "metavar": "MODULE:FUNCTION",
        "help": "look each address up with this function",
    },
    "client": {
        "type": pkgutil.resolve_name,
        "metavar": "MODULE:FUNCTION",
        "help": "open a resolver with this context manager, once in each task",
    },
    "retry_failures": {
        **_BOOLEAN_ARG,
        "help": "ask again about addresses that failed in earlier runs",
    },
    "requests": {
        "metavar": "DIR",
        "help": "Parquet table of the user_id values to erase",
    },
    "quota": {
        "type": int,
        "metavar": "N",
        "help": "most addresses to ask the resolver about",
    },
    "strict": {**_BOOLEAN_ARG, "help": "fail if any row is faulty"},
    "seed": {"type": int, "help": "seed of the random choices"},
    "cutoff": {**_DATE_ARG, "help": "learn only from the days before"},
    "first_day": {**_DATE_ARG, "help": "first day to redo"},
    "last_day": {**_DATE_ARG, "help": "last day to redo"},
    "split": {**_DATE_ARG, "help": "first day of the second delivery"},
    "faulty_day": {**_DATE_ARG, "help": "day whose batches are made to fail"},
}
_COMMON_FLAGS = ("data", "save", "format", "show", "conf")
_TOPIC_FLAGS = ("kafka", "kafka_option", "topic_folder", "prefix")


def _build_topics(spark: SparkSession, args: argparse.Namespace) -> Topics:
    if args.kafka:
        return KafkaTopics(
            spark, args.kafka, args.prefix, options=dict(args.kafka_option)
        )
    return FolderTopics(
        spark, resolve_job_folder(spark, args.topic_folder, "topics"), args.prefix
    )


def _build_feed(spark: SparkSession, args: argparse.Namespace) -> Feed | None:
    if args.kafka or args.topic_folder:
        return Feed(_build_topics(spark, args), args.every)
    return Feed(StoredTopics(spark, args.data), args.every) if args.every else None


def _locator(spark: SparkSession, args: argparse.Namespace) -> Locator | None:
    if service := get_custom_lookup_service(args.resolver, args.client):
        cache_path = (
            f"{args.output}/resolved_addresses"
            if getattr(args, "output", None)
            else None
        )
        return ResolverLocator(service, args.quota, cache_path, args.retry_failures)
    return build_dual_stack_locator(spark, args.data) if args.ipv6 else None


def _read_requests(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    return spark.read.parquet(args.requests) if args.requests else None


def _build_count_options(spark: SparkSession, args: argparse.Namespace) -> CountOptions:
    return CountOptions(args.rate, args.on_error or OnError.FAIL, args.preview)


@dataclass(frozen=True)
class CompositeParameter:
    """A job parameter that is built from several flags."""

    flags: tuple[str, ...]
    build: Callable[[SparkSession, argparse.Namespace], Any]


# Parameters not listed here take the value of the flag with the same name.
COMPOSITE_PARAMETERS = {
    "topics": CompositeParameter(_TOPIC_FLAGS, _build_topics),
    "feed": CompositeParameter((*_TOPIC_FLAGS, "every"), _build_feed),
    "locator": CompositeParameter(
        ("ipv6", "resolver", "client", "quota", "retry_failures"), _locator
    ),
    "requests": CompositeParameter(("requests",), _read_requests),
    "options": CompositeParameter(
        ("rate", "on_error", "preview"), _build_count_options
    ),
}


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return the job's parameters, skipping the leading session and data directory."""
    return list(inspect.signature(job).parameters.values())[2:]


def build_parser(
    jobs: Mapping[str, Job] | None = None,
    program: str = "shoptrail",
    program_description: str = "Clickstream jobs for a shop.",
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=program_description)
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="JOB")
    for name, job in (jobs or discover_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        required_by_flag = dict.fromkeys(_COMMON_FLAGS, False)
        for parameter in _get_job_parameters(job):
            if composite := COMPOSITE_PARAMETERS.get(parameter.name):
                required_by_flag |= dict.fromkeys(composite.flags, False)
            else:
                required_by_flag[parameter.name] = parameter.default is parameter.empty
        for flag, required in required_by_flag.items():
            subparser.add_argument(
                f"--{flag.replace('_', '-')}", required=required, **FLAGS[flag]
            )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job, save or show its result, and clean up its scratch tables."""
    with scratch_scope():
        job_kwargs = {}
        for parameter in _get_job_parameters(args.job):
            composite = COMPOSITE_PARAMETERS.get(parameter.name)
            value = (
                composite.build(spark, args)
                if composite
                else getattr(args, parameter.name)
            )
            if value is not None:
                job_kwargs[parameter.name] = value
        result_df = args.job(spark, args.data, **job_kwargs)
        if args.save:
            result_df.write.save(args.save, format=args.format, header=True, escape='"')
        elif args.show > 0:
            result_df.show(args.show)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shoptrail").setLevel(logging.INFO)
    with open_session(f"shoptrail {args.name}", dict(args.conf)) as spark:
        run(spark, args)
