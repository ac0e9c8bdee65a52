"""Command-line interface: ``python -m shoptrail.llm <query> --data DIR [--save DIR]``."""

import argparse
from collections.abc import Sequence

from shoptrail.cli import build_parser, run
from shoptrail.llm.queries import QUERIES
from shoptrail.session import open_session


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    jobs = {query.__name__: query for query in QUERIES}
    return build_parser(jobs, "shoptrail.llm", "Jobs on a text corpus.").parse_args(
        argv
    )


if __name__ == "__main__":
    args = parse_args()
    with open_session(f"shoptrail {args.name}", dict(args.conf)) as spark:
        run(spark, args)
