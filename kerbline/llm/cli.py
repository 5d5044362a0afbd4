"""The text operators from the command line: each reads a folder of tables and writes one new Parquet table."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from kerbline.llm import queries
from kerbline.session import build_session

_JOBS = (
    queries.repeated_passages,
    queries.document_languages,
    queries.similar_documents,
    queries.document_shards,
    queries.formatted_chats,
    queries.benchmark_overlap,
    queries.piece_round_trip,
    queries.url_verdicts,
    queries.license_mentions,
    queries.nearest_embeddings,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m kerbline.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in _JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds each input table as NAME.parquet"
        )
        subparser.add_argument(
            "output", help="the folder for the result, which must not exist yet"
        )
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified in ``argv``, which defaults to the command-line arguments."""
    args = _build_parser().parse_args(argv)
    spark = build_session(f"kerbline-{args.job.__name__}")
    args.job(spark, args.data_dir).write.parquet(args.output)
