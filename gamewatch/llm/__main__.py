"""Command-line interface: ``python -m gamewatch.llm JOB DATA_DIR [--save PATH]``."""

import argparse
import sys
from collections.abc import Sequence

from gamewatch.errors import GamewatchError
from gamewatch.llm import jobs
from gamewatch.session import build_session

JOBS = (
    jobs.document_quality,
    jobs.document_languages,
    jobs.document_secrets,
    jobs.document_fingerprints,
    jobs.similar_documents,
    jobs.similar_embeddings,
    jobs.embedding_recall,
    jobs.repeated_paragraphs,
    jobs.repeated_strings,
    jobs.source_mix,
    jobs.packed_pieces,
    jobs.training_sequences,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified in ``argv`` and return the exit code."""
    parser = argparse.ArgumentParser(
        prog="gamewatch.llm", description="Run one corpus job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="folder with the input tables as NAME.parquet"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new folder"
        )
    args = parser.parse_args(argv)
    try:
        result = args.job(build_session(), args.data_dir)
    except GamewatchError as error:
        print(f"gamewatch.llm: {error}", file=sys.stderr)
        return 1
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
