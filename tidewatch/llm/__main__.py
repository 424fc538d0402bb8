"""Command-line interface for applying a corpus operator to a data directory."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tidewatch.llm import queries
from tidewatch.session import build_session

QUERIES = [
    queries.embedding_duplicates,
    queries.simhash_duplicates,
    queries.personal_data,
    queries.token_files,
    queries.source_mix,
    queries.sentence_pieces,
    queries.languages,
    queries.quality_scores,
    queries.page_texts,
    queries.nearest_embeddings,
]


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tidewatch.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__,
            help=inspect.getdoc(query),
            description=inspect.getdoc(query),
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data", required=True, help="folder that holds <table>.parquet"
        )
        subparser.add_argument(
            "--output",
            help="new folder for the result as Parquet; without it, print some rows",
        )
    arguments = parser.parse_args(argv)
    result = arguments.query(
        build_session(f"tidewatch {arguments.query.__name__}"), arguments.data
    )
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=80)


if __name__ == "__main__":
    main()
