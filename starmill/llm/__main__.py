"""Run one operator over a corpus folder, and store its result as Parquet."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from starmill.llm import queries
from starmill.session import build_session

COMMANDS = (
    queries.quality_scores,
    queries.document_languages,
    queries.toxicity_scores,
    queries.url_verdicts,
    queries.simhash_groups,
    queries.benchmark_leaks,
    queries.nearest_embeddings,
    queries.archived_pages,
    queries.packed_pieces,
    queries.document_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = ArgumentParser(prog="python -m starmill.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for query in COMMANDS:
        subparser = subparsers.add_parser(
            query.__name__, help=inspect.getdoc(query).splitlines()[0]
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--corpus", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        if "folder" in (parameters := inspect.signature(query).parameters):
            subparser.add_argument(
                "--folder",
                required=True,
                help="new folder for the files that are written",
            )
        if "tokenizer_file" in parameters:
            subparser.add_argument(
                "--tokenizer-file",
                help=f"default: {queries.TOKENIZER_NAME} in $TOKENIZER_DIR",
            )

    options = vars(parser.parse_args(argv))
    query = options.pop("query")
    output_path = options.pop("output")
    query(build_session(), **options).write.parquet(output_path)


if __name__ == "__main__":
    main()
