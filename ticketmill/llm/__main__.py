"""Run a corpus job from the command line: `python -m ticketmill.llm --help`."""

import argparse
from collections.abc import Sequence

from ticketmill.llm import queries
from ticketmill.llm.token_files import write_token_files
from ticketmill.llm.tokenizing import resolve_tokenizer_path
from ticketmill.registry import public_functions
from ticketmill.session import build_session
from ticketmill.sources.tables import read_table

_TOKEN_FILES = "token_files"


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job over a folder of input tables, and write its result to a new folder."""
    jobs = {
        name: function.__doc__ for name, function in public_functions(queries).items()
    }
    parser = argparse.ArgumentParser(
        prog="python -m ticketmill.llm", description="Corpus preparation on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, help_text in (
        jobs | {_TOKEN_FILES: "The corpus as binary token files."}
    ).items():
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "target", help="the output folder, which must not exist yet"
        )
    args = parser.parse_args(argv)
    spark = build_session()
    if args.job == _TOKEN_FILES:
        docs = read_table(spark, args.data_dir, "documents")
        write_token_files(
            docs, args.target, resolve_tokenizer_path(), queries.FILE_END_ID
        )
    else:
        getattr(queries, args.job)(spark, args.data_dir).write.parquet(args.target)


if __name__ == "__main__":
    main()
