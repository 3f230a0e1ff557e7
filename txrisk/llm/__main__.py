"""CLI for the corpus operators: ``python -m txrisk.llm <command> <input> <output>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from txrisk.llm import queries, warc
from txrisk.session import build_session
from txrisk.sources import filesystem

QUERIES = [
    queries.warc_round_trip,
    queries.quality_scores,
    queries.rule_verdicts,
    queries.repeated_lines,
    queries.simhash_groups,
    queries.repeated_passages,
    queries.nearest_neighbours,
    queries.bpe_round_trip,
    queries.packed_sequences,
    queries.token_file_round_trip,
]
SALVAGE_HELP = (
    "Recover the records of a folder of WARC files, and log the gaps between them."
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query on a directory of exported tables, or recover records from WARC files."""
    parser = argparse.ArgumentParser(
        prog="txrisk.llm", description="Training-data operators."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    query_commands = [
        (query.__name__, inspect.getdoc(query), query) for query in QUERIES
    ]
    for name, help_text, query in [*query_commands, ("salvage", SALVAGE_HELP, None)]:
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=help_text.replace("%", "%%")
        )
        subparser.add_argument(
            "input", help="folder of <table>.parquet files" if query else "folder"
        )
        subparser.add_argument("output", help="new folder for the result, as Parquet")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session("txrisk corpus")
    if args.query:
        args.query(spark, args.input).write.parquet(args.output)
    else:
        result = warc.salvage_archives(spark, args.input)
        result.records.write.parquet(filesystem.join(args.output, "records"))
        result.gaps.write.parquet(filesystem.join(args.output, "gaps"))


if __name__ == "__main__":
    main()
