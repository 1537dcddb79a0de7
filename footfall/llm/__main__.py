"""Run one corpus query: ``python -m footfall.llm <query> <tables> <output>``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from footfall.llm import queries
from footfall.session import build_session

QUERIES = (
    queries.url_verdicts,
    queries.text_probabilities,
    queries.toxicity_scores,
    queries.near_duplicate_groups,
    queries.token_round_trips,
    queries.source_mix,
    queries.document_languages,
    queries.archived_pages,
    queries.exact_duplicate_groups,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Write a query's result as a new Parquet table."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = ArgumentParser(
        prog="footfall.llm", description="Prepare a corpus for training."
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "tables", help="folder that holds documents, labels and pages as Parquet"
    )
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session(f"footfall {args.query}")
    queries_by_name[args.query](spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
