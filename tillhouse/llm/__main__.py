"""Run one corpus operator over a folder of tables and store its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from tillhouse.llm.queries import QUERIES
from tillhouse.session import build_session
from tillhouse.sources.tables import Table


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected operator."""
    parser = ArgumentParser(prog="tillhouse.llm", description=__doc__)
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument("--data", required=True, help="the folder of documents.parquet")
    parser.add_argument("--out", required=True, help="the folder of the result")
    args = parser.parse_args(argv)
    spark = build_session()
    Table(spark, args.out).overwrite(QUERIES[args.name](spark, args.data))


if __name__ == "__main__":
    main()
