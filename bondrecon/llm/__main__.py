"""Run one of the ready-made corpus queries and write its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from bondrecon.catalog import get_topic_queries
from bondrecon.session import create_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named in ``argv``."""
    queries = get_topic_queries("llm")
    parser = ArgumentParser("bondrecon.llm", description=__doc__)
    parser.add_argument("query", choices=queries)
    parser.add_argument("--input", required=True, help="folder of corpus tables")
    parser.add_argument("--output", required=True, help="new folder to write to")
    args = parser.parse_args(argv)
    queries[args.query](create_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
