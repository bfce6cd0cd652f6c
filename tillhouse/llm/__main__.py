"""Run a ready-made corpus query on a data folder, and write its result as Parquet to a new folder."""

import argparse
from collections.abc import Sequence

from tillhouse.named_queries import queries_of
from tillhouse.session import open_session


def main(arguments: Sequence[str] | None = None) -> None:
    queries = queries_of("llm")
    listing = "\n".join(f"  {name}: {query.__doc__}" for name, query in queries.items())
    parser = argparse.ArgumentParser(
        prog="python -m tillhouse.llm",
        description=__doc__,
        epilog=f"queries:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("query", choices=queries, metavar="query")
    parser.add_argument("source", help="a data folder")
    parser.add_argument("target", help="the folder to write, which must not exist")
    options = parser.parse_args(arguments)
    queries[options.query](open_session(), options.source).write.parquet(options.target)


if __name__ == "__main__":
    main()
