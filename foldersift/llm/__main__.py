"""Run one corpus query over a folder of tables, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from foldersift.llm import queries
from foldersift.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m foldersift.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}\n    {query.__doc__}" for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument("data_dir", help="folder of the tables")
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    QUERIES[args.name](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
