"""Run one corpus query over a data folder and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from galeworks.llm import queries
from galeworks.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the query specified on the command line."""
    parser = argparse.ArgumentParser(prog="galeworks.llm", description=__doc__)
    parser.add_argument("name", choices=queries.__all__)
    parser.add_argument("--data", required=True, help="folder of corpus tables")
    parser.add_argument("--output", required=True, help="new folder to write to")
    args = parser.parse_args(argv)
    getattr(queries, args.name)(spark or build_session(), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
