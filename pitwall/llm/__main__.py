"""Command-line interface: ``python -m pitwall.llm <query> --tables <folder> --out <folder>``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from pitwall.llm import queries
from pitwall.plans.registry import get_public_functions
from pitwall.session import build_session
from pitwall.sources.writers import write_parquet


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus query and write its result."""
    queries_by_name = get_public_functions([queries])
    parser = argparse.ArgumentParser(
        prog="pitwall.llm", description="Training data on Spark."
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("--tables", required=True, help="folder of <table>.parquet")
    parser.add_argument(
        "--out", required=True, help="Parquet folder to replace with the result"
    )
    parser.add_argument("--master", help="Spark master; leave unset under spark-submit")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    write_parquet(queries_by_name[args.query](spark, args.tables), args.out)


if __name__ == "__main__":
    main()
