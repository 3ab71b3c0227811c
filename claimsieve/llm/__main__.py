"""Apply a corpus operator to the tables of a data folder and store the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from claimsieve.llm import queries
from claimsieve.operators.scratch import scratch_scope
from claimsieve.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m claimsieve.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            summary = query.__doc__.splitlines()[0].replace("%", "%%")
            subparser = subparsers.add_parser(name, help=summary)
            subparser.add_argument("data_dir")
            subparser.add_argument("result", help="a new folder")
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session(f"claimsieve {args.name}")
    with scratch_scope(spark):
        args.query(spark, args.data_dir).write.parquet(args.result)


if __name__ == "__main__":
    main()
