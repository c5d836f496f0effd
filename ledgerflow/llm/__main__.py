"""Run one corpus operator over a folder of Parquet tables, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from ledgerflow.llm import queries
from ledgerflow.session import build_session

JOBS = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="python -m ledgerflow.llm", description=__doc__
    )
    parser.add_argument("job", choices=JOBS, metavar="job", help="one of %(choices)s")
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and the other tables"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
