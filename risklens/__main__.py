"""Command line: ``python -m risklens refresh --data DIR [--out DIR] [--as-of YYYY-MM-DD]``.

Runs the monitoring refresh on the exports in ``--data`` and prints the
headline figures of the published table. Under ``spark-submit`` the session
comes from the submit settings; otherwise a local session is started.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="risklens")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("refresh", help="clean, build features, train, score, validate and publish")
    run.add_argument("--data", required=True, help="folder holding the raw exports")
    run.add_argument("--out", default=None, help="output folder (default: a new folder in spark.checkpoint.dir)")
    run.add_argument("--as-of", default=None, help="snapshot date YYYY-MM-DD")
    args = parser.parse_args(argv)

    from risklens.plans.refresh import monitoring_refresh
    from risklens.plans.stages import DEFAULT_AS_OF
    from risklens.session import build_session

    active = SparkSession.getActiveSession()
    spark = active if active is not None else build_session()
    as_of = dt.date.fromisoformat(args.as_of) if args.as_of else DEFAULT_AS_OF
    monitoring_refresh(spark, args.data, args.out, as_of).show(truncate=False, vertical=True)


if __name__ == "__main__":
    main()
