"""Load one snapshot date into a warehouse folder: python -m tillroll FEEDS ROOT [--date YYYY-MM-DD]."""

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from tillroll.plans.warehouse import snapshot_run


def arguments(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="tillroll", description="Land, refine and load one snapshot date.")
    parser.add_argument("feeds", help="folder of the landed feeds and exported warehouse tables")
    parser.add_argument("root", help="folder of the lake, warehouse and run log to load into")
    parser.add_argument("--date", type=dt.date.fromisoformat, default=dt.datetime.now(dt.timezone.utc).date(),
                        help="snapshot date (default: today in UTC)")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = arguments(argv)
    spark = SparkSession.builder.appName("tillroll").getOrCreate()
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    snapshot_run(spark, args.feeds, args.date, now, root=args.root).show(truncate=False)


if __name__ == "__main__":
    main()
