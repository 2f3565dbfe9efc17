"""Command line: run the range job, reload days, or write any named job's result.

    python -m ledgerlake etl --feeds DIR --lake DIR [--start D --end D]
    python -m ledgerlake reload --feeds DIR --lake DIR --day D [--day D ...]
    python -m ledgerlake adopt --tables DIR --lake DIR --first-day D
    python -m ledgerlake answers --lake DIR --out DIR
    python -m ledgerlake export --lake DIR --out DIR
    python -m ledgerlake job NAME --feeds DIR --out DIR [--format parquet|csv]

Submit it with ``spark-submit`` to run on a cluster; the session's
``spark.checkpoint.dir`` must name a shared folder for jobs that stage tables.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from ledgerlake.plans import adoption, jobs, reports
from ledgerlake.sources.feeds import read_feeds
from ledgerlake.sources.lake import Lake


def named_jobs() -> dict:
    """Every public function of ``reports`` that takes (spark, tables_dir)."""
    out = {}
    for name, fn in inspect.getmembers(reports, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != reports.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerlake")
    sub = parser.add_subparsers(dest="command", required=True)
    etl = sub.add_parser("etl", help="landing feeds to the curated tables for a day range")
    etl.add_argument("--feeds", required=True)
    etl.add_argument("--lake", required=True)
    etl.add_argument("--start", help="first day; all days if left out")
    etl.add_argument("--end", help="last day; all days if left out")
    rel = sub.add_parser("reload", help="re-clean and reload given days")
    rel.add_argument("--feeds", required=True)
    rel.add_argument("--lake", required=True)
    rel.add_argument("--day", action="append", required=True)
    for command in (etl, rel):
        command.add_argument("--feed-format", default="parquet", choices=["parquet", "csv"])
        command.add_argument("--line-breaks", action="store_true", help="quoted CSV fields may hold line breaks")
    adopt = sub.add_parser("adopt", help="start a lake from curated CSV tables of an earlier system")
    adopt.add_argument("--tables", required=True)
    adopt.add_argument("--lake", required=True)
    adopt.add_argument("--first-day", required=True, help="first day to load from feeds")
    for name, text in (("answers", "answer the business questions from the curated tables"),
                       ("export", "write every curated table as CSV")):
        command = sub.add_parser(name, help=text)
        command.add_argument("--lake", required=True)
        command.add_argument("--out", required=True)
    job = sub.add_parser("job", help="write the result of a named job")
    job.add_argument("name", choices=sorted(named_jobs()))
    job.add_argument("--feeds", required=True)
    job.add_argument("--out", required=True)
    job.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"ledgerlake-{args.command}").getOrCreate()
    if args.command in ("etl", "reload"):
        feeds = read_feeds(spark, args.feeds, args.feed_format, line_breaks=args.line_breaks)
        if args.command == "etl":
            jobs.run_etl_range(Lake(spark, args.lake), feeds, args.start, args.end)
        else:
            jobs.reload_days(Lake(spark, args.lake), feeds, args.day)
    elif args.command == "adopt":
        adoption.adopt(Lake(spark, args.lake), args.tables, args.first_day)
    elif args.command == "answers":
        reports.answers_from_lake(Lake(spark, args.lake)).write.mode("errorifexists").parquet(args.out)
    elif args.command == "export":
        jobs.export_csv(Lake(spark, args.lake), args.out)
    else:
        df = named_jobs()[args.name](spark, args.feeds)
        writer = df.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", True).csv(args.out)
        else:
            writer.parquet(args.out)


if __name__ == "__main__":
    main()
