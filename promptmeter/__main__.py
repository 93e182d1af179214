"""Run one job from the command line (locally or through spark-submit).

    python -m promptmeter model_scorecard /data/telemetry --show 20
    spark-submit --py-files promptmeter.zip promptmeter/__main__.py daily_activity /data/telemetry \
        --out /reports/daily

``--out`` writes the result as a new Parquet folder; ``--show`` prints the
first rows. ``--list`` prints the job names. With ``--warehouse``, a SQL
statement runs over the tables that an ingest stored there:

    python -m promptmeter --warehouse /warehouse --show 20 \
        --sql "SELECT model, sum(cost_usd) FROM api_requests WHERE model <> :m GROUP BY model" --param m=haze-2

or a dashboard report, for the days, models and practices that are chosen:

    python -m promptmeter --warehouse /warehouse --show 20 \
        --report model_scorecard --start 2026-02-10 --end 2026-02-23 --model haze-2 --practice "Mobile Apps"
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from promptmeter import jobs, session
from promptmeter.operators.filters import Filters
from promptmeter.plans.snapshot import STATEMENTS
from promptmeter.plans.warehouse import Warehouse


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_")
                  and list(inspect.signature(f).parameters) == ["spark", "src"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="promptmeter", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source", nargs="?", help="folder with log_batches, employees and tool_groups")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--warehouse", help="folder of a stored warehouse, for --sql and --report")
    parser.add_argument("--sql", help="statement over the stored tables, instead of a job")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="text value for :NAME in the statement; may be repeated")
    parser.add_argument("--report", choices=sorted(STATEMENTS), metavar="NAME", help="dashboard report over the stored tables, instead of a job")
    parser.add_argument("--start", help="first day of the report, as YYYY-MM-DD")
    parser.add_argument("--end", help="last day of the report")
    parser.add_argument("--model", action="append", help="model to report on; may be repeated (default: all)")
    parser.add_argument("--practice", action="append", help="practice to report on; may be repeated (default: all)")
    args = parser.parse_args(argv)
    names = job_names()
    if args.list:
        print("\n".join(names))
        return 0
    if [args.sql, args.report].count(None) != (1 if args.warehouse else 2) or args.warehouse and args.job:
        parser.error("--warehouse takes either --sql or --report, without a job")
    if not args.warehouse and (args.job not in names or not args.source):
        parser.error(f"give a job ({', '.join(names[:5])}, ...) and a source folder")
    if not args.report and any((args.start, args.end, args.model, args.practice)):
        parser.error("--start, --end, --model and --practice go with --report")
    try:
        filters = Filters(args.start, args.end, args.model, args.practice)
    except ValueError as wrong:
        parser.error(str(wrong))
    spark = SparkSession.builder.appName(f"promptmeter-{args.job or args.report or 'sql'}").getOrCreate()
    if args.sql:
        values = dict(given.partition("=")[::2] for given in args.param)
        result = Warehouse.read(session.prepare(spark), args.warehouse).query(args.sql, values)
    elif args.report:
        result = STATEMENTS[args.report](Warehouse.read(session.prepare(spark), args.warehouse), filters)
    else:
        result = getattr(jobs, args.job)(spark, args.source)
    if args.out:
        result.write.parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
