"""Command line: run one job over a directory of source tables.

    python -m tillroll list
    python -m tillroll run customer_sales_gold --source-dir /data/retail
    python -m tillroll explain sales_gold_rows --source-dir /data/retail
    python -m tillroll refresh --source-dir /data/retail --customer-csv /drops/customers --database retail

`run` prints the job's row count and its first rows; jobs that store
tables write them into their default database. `explain` prints the
physical plan of a job's result without running it (for jobs that store
a table, of reading it back; the `*_rows` jobs show the full computation).
"""

from __future__ import annotations

import argparse
import inspect

from tillroll.plans import config, retail

JOBS = {
    name: fn
    for module in (retail, config)
    for name, fn in vars(module).items()
    if inspect.isfunction(fn)
    and fn.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
    and all(p.default is not inspect.Parameter.empty for p in list(inspect.signature(fn).parameters.values())[2:])
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--source-dir", required=True)
    run.add_argument("--show", type=int, default=20)
    explain = sub.add_parser("explain", help="print a job's physical plan")
    explain.add_argument("job", choices=sorted(JOBS))
    explain.add_argument("--source-dir", required=True)
    refresh = sub.add_parser("refresh", help="rebuild the ten retail tables")
    refresh.add_argument("--source-dir", required=True)
    refresh.add_argument("--customer-csv", required=True)
    refresh.add_argument("--database", default=retail.RETAIL_DATABASE)
    refresh.add_argument("--states", nargs="+", default=list(retail.ops.DEFAULT_STATES))
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            print(f"{name:34s} {(JOBS[name].__doc__ or '').strip().splitlines()[0]}")
        return

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tillroll-{args.command}").getOrCreate()
    if args.command == "run":
        df = JOBS[args.job](spark, args.source_dir)
        print(f"{args.job}: {df.count()} rows")
        df.show(args.show, truncate=False)
    elif args.command == "explain":
        JOBS[args.job](spark, args.source_dir).explain("formatted")
    else:
        counts = retail.refresh_retail(spark, args.source_dir, args.customer_csv, args.database, args.states)
        counts.show(truncate=False)


if __name__ == "__main__":
    main()
