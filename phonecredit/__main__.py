"""Command line: run one job or report over a folder of tables.

    python -m phonecredit report decisions_by_day --tables /data/tables --out /data/reports/by_day
    python -m phonecredit job decide --tables /data/tables --out /shared/run-42
    python -m phonecredit job catalogue --tables /data/tables --out /shared/cat \
        --jdbc-url jdbc:postgresql://db/shop --jdbc-table smartphones

Jobs: harvest, catalogue, unpack, decide.

``report`` writes the named report as Parquet to ``--out``. ``job`` runs a job
with its sinks under ``--out``.
"""

from __future__ import annotations

import argparse

from phonecredit.operators.catalogue import build_catalogue
from phonecredit.plans import blacklist, catalogue, decisions, pages, refresh, requests, streams
from phonecredit.session import build_session
from phonecredit.sources.tables import read_table

REPORT_MODULES = [pages, catalogue, blacklist, decisions, requests, refresh, streams]


def _report(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown report: {name}")


def _job(spark, name: str, tables: str, out: str, jdbc: dict):
    if name == "harvest":
        return pages.run_harvest(read_table(spark, tables, "shop_pages"), out)
    if name == "catalogue":
        built = build_catalogue(read_table(spark, tables, "offers"))
        if jdbc.get("url"):
            return catalogue.write_catalogue(built, f"{out}/smartphones", jdbc["url"],
                                             jdbc["table"], jdbc.get("driver"))
        built.write.mode("overwrite").parquet(f"{out}/smartphones")
        return spark.read.parquet(f"{out}/smartphones")
    if name == "unpack":
        return blacklist.run_unpack_blacklist(read_table(spark, tables, "blacklist_dumps"), out)
    if name == "decide":
        return decisions.run_decide_requests(spark, tables, out)
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run the named report or job."""
    parser = argparse.ArgumentParser(prog="phonecredit", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("kind", choices=["report", "job"])
    parser.add_argument("name")
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--master", default=None, help="Spark master when not set by spark-submit")
    parser.add_argument("--jdbc-url", default=None, help="database for the catalogue job")
    parser.add_argument("--jdbc-table", default="smartphones")
    parser.add_argument("--jdbc-driver", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.kind == "report":
        _report(args.name)(spark, args.tables).write.mode("overwrite").parquet(args.out)
    else:
        _job(spark, args.name, args.tables, args.out,
             {"url": args.jdbc_url, "table": args.jdbc_table, "driver": args.jdbc_driver})


if __name__ == "__main__":
    main()
