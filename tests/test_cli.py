"""The command line runs a report and a job over a table folder."""

import os

from phonecredit.__main__ import main


def test_report_and_job(spark, small_base, scratch):
    main(["report", "decisions_by_day", "--tables", small_base, "--out", os.path.join(scratch, "by_day")])
    assert spark.read.parquet(os.path.join(scratch, "by_day")).count() > 0
    main(["job", "catalogue", "--tables", small_base, "--out", os.path.join(scratch, "cat")])
    built = spark.read.parquet(os.path.join(scratch, "cat", "smartphones"))
    assert sorted(r.smartphone_id for r in built.collect()) == list(range(built.count()))
