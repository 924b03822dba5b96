"""The keyed table: complete versions, interrupted and repeated writes, bounded runs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from corpusflow.plans.review_history import month_batch, review_table, stage_months, version_report
from corpusflow.plans.reviews import ingest_reviews


def rows(df):
    return {(row.id, row.at, row.value) for row in df.collect()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_monthly_versions_end_as_the_whole_ingest(spark, request, tmp_path, folder):
    tables, arrived = request.getfixturevalue(folder), str(tmp_path / "arrived")
    months, loaded = stage_months(spark, tables, arrived)[:6], review_table(spark, str(tmp_path / "table"))
    for month in months:
        loaded.upsert(month_batch(spark, arrived, month), str(month))
    report = [row.asDict() for row in version_report(loaded).orderBy("version").collect()]
    assert [row["batch_month"] for row in report] == months
    before, n = {}, 0
    for row in report:
        now = {r.review_id: (r.received_at, r.is_positive) for r in loaded.read(row["version"]).where("reason is null").collect()}
        assert row["n_reviews"] == len(now) == n + row["n_added"] - row["n_removed"]
        assert row["n_negative"] == sum(label == 0 for _, label in now.values())
        assert row["n_added"] == len(now.keys() - before.keys()) and row["n_removed"] == len(before.keys() - now.keys())
        assert row["n_replaced"] == sum(now[key][0] != before[key][0] for key in now.keys() & before.keys())
        before, n = now, len(now)
    arrivals = spark.read.parquet(arrived).where(F.col("month") <= F.lit(months[-1])).drop("month")
    arrivals.write.parquet(str(tmp_path / "tables" / "reviews.parquet"))
    whole = ingest_reviews(spark, str(tmp_path / "tables"))
    stored = loaded.read().where("reason is null").select(*whole.columns)
    assert stored.exceptAll(whole).count() == 0 and whole.exceptAll(stored).count() == 0
