"""Versioned storage of fitted models in the shared folder.

A training job writes each fit to a new version folder and marks it complete
last; jobs that use a model load the newest complete version for the same
input folder, and fit one only when none exists.  Versions are never
overwritten or removed, so a reader never sees a half-written model.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from corpusflow.session import shared_dir

MARK_SCHEMA = "path string, written double, basis string"


def model_home(spark: SparkSession, kind: str, tables: str) -> str:
    key = hashlib.sha1(tables.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/models/{kind}-{key}"


def new_version(spark: SparkSession, kind: str, tables: str) -> str:
    return f"{model_home(spark, kind, tables)}/v-{time.time_ns()}-{uuid.uuid4().hex[:8]}"


def fingerprint(table: DataFrame) -> str:
    """Count and content hash of a table's rows, whatever their order."""
    digest = F.sum(F.xxhash64(*table.columns).cast("decimal(20,0)"))
    rows, total = table.agg(F.count(F.lit(1)), digest).first()
    return f"{rows}:{total or 0}"


def mark_complete(spark: SparkSession, version: str, basis: str = "") -> None:
    """Record that everything under ``version`` has been written; ``basis`` is the fingerprint of the data it learnt from."""
    (spark.createDataFrame([(version, time.time(), basis)], MARK_SCHEMA)
     .coalesce(1).write.parquet(f"{version}/complete"))


def latest_version(spark: SparkSession, kind: str, tables: str, basis: str | None = None) -> str | None:
    """The newest complete version for ``tables``, or None; with ``basis``, only one that learnt from that very data."""
    try:
        marks = spark.read.schema(MARK_SCHEMA).parquet(f"{model_home(spark, kind, tables)}/*/complete")
        row = (marks if basis is None else marks.where(F.col("basis") == basis)).orderBy(F.desc("written")).select("path").first()
    except AnalysisException:
        return None
    return row["path"] if row else None
