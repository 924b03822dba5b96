"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC time, adaptive execution (runtime
# coalescing of small shuffles, skew splitting) and Arrow for pandas UDFs.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "corpusflow") -> SparkSession:
    """Build (or reuse) a local session with the library's settings."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, taken from ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage.  Only a local session
    without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder and not sc.getCheckpointDir():
        # Named by the session but not yet given to the context: DataFrame
        # checkpoints need it there too.
        sc.setCheckpointDir(folder)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        folder = tempfile.mkdtemp(prefix="corpusflow-")
        sc.setCheckpointDir(folder)
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` in the shared folder."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df, path: str):
    """Write ``df`` as Parquet at ``path`` and read it back.

    Used where one intermediate result feeds several branches of a job, so
    it is computed once and its lineage is cut.
    """
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder of intermediate results that the calling job wrote in this run and no longer reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
