"""Session settings and the shared working folder.

Jobs that write tables, checkpoints or stream progress put them under the
folder named by `spark.checkpoint.dir`, which on a cluster must be storage
every executor reaches (HDFS, object storage). A local session without that
setting gets a fresh folder of its own, since there every executor shares one
disk.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and
# splits skewed partitions from runtime sizes; broadcast joins are only chosen
# below a fixed size, so nothing unbounded is shipped to every executor.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(master: str = "local[*]", app: str = "markbook", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The folder for tables, checkpoints and stream progress."""
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    cp = spark.sparkContext.getCheckpointDir()
    if cp:
        # setCheckpointDir adds a unique subfolder; work beside it.
        return cp.rstrip("/").rsplit("/", 1)[0]
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    folder = tempfile.mkdtemp(prefix="markbook-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def job_dir(spark: SparkSession, job: str, source: str | None = None) -> str:
    """A fixed folder per job and source folder, so a rerun overwrites the earlier
    output and results from other sources stay as they are."""
    root = f"{shared_dir(spark)}/markbook/{job}"
    return root if source is None else f"{root}/{hashlib.sha1(source.encode()).hexdigest()[:12]}"


class Scratch:
    """A folder of one run under the shared folder for intermediate tables.

    Iterative jobs write each iteration's state here and read it back: that
    cuts the lineage, survives lost executors, and gives the optimizer the real
    size of the state instead of an estimate compounded over iterations.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{job_dir(spark, job)}/run-{uuid.uuid4().hex[:12]}"

    def store(self, df, name: str):
        path = f"{self.root}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)
