"""Session settings and shared working folders.

Jobs that save tables or keep streaming progress need a folder that every
executor can reach.  They use the folder the cluster names in
``spark.checkpoint.dir``; only a local session without that setting gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Runtime re-planning: coalesces small shuffle partitions, turns a join into
    # a broadcast only after measuring the smaller side, and splits skewed join
    # partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # News timestamps and daily buckets are UTC.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "marketlens",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for saved tables, checkpoints and streaming progress.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A local
    session without one gets a fresh temporary folder, which also becomes the
    context's checkpoint folder; a cluster session without one is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        # The context appends a random sub-folder; its parent is the chosen root.
        return os.path.dirname(ctx_dir.rstrip("/"))
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_ROOTS:
        root = tempfile.mkdtemp(prefix="marketlens-")
        spark.sparkContext.setCheckpointDir(root)
        _LOCAL_ROOTS[app] = root
    return _LOCAL_ROOTS[app]


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared root for one run of a job."""
    return f"{checkpoint_root(spark)}/marketlens/{name}/{uuid.uuid4().hex}"


class Staged:
    """A DataFrame written as Parquet under a new folder in the shared root.

    Cuts the lineage where a result feeds more than one action: it is computed
    once, and a lost executor costs a re-read of committed files, not a
    recompute.  ``release()`` removes the folder once nothing reads it any more;
    it only ever removes the folder this object created.
    """

    def __init__(self, df, name: str):
        spark = df.sparkSession
        self._spark = spark
        self.path = work_dir(spark, f"staging/{name}")
        try:
            df.write.parquet(self.path)
        except Exception:
            self.release()
            raise
        self.df = spark.read.schema(df.schema).parquet(self.path)

    def release(self) -> None:
        jvm = self._spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(self.path)
        jpath.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)
