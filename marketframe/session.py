"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Wide rows of features generate large projection methods; let the JIT
    # compile them instead of interpreting their bytecode.
    "spark.driver.extraJavaOptions": "-XX:-DontCompileHugeMethods",
    "spark.executor.extraJavaOptions": "-XX:-DontCompileHugeMethods",
}


def build_session(master: str = "local[*]", app: str = "marketframe", conf: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume (UTC, AQE, Arrow, no UI)."""
    b = SparkSession.builder.master(master).appName(app)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables, stream checkpoints and models below it,
    so that every executor can reach them. The folder is the same in every
    session with the same setting, so a later session finds them too.
    """
    if not spark.sparkContext.getCheckpointDir():
        d = spark.conf.get("spark.checkpoint.dir", None)
        if not d:
            # Unset: fall back to a folder below the session's warehouse,
            # which a cluster keeps on shared storage.
            warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
            if not warehouse:
                raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
            d = warehouse.rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(d)
    # Spark adds a folder with a random name for each session.
    return spark.sparkContext.getCheckpointDir().rstrip("/").rpartition("/")[0]


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared work folder."""
    return "/".join([checkpoint_root(spark), "marketframe", *parts])


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared work folder."""
    return work_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system the cluster uses."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))
