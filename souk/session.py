"""Session helpers: building a session and finding the shared work folder.

Jobs that cut lineage, keep streaming checkpoints or land intermediate tables
write under the folder the cluster names in ``spark.checkpoint.dir``. That
folder must be shared storage on a real cluster (HDFS, object store); it is
read from the session, never invented, except on a ``local[...]`` master where
a fresh folder is created when the setting is missing.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "souk", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    UTC session time zone (all stored times are UTC), adaptive query
    execution with skew-join handling, and Arrow for pandas exchange.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Checkpoints go once nothing refers to them any more.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (the SparkContext checkpoint directory or
    the configuration entry). On a local master with nothing configured, a
    fresh folder is made and registered; on a cluster a missing setting is an
    error, because a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running souk jobs on a cluster")
    folder = tempfile.mkdtemp(prefix="souk-checkpoints-")
    sc.setCheckpointDir(folder)
    return folder


def bound_text_batches(spark: SparkSession, rows: int = 1000, size: str = "8m") -> None:
    """Let Python workers take at most ``rows`` rows or about ``size`` bytes at a time in this session.

    Spark's defaults of ten thousand rows and 64 MB suit narrow rows. That many
    whole texts would lie in memory several times, in the executor and in its
    workers. A single longer text still goes as a whole.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= rows:
        spark.conf.set(setting, str(rows))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared folder, so that no later step repeats the work."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the checkpoint root.

    The checkpoint root may be a directory created by ``setCheckpointDir``
    (which appends a random sub-folder); its parent stays shared storage.
    """
    root = checkpoint_root(spark)
    return f"{root}/souk/{job}/{uuid.uuid4().hex}"


def is_local_path(path: str) -> bool:
    return path.startswith("/") or path.startswith("file:")


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a data file at any depth; hidden and marker files do not count.

    Only a missing folder counts as absent. Any other trouble with the storage
    is raised, so that it is never taken for a first run.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return False
    files = fs.listFiles(folder, True)
    while files.hasNext():
        if not files.next().getPath().getName().startswith(("_", ".")):
            return True
    return False
