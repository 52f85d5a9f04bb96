"""Session settings and the shared working folder.

Jobs that write intermediate or output tables need a folder every executor
can reach.  On a cluster that is the folder named in ``spark.checkpoint.dir``;
the jobs read it from the session and never invent a machine-local path
there.  Only a local-mode session without the setting (tests, a laptop) gets
a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job of this package expects; all are standard Spark options.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Let Spark delete the checkpoint files of DataFrames no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "tillspark", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide checkpoint folder, setting one only in local mode.

    The folder is also registered as the SparkContext checkpoint folder so
    that ``DataFrame.checkpoint()`` writes there.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared "
                "by all executors (HDFS, object store, shared volume)")
        path = tempfile.mkdtemp(prefix="tillspark-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the shared checkpoint folder for one run."""
    base = shared_dir(spark)
    return f"{base}/tillspark-work/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def reliable_checkpoint(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of the executors that computed
    it (unlike a local checkpoint), so long or reused plans are not
    recomputed from the start after a failure.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to this folder finished."""
    return path_exists(spark, f"{path}/_SUCCESS")


def complete_numbers(spark: SparkSession, folder: str, key: str) -> list[int]:
    """Ascending numbers of the finished subfolders named ``<key>=<number>``."""
    numbers = [int(name.split("=", 1)[1]) for name in list_names(spark, folder)
               if name.startswith(f"{key}=") and name.split("=", 1)[1].isdigit()]
    return [n for n in sorted(numbers) if is_complete(spark, f"{folder}/{key}={n}")]
