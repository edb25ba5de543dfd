"""Session settings the library relies on, and where shared scratch data lives."""

from __future__ import annotations

import atexit
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings tuned for large fact tables: adaptive execution re-plans joins at
# run time (small shuffled sides become broadcasts, skewed partitions are
# split) and coalesces small shuffle partitions.  UTC keeps dates stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", app_name: str = "tierline",
                  shuffle_partitions: int | None = None, **extra: str) -> SparkSession:
    """A session with the recommended settings; for local runs and tests."""
    b = SparkSession.builder.master(master).appName(app_name)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    b = b.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    if shuffle_partitions is not None:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in extra.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    A local session that names none gets a fresh local folder, registered so
    that later calls agree.  On a cluster a local folder would scatter the
    data over the executors' own disks, so there the setting is required.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path
    master = spark.sparkContext.master
    if not (master == "local" or master.startswith("local[")):
        raise RuntimeError(
            f"spark.checkpoint.dir is not set; on {master} it must name a folder that all nodes share")
    path = tempfile.mkdtemp(prefix="tierline-")
    spark.sparkContext.setCheckpointDir(path)
    path = spark.sparkContext.getCheckpointDir() or path
    spark.conf.set("spark.checkpoint.dir", path)
    return path


class Scratch:
    """A job's own new folder under the shared checkpoint folder.

    ``keep`` writes a table there once and reads it back.  This cuts a long
    lineage the way a checkpoint does, but through the SQL writer (one
    adaptive run), and survives lost executors.  ``drop`` deletes one kept
    table, ``close`` the whole folder; what a returned DataFrame still reads
    goes when the Python process ends.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
        self._count = 0
        atexit.register(self.close)

    def keep(self, df: DataFrame, name: str = "table", partition_by: tuple[str, ...] = (), **options: str) -> DataFrame:
        path = f"{self.root}/{name}-{self._count}"
        self._count += 1
        df.write.mode("errorifexists").options(**options).partitionBy(*partition_by).parquet(path)
        # Spark deletes the shuffle files of finished jobs only when the driver's JVM collects
        # its garbage, which may be long after the next large job has filled the disks.
        self.spark.sparkContext._jvm.System.gc()
        out = self.spark.read.schema(df.schema).parquet(path)
        if partition_by:  # these columns come last when read
            out = out.select(*df.columns)
        out._scratch_path = path
        return out

    def drop(self, df: DataFrame) -> None:
        self._delete(df._scratch_path)

    def close(self) -> None:
        atexit.unregister(self.close)
        self._delete(self.root)

    def _delete(self, path: str) -> None:
        context = self.spark.sparkContext
        if context._jsc is None:  # the session has stopped and can't delete any more
            return
        target = context._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(context._jsc.hadoopConfiguration()).delete(target, True)
