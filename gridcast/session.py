"""Spark session settings and the shared work folder for checkpoints and written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Shuffled league rows compress to a few bytes, and 64 MB of them (the default of Spark) take gigabytes in a task.
PARTITION_SIZE = ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8m")
# Adaptive execution only joins partitions, so a shuffle has to start with more of them as a league grows.
FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
FEED_BYTES = 2 << 20      # of compressed box scores for each of them

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "gridcast",
                  **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution, no web UI."""
    builder = SparkSession.builder.master(master).appName(app)
    for k, v in {**DEFAULTS, "spark.sql.shuffle.partitions": str(shuffle_partitions), **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def use_small_partitions(spark: SparkSession, feed: DataFrame | None = None) -> None:
    """Lets shuffles start with more partitions for a larger feed, and adaptive execution join them up to 8 MB only.

    A size that the session names is kept, as is a number that it was started with.
    """
    name, size = PARTITION_SIZE
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, size)
    if feed is not None and not spark.sparkContext.getConf().contains(FIRST_PARTITIONS):
        least = int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.conf.set(FIRST_PARTITIONS, str(max(least, file_bytes(feed) // FEED_BYTES)))


def file_bytes(rows: DataFrame) -> int:
    """The size of the files that a table is read from."""
    spark, total = rows.sparkSession, 0
    for name in rows.inputFiles():
        path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(name))
        total += path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).getLen()
    return total


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (`spark.checkpoint.dir`).

    Jobs write their intermediate tables and stream checkpoints below it, so that lost
    executors never take lineage-cutting state with them.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        # A single-machine session has no shared storage to name; a local folder serves.
        import tempfile
        root = tempfile.mkdtemp(prefix="gridcast-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def lasting_root(spark: SparkSession) -> str:
    """The folder of what must outlive a session: stored tables, stream progress and fitted models.

    Set `spark.gridcast.tables.dir` to name it. Otherwise it is `spark.checkpoint.dir` as configured. A folder
    set in code serves one session only, as Spark puts a new random folder below it each time.
    """
    named = spark.conf.get("spark.gridcast.tables.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    return named.rstrip("/") if named else checkpoint_root(spark)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in files.listStatus(hadoop_path)]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store the path names."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file in whatever store the path names."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    stream = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).open(hadoop_path)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Creates a small text file; an existing one is an error."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    stream = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}/{uuid.uuid4().hex}"
