"""Running feeds as streams into merge-on-read tables.

Each stream reads feed files with a declared schema and keeps its progress in a checkpoint.
Every micro-batch is reduced to one row per key (a first fetch, a latest response, ...) and
appended to a log table below the stream's folder. The stored table is the same reduction
over the whole log, so it is independent of batch boundaries and arrival order, and a batch
replayed after a failure only appends rows the reduction already absorbs.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gridcast.session import lasting_root, path_exists


def stream_folder(spark: SparkSession, name: str, *inputs: str) -> str:
    """The stream's folder for these inputs: the same inputs resume the same checkpoint."""
    key = hashlib.sha1("|".join(inputs).encode()).hexdigest()[:12]
    return f"{lasting_root(spark)}/streams/{name}/{key}"


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over a folder of Parquet files, or over one file; a batch takes all new files by default."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if path.endswith(".parquet"):
        # The file source lists folders; a one-file glob names a single file (or folder).
        parent, name = path.rsplit("/", 1)
        return reader.option("basePath", parent).parquet(f"{parent}/{name[:-1]}[{name[-1]}]")
    return reader.parquet(path)


def log_path(folder: str, table: str) -> str:
    return f"{folder}/{table}"


def append_batch(df: DataFrame, folder: str, table: str, batch_id: int) -> None:
    df.write.mode("append").parquet(f"{log_path(folder, table)}/batch={batch_id}")


def read_log(spark: SparkSession, folder: str, table: str, schema: T.StructType) -> DataFrame:
    """Everything appended to a log table (empty, with its schema, before the first batch)."""
    if not path_exists(spark, log_path(folder, table)):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(log_path(folder, table))


def run_to_end(stream: DataFrame, folder: str, name: str, on_batch: Callable[[DataFrame, int], None],
               output_mode: str = "append") -> None:
    """Processes everything available now, batch by batch, then stops."""
    query = (stream.writeStream.queryName(f"{name}_{os.path.basename(folder)}")
             .foreachBatch(on_batch).outputMode(output_mode)
             .option("checkpointLocation", f"{folder}/_checkpoint_{name}")
             .trigger(availableNow=True).start())
    query.awaitTermination()
