"""Intermediate tables and files of the corpus jobs, in the folder that the cluster shares."""

from __future__ import annotations

import posixpath
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from gridcast.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes a table to a new shared folder and reads it back, so that later steps start from files."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores added until no column of the table is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def output_folder(spark: SparkSession, name: str) -> str:
    """A new shared folder for files that tasks write themselves, as a URI."""
    path = run_folder(spark, name)
    return path if "://" in path else f"file://{path.removeprefix('file:')}"


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind a folder's URI."""
    return fs.FileSystem.from_uri(folder)


def commit_file(system: fs.FileSystem, temporary: str, final: str) -> None:
    """Gives a finished file its name. A repeated task writes the same bytes, so the last one may win."""
    system.move(temporary, final)


def temporary_name(folder: str, name: str) -> str:
    """A name for an unfinished file that no other attempt of the same task uses."""
    return posixpath.join(folder, f".{name}.{uuid.uuid4().hex}")
