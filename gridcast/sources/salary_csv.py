"""Salary sheets uploaded as CSV files.

A file has a header line and the columns of the salary feed. An empty field is null and `""` is empty text. Text that
holds a comma, a quote or a line break, or begins or ends with a space, stands in quotes, with inner quotes doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.session import run_folder
from gridcast.sources.feeds import SALARY_SHEET

_LINE = "_line"
# The parser gives this for an empty field; no text can be equal to it, so quoted empty text stays apart from null.
_NULL = "\x00null\x00"


def read_salary_csv(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(rows, rejected) of all CSV files in a folder and its subfolders.

    `rows` has the columns of the salary feed. `rejected` is (file, line, reason): lines with another number of fields
    than the header (`malformed`), also if a field other than the salary has the wrong type, and lines whose salary
    is empty (`no salary`) or no whole number (`bad salary`), each with its text. An empty salary does not keep its
    line from being read, so its text is put together again from the fields.
    """
    columns = [f.name for f in SALARY_SHEET]
    schema = T.StructType([*SALARY_SHEET.fields, T.StructField(_LINE, T.StringType())])
    parsed = (spark.read.schema(schema)
              .csv(folder, header=True, multiLine=True, quote='"', escape='"', nullValue=_NULL, emptyValue="",
                   mode="PERMISSIVE", columnNameOfCorruptRecord=_LINE, recursiveFileLookup=True)
              .withColumn("file", F.col("_metadata.file_name")))
    # All columns are read at once: a reader that skips columns does not see lines that are too short.
    path = run_folder(spark, "salary-csv")
    parsed.write.parquet(path)
    parsed = spark.read.parquet(path)
    broken = F.col(_LINE).isNotNull()
    line = F.to_csv(F.struct(*columns), {"escape": '"', "nullValue": "", "emptyValue": '""'})
    reason = (F.when(~broken, "no salary")
              .when(F.col("sheet_id").isNotNull() & F.col("name").isNotNull() & F.col("salary").isNull(), "bad salary")
              .otherwise("malformed"))
    rejected = parsed.where(broken | F.col("salary").isNull())
    return (parsed.where(~broken & F.col("salary").isNotNull()).select(*columns),
            rejected.select("file", F.coalesce(_LINE, line).alias("line"), reason.alias("reason")))
