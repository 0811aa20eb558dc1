"""Prepares a corpus for training: drops toxic, repeated and benchmark documents, hides personal data, packs the rest.

Every stage takes (spark, docs, folder), where `folder` holds the tables `labels` and `benchmark`, and
returns the documents that go on, with the columns they came with. The last one returns the pieces of
the training sequences. `run` writes what each stage returns before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.decontaminate import contaminated
from gridcast.llm.id_filter import may_be_among
from gridcast.llm.jaccard import similar_documents
from gridcast.llm.labelled import MissingClass
from gridcast.llm.packing import pack_documents
from gridcast.llm.pseudonyms import pseudonymize, secret_key
from gridcast.llm.tables import free_name, stored
from gridcast.llm.token_files import vocabulary_path
from gridcast.llm.toxicity import toxicity_model, toxicity_scores


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents with a toxicity of at least one half, learned from all labels.

    All documents stay if the labels do not name both toxic and clean ones.
    """
    try:
        model = toxicity_model(docs, spark.read.parquet(f"{folder}/labels.parquet"), F.lit(True))
    except MissingClass:
        return docs
    score = free_name(docs, "toxicity")
    return toxicity_scores(docs, model, score_name=score).where(F.col(score) < 0.5).select(*docs.columns)


def without(docs: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows whose `key` is not among `ids`. Only rows that may be among them are shuffled for the join."""
    possible = may_be_among(ids, key)
    return docs.where(~possible).union(docs.where(possible).join(ids, key, "left_anti").select(*docs.columns))


def with_row_ids(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents and the name of a column that tells all rows with an id apart.

    That is `doc_id` itself, unless rows share an id: then the rows are stored with numbers of their own.
    """
    shared = docs.where("doc_id is not null").groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    if shared.isEmpty():
        return docs, "doc_id"
    row = free_name(docs, "row_id")
    return stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents"), row


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document of the smallest id of every group of near duplicates.

    Repeated rows of the same id and text are kept once; documents without an id stay.
    """
    rows, row = with_row_ids(docs)
    if row == "doc_id":
        repeated = stored(similar_documents(docs).where("component_id < doc_id").select("doc_id"), "repeated-documents")
        return without(docs, repeated, "doc_id")
    named = rows.where("doc_id is not null")
    groups = similar_documents(named, key=row).select(F.col("doc_id").alias(row), "component_id")
    groups = stored(groups.join(named.select(row, "doc_id"), row), "document-groups")
    first = groups.groupBy("component_id").agg(F.min(F.struct("doc_id", row)).alias("first"))
    kept = named.join(first.select(f"first.{row}"), row, "left_semi")
    # Texts without words are in no group, so their repeats are still there.
    return kept.dropDuplicates(["doc_id", "text"]).select(*docs.columns).union(docs.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    rows, row = with_row_ids(docs)
    named = rows.where("doc_id is not null").select(F.col(row).alias("doc_id"), "text")
    found = stored(contaminated(named, spark.read.parquet(f"{folder}/benchmark.parquet"))
                   .select(F.col("doc_id").alias(row)).distinct(), "leaking-documents")
    return rows.join(found, row, "left_anti").select(*docs.columns)


def hide_personal_values(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Puts pseudonyms in place of personal values; every document stays."""
    count = free_name(docs, "replaced_values")
    hidden = pseudonymize(docs, secret_key(spark), count_name=count)
    if "n_chars" in docs.columns:
        hidden = hidden.withColumn("n_chars", F.when(F.col(count) > 0, F.length("text"))
                                   .otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return hidden.select(*docs.columns)


def pack_for_training(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the token ids of all documents into sequences of 1024 tokens."""
    return pack_documents(docs, vocabulary_path(), end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", hide_personal_values),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Takes the table `documents` in `folder` through all stages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
