"""Bounded samples of labelled documents and the split that keeps some labels for evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MissingClass(ValueError):
    """The usable labels do not name documents of both classes, so there is nothing to learn."""


def fold(folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def known_share(labels: DataFrame, label: str, usable: Column) -> float:
    """The share of label 1 among the usable labels; 0 if there are none."""
    return float(labels.where(usable).agg(F.avg(label)).first()[0] or 0.0)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, per_class: int) -> DataFrame:
    """(doc_id, text, label): up to `per_class` documents of each label among the usable ones.

    The choice follows a hash of the id, so it is the same on every run and spread over the corpus.
    Rows with a null id, text or label are left out.
    """
    rows = labels.where(usable & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).alias("label"))
    order = [F.xxhash64("doc_id", F.lit(label)), F.col("doc_id")]
    chosen = [rows.where(F.col("label") == value).orderBy(*order).limit(per_class) for value in (0, 1)]
    return docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
