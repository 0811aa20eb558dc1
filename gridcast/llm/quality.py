"""Quality scores from a sparse ensemble of rules over text statistics.

Small boosted trees propose the rules: every path from a root is a conjunction of comparisons. A
logistic regression with an L1 penalty keeps the few that matter, and the result is one Spark column
expression over the statistics.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from gridcast.llm.labelled import MissingClass, fold, known_share, labelled_sample
from gridcast.llm.tables import stored
from gridcast.llm.text import text_slices, word_hashes, word_spans

SAMPLE_PER_CLASS = 5000
TREES, DEPTH = 20, 3
PENALTY = 0.002
STATISTICS = ("log_words", "word_length", "upper", "digits", "punctuation", "symbols", "bars", "not_ascii",
              "distinct_words", "top_word", "repeated_pairs", "line_words", "sentence_ends")

_CLASSES = np.zeros((256, 7), dtype=bool)
_CLASSES[65:91, 0] = True
_CLASSES[48:58, 1] = True
_CLASSES[list(b".,;:!?'\"()-"), 2] = True
_CLASSES[list(b"#$%&*@^~<>{}[]\\/=+_"), 3] = True
_CLASSES[ord("|"), 4] = True
_CLASSES[128:, 5] = True
_CLASSES[list(b".!?"), 6] = True


def _statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of STATISTICS per text; all zero for a text without words."""
    out = np.zeros((len(offsets) - 1, len(STATISTICS)))
    starts, ends, first = word_spans(data, offsets)
    hashes = word_hashes(data, starts, ends)
    lines = np.r_[0, np.cumsum(data == 10)]
    counts = np.array([np.r_[0, np.cumsum(_CLASSES[:, c][data])][offsets] for c in range(7)]) if len(data) else None
    for i in np.flatnonzero(first[1:] > first[:-1]).tolist():
        a, b, size = first[i], first[i + 1], offsets[i + 1] - offsets[i]
        words = np.sort(hashes[a:b])
        runs = np.diff(np.flatnonzero(np.r_[True, words[1:] != words[:-1], True]))
        n = b - a
        upper, digits, punctuation, symbols, bars, foreign, stops = (counts[:, i + 1] - counts[:, i]) / size
        out[i] = (math.log1p(n), (ends[a:b] - starts[a:b]).mean(), upper, digits, punctuation, symbols, bars, foreign,
                  len(runs) / n, runs.max() / n, (hashes[a + 1:b] == hashes[a:b - 1]).mean() if n > 1 else 0.0,
                  math.log1p(n / (1 + lines[offsets[i + 1]] - lines[offsets[i]])), stops * size / n)
    return out


def with_statistics(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns `keep` of every row and the statistics of its whole text; a null text counts as empty."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_statistics(data, offsets) for _, _, data, offsets in text_slices(batch.column(len(keep)))]
            table = np.concatenate([np.zeros((0, len(STATISTICS))), *parts])
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], *(pa.array(c) for c in table.T.copy())],
                                             names=[*keep, *STATISTICS])

    rows = docs.select(*keep, F.col(text).alias("_text"))
    schema = StructType([*docs.select(*keep).schema, *(StructField(name, DoubleType()) for name in STATISTICS)])
    return rows.mapInArrow(measure, schema)


@dataclass(frozen=True)
class Rule:
    """A conjunction of (statistic, is above, threshold) with its weight."""
    conditions: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def holds(self) -> Column:
        return reduce(Column.__and__, [F.col(s) > t if above else F.col(s) <= t for s, above, t in self.conditions])

    def __str__(self) -> str:
        return f"{self.weight:+.3f} if " + " and ".join(f"{s} {'>' if above else '<='} {t:.4g}" for s, above, t in self.conditions)


@dataclass(frozen=True)
class RuleEnsemble:
    rules: tuple[Rule, ...]
    base: float

    def score(self) -> Column:
        total = reduce(Column.__add__, [F.when(r.holds(), F.lit(r.weight)).otherwise(F.lit(0.0)) for r in self.rules],
                       F.lit(self.base))
        return 1 / (1 + F.exp(-total))


def _paths(node, path: tuple = ()) -> Iterator[tuple]:
    """Every non-empty path from the root of an MLlib tree to a node below it."""
    if path:
        yield path
    if node.subtreeDepth():
        split = node.split()
        name, threshold = STATISTICS[split.featureIndex()], float(split.threshold())
        yield from _paths(node.leftChild(), (*path, (name, False, threshold)))
        yield from _paths(node.rightChild(), (*path, (name, True, threshold)))


def fit_rules(sample: DataFrame) -> RuleEnsemble:
    """Fits an ensemble on rows of statistics with a `label` of 0 or 1."""
    rows = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(sample)
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.2, subsamplingRate=0.7, seed=3,
                          minInstancesPerNode=5).fit(rows.withColumn("label", F.col("label").cast("double")))
    rules = sorted({p for tree in trees.trees for p in _paths(tree._java_obj.rootNode())})
    if not rules:
        share = sample.agg(F.avg("label")).first()[0]
        return RuleEnsemble((), math.log((share + 1e-6) / (1 - share + 1e-6)))
    held = sample.select(F.col("label").cast("double").alias("label"), F.array(
        *(Rule(p).holds().cast("double") for p in rules)).alias("held"))
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=200).fit(
        stored(held.select("label", array_to_vector("held").alias("features")), "rule-table"))
    kept = tuple(Rule(p, float(w)) for p, w in zip(rules, fitted.coefficients.toArray(), strict=True) if w)
    return RuleEnsemble(kept, float(fitted.intercept))


def quality_rules(docs: DataFrame, labels: DataFrame, usable: Column, per_class: int = SAMPLE_PER_CLASS) -> RuleEnsemble:
    """Fits an ensemble on at most `per_class` good and as many poor documents among the usable labels."""
    sample = stored(with_statistics(labelled_sample(docs, labels, "quality", usable, per_class), ["label"]), "quality-sample")
    if sample.agg(F.countDistinct("label")).first()[0] < 2:
        raise MissingClass("the labels name no good or no poor document to learn from")
    return fit_rules(sample)


def quality_scores(docs: DataFrame, rules: RuleEnsemble, keep: list[str]) -> DataFrame:
    """`keep`, the statistics and `quality` (0 to 1) of every document. Null texts count as empty."""
    return with_statistics(docs, keep).withColumn("quality", rules.score())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, learned from the labels of two of three folds.

    If those labels do not name documents of both classes, every score is the share of good ones among them.
    """
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    try:
        scored = quality_scores(docs, quality_rules(docs, labels, fold(3) != 1), ["doc_id"])
    except MissingClass:
        scored = docs.select("doc_id", F.lit(known_share(labels, "quality", fold(3) != 1)).alias("quality"))
    return scored.select(
        "doc_id", (fold(3) == 1).alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= 0.5).cast("int").alias("predicted"))
