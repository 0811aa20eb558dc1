"""Finds benchmark items inside training documents, with Spark SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm.tables import stored

SHINGLE_WORDS = 5
CONTAINMENT = 0.8


def with_words(rows: DataFrame, text: str) -> DataFrame:
    """Adds `words`: the lower-case words of a text, without empty ones."""
    body = F.trim(F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[\x09-\x0D]", " "))
    return rows.withColumn("words", F.filter(F.split(body, " "), lambda w: w != ""))


def _shingles(make: str) -> Column:
    """`make` of each run of five words; a text of fewer words is one run, and an empty text has none.

    `make` is the start of a SQL call that the words are added to; missing words are null.
    """
    words = [f"try_element_at(words, i + {j + 1})" for j in range(SHINGLE_WORDS)]
    last = f"greatest(size(words) - {SHINGLE_WORDS}, 0)"
    return F.expr(f"if(size(words) = 0, array(), transform(sequence(0, {last}), i -> {make}{', '.join(words)})))")


def hashed_shingles() -> Column:
    return _shingles("xxhash64(")


def exact_shingles() -> Column:
    """The distinct runs as strings, which Spark compares through hash sets. Words hold no blanks, so runs stay apart."""
    return F.array_distinct(_shingles("concat_ws(' ', "))


def item_sketches(items: DataFrame) -> DataFrame:
    """(hash, item_id): the smallest shingle hashes of every item, as many as its size partition needs.

    Partition p holds the items of 2**p to 2**(p+1) - 1 shingles. A document that holds 80% of an item
    lacks at most a fifth of its shingles, so one more than a fifth of the partition's largest size is
    enough for the sketch and the document to share at least one hash. No contaminated document is lost.
    """
    hashes = F.array_distinct(hashed_shingles())
    size = F.size("hashes")
    largest = F.pow(F.lit(2), F.floor(F.log2(size)) + 1) - 1
    keep = F.floor(largest * (1 - CONTAINMENT) + 1e-9).cast("int") + 1
    return items.select("item_id", hashes.alias("hashes")).where(size > 0) \
        .select("item_id", F.explode(F.slice(F.array_sort("hashes"), F.lit(1), keep)).alias("hash"))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document (doc_id, text) and a benchmark item (item_id, text) that it holds.

    A document holds an item if at least 80% of the item's distinct five-word shingles occur in it.
    Candidates share a hash with the item's sketch; their shingles are then compared word by word.
    An item of fewer than five words matches only documents that consist of just that text. Rows
    without an id or words match nothing, and repeated rows give one pair.

    Returns doc_id, item_id, shared_shingles, item_shingles and containment.
    """
    docs = with_words(docs.select("doc_id", "text").where("doc_id is not null"), "text")
    items = stored(with_words(benchmark.select("item_id", "text").where("item_id is not null"), "text")
                   .drop("text").distinct(), "benchmark-items")
    # Stored tables have a known size, by which Spark decides whether to broadcast them.
    sketches = stored(item_sketches(items), "benchmark-sketches")
    hits = docs.select("doc_id", F.explode(hashed_shingles()).alias("hash")).join(sketches, "hash")
    candidates = stored(hits.select("doc_id", "item_id").distinct(), "benchmark-candidates")

    wanted = items.select("item_id", exact_shingles().alias("item"))
    found = docs.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi") \
        .select("doc_id", exact_shingles().alias("document"))
    shared = found.join(candidates, "doc_id").join(wanted, "item_id").select(
        "doc_id", "item_id", F.size(F.array_intersect("item", "document")).alias("shared_shingles"),
        F.size("item").alias("item_shingles"))
    best = Window.partitionBy("doc_id", "item_id").orderBy(F.desc(F.col("shared_shingles") / F.col("item_shingles")))
    return shared.where(F.col("shared_shingles") >= CONTAINMENT * F.col("item_shingles") - 1e-9) \
        .withColumn("place", F.row_number().over(best)).where("place = 1").drop("place") \
        .withColumn("containment", F.col("shared_shingles") / F.col("item_shingles"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return contaminated(*(spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark")))
