"""Set phrases of a corpus: word sequences that are far more frequent than their parts suggest.

A frequency threshold makes most word sequences irrelevant, but only their counts over the whole corpus
tell which. A first pass sends hashes of all sequences, without text, to hash partitions. Each
partition keeps a Misra-Gries summary: a bounded set of counters that cannot lose a sequence whose
count reaches the threshold. A second pass counts the text of the surviving sequences exactly: tasks send
their counts to hash partitions too, in one row for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm.frequent import frequent_hashes
from gridcast.llm.tables import stored
from gridcast.llm.text import mix64, text_slices, word_hashes

LONGEST = 5
THRESHOLD = 100
COUNTERS = 1 << 17           # of one hash partition, when its share of the sequences is average
HELD_COUNTS = 1 << 20        # phrases with their text that a task holds
SENT_BUCKETS = 1 << 6         # that leave a task in one batch
_COUNTED = ["lang", "phrase", "words", "a"]

_WORD, _BLANK, _BREAK = 0, 1, 2
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[[0x20, 0x09]] = _BLANK
_KIND[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_PLACE = np.random.default_rng(13).integers(0, 2**63, LONGEST + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Sequences:
    """The words of a run of texts and the hashes of all sequences of up to five words within a piece."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray) -> None:
        data = np.insert(data, offsets[1:], 0x0A)    # a line break ends every text
        kind = _KIND[data]
        edges = np.flatnonzero(np.diff(kind == _WORD, prepend=False))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.piece = np.cumsum(kind == _BREAK, dtype=np.int32)[self.starts]
        self.text = np.searchsorted(offsets[1:] + np.arange(1, len(offsets)), self.starts, "right")
        self.hashes = word_hashes(data, self.starts, self.ends)
        self.languages = languages.astype(np.uint64)[self.text] * _PLACE[LONGEST]
        taken = kind == _WORD
        taken[self.ends] = True
        self.spelled = np.where(kind == _WORD, _LOWER[data], 0x20).astype(np.uint8)[taken]   # one blank after each word
        self.spelled_ends = np.cumsum(self.ends - self.starts + 1) - 1

    def __iter__(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(words, first word of each sequence, hash of each sequence) for every length."""
        rolled = self.languages
        for words in range(1, LONGEST + 1):
            count = len(self.starts) - words + 1
            if count <= 0:
                return
            rolled = rolled[:count] + self.hashes[words - 1:] * _PLACE[words - 1]
            first = np.flatnonzero(self.piece[:count] == self.piece[words - 1:])
            yield words, first, mix64(rolled[first])

    def spell(self, first: np.ndarray, words: np.ndarray) -> pa.Array:
        """The lower-case text of sequences, words joined by blanks."""
        begin = np.where(first > 0, self.spelled_ends[first - 1] + 1, 0)
        length = self.spelled_ends[first + words - 1] - begin
        ends = np.cumsum(length)
        letters = self.spelled[np.repeat(begin - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)]
        return pa.Array.from_buffers(pa.large_string(), len(first), [
            None, pa.py_buffer(np.r_[0, ends].astype(np.int64)), pa.py_buffer(letters)])


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[int, Sequences]]:
    languages = batch["language_key"].to_numpy(zero_copy_only=False)
    for first, end, data, offsets in text_slices(batch["text"], 4 << 20):
        yield first, Sequences(data, offsets, languages[first:end])


def _added(tables: list[pa.Table]) -> pa.Table:
    keys = ["bucket", "lang", "phrase", "words"]
    sums = pa.concat_tables(tables).group_by(keys).aggregate([("a", "sum")])
    return sums.rename_columns({"a_sum": "a"}).select([*keys, "a"])


def _by_bucket(counts: pa.Table) -> Iterator[pa.RecordBatch]:
    """One row for each bucket, with its counts as lists."""
    counts = counts.sort_by("bucket").combine_chunks()
    buckets = counts["bucket"].to_numpy()
    cuts = np.flatnonzero(np.diff(buckets, prepend=-1))
    ends = pa.array(np.r_[cuts, len(buckets)], pa.int32())
    lists = {c: pa.ListArray.from_arrays(ends, counts[c].combine_chunks()) for c in _COUNTED}
    yield from pa.table({"bucket": buckets[cuts], **lists}).to_batches(SENT_BUCKETS)


def phrase_counts(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """(lang, phrase, words, a): how often each sequence of one to five words occurs, if at least `threshold` times.

    A row of no words holds the number of all words of a language. See `set_phrases` for what a word is.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.select("lang", "text", F.xxhash64("lang").alias("language_key"))
    size = docs.agg(F.sum(F.octet_length("text").cast("long") + 1)).first()[0] or 0
    sequences = LONGEST * size // 2                                   # more than there can be
    partitions = 1 << max(3, (sequences // threshold // COUNTERS).bit_length())

    def hashes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, run in _runs(batch):
            yield np.concatenate([np.zeros(0, np.uint64), *(h for _, _, h in run)])

    frequent = frequent_hashes(docs.select("text", "language_key"), hashes, threshold, partitions,
                               1 << max(16, (2 * sequences // threshold).bit_length()), COUNTERS)
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def found(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        langs = batch["lang"].cast(pa.string())
        for begin, run in _runs(batch):
            hashes, firsts, words = [], [], []
            for length, first, h in run:
                kept = np.flatnonzero(shared.value.may_hold(h))
                hashes.append(h[kept])
                firsts.append(first[kept])
                words.append(np.full(len(kept), length))
            if not hashes:
                continue
            distinct, at, counts = np.unique(np.concatenate(hashes), return_index=True, return_counts=True)
            first, length = np.concatenate(firsts)[at], np.concatenate(words)[at]
            yield pa.table({"bucket": (distinct & last_bucket).astype(np.int32),
                            "lang": langs.take(pa.array(begin + run.text[first])),
                            "phrase": run.spell(first, length).cast(pa.string()),
                            "words": length.astype(np.int32), "a": counts.astype(np.int64)})
            of_text = np.bincount(run.text)
            held = np.flatnonzero(of_text)
            yield pa.table({"bucket": np.zeros(len(held), np.int32), "lang": langs.take(pa.array(begin + held)),
                            "phrase": pa.array([""] * len(held)), "words": np.zeros(len(held), np.int32),
                            "a": of_text[held].astype(np.int64)})

    last_bucket = np.uint64(partitions - 1)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds up the counts of a task before they leave it, as far as memory allows, in one row for each bucket."""
        waiting, rows = [], 0
        for batch in batches:
            for table in found(batch):
                waiting.append(table)
                rows += len(table)
                if rows > HELD_COUNTS:
                    waiting = [_added(waiting)]
                    rows = len(waiting[0])
                    if rows > HELD_COUNTS // 2:
                        yield from _by_bucket(waiting[0])
                        waiting, rows = [], 0
        if waiting:
            yield from _by_bucket(_added(waiting))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds up the counts of all tasks. Every phrase lies in one bucket, so these are its counts in the corpus."""
        waiting, rows, kept = [], 0, 0
        for batch in batches:
            sizes = pc.list_value_length(batch["a"]).to_numpy(zero_copy_only=False)
            columns = {"bucket": np.repeat(batch["bucket"].to_numpy(), sizes)}
            waiting.append(pa.table(columns | {c: batch[c].flatten() for c in _COUNTED}))
            rows += len(waiting[-1])
            if rows > max(1 << 16, 2 * kept):
                waiting = [_added(waiting)]
                rows = kept = len(waiting[0])
        if waiting:
            table = _added(waiting)
            enough = pc.or_(pc.equal(table["words"], 0), pc.greater_equal(table["a"], threshold))
            yield from table.filter(enough).select(_COUNTED).to_batches(1 << 14)

    sent = docs.mapInArrow(counted, "bucket int, lang array<string>, phrase array<string>, words array<int>, a array<long>")
    return sent.repartition(partitions, "bucket").mapInArrow(summed, "lang string, phrase string, words int, a long")


def set_phrases(docs: DataFrame, threshold: int = THRESHOLD, per_language: int = 2000) -> DataFrame:
    """The phrases of each language whose words stand together most remarkably.

    Texts are cut at `.,;:!?` and line ends into pieces and those at blanks and tabs into words; A-Z count as
    a-z. A phrase is two to five words in a row within a piece that occur at least `threshold` times (a) in the
    language. Its score compares that with what its two parts l and r, cut where they explain it best, would
    give by chance among n words: 1000 * a * n / (l * r), rounded down. Phrases that only occur inside one
    longer phrase are left out. Returns (lang, rank, phrase, a, l, r, n, score), at most `per_language` of each.

    A null language reads as `und`; null and empty texts hold no words. Repeated rows count each time.
    """
    counts = stored(phrase_counts(docs, threshold), "phrase-counts")
    phrases = counts.where("words > 1")
    inside = (phrases.where("words > 2")
              .select("lang", F.col("a").alias("longer"),
                      F.explode(F.array(F.expr("substring_index(phrase, ' ', words - 1)"),
                                        F.expr("substring_index(phrase, ' ', 1 - words)"))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    free = phrases.join(inside, ["lang", "phrase"], "left").where("longer is null or longer < a")
    cuts = free.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("head"),
                       F.expr("substring_index(phrase, ' ', k - words)").alias("tail"))
    parts = counts.where("words between 1 and 4")
    scored = (cuts.join(parts.select("lang", F.col("phrase").alias("head"), F.col("a").alias("l")), ["lang", "head"])
              .join(parts.select("lang", F.col("phrase").alias("tail"), F.col("a").alias("r")), ["lang", "tail"])
              .join(counts.where("words = 0").select("lang", F.col("a").alias("n")), "lang"))
    score = F.expr("(1000 * cast(a as decimal(17,0)) * cast(n as decimal(17,0))) "
                   "div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def corpus_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 leading set phrases of each language of the table `documents`."""
    return set_phrases(spark.read.parquet(f"{folder}/documents.parquet"))
