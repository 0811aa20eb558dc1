"""Removal of passages that repeat from earlier documents, found with suffix arrays.

A passage is any string of 50 bytes. All places where a passage could start, the suffixes of the corpus, are
dealt to shards by the smallest hash among the passage's 20-byte strings. Equal passages have the same
smallest hash and so meet in one shard, and neighbouring starts mostly share it, so they travel as one piece of
text. A first pass finds the hashes that occur in several documents, and only pieces with those travel at all.
Each shard then sorts its suffixes by a difference cover:

1. Suffixes at two of every three positions are sorted by triples of short words, and equal triples get one name.
2. Triples of names are sorted and named in turn, until a name stands for at least 50 bytes.
3. A suffix at one of the other positions is its first byte and a named suffix, which places it among the named ones.

In the sorted order equal passages are neighbours, so comparing neighbours finds every repeat exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.frequent import frequent_hashes, pack, unpack
from gridcast.llm.text import mix64, text_slices

PASSAGE = 50
MARK = 20                   # bytes of the strings whose smallest hash chooses the shard
SHARD_BYTES = 12 << 20
RUN_BYTES = 2 << 20         # of text that a task handles at once
SENT_BYTES = 8 << 20        # of text whose pieces a task gathers before it sends them, a row for each shard
SAMPLED_DOCUMENTS = 10_000
CROWDED_SHARE = 0.01        # of the sampled documents
WORD = 6                    # bytes that the sort of the suffixes takes as one letter; a multiple of 3
_ODD = np.random.default_rng(50).integers(0, 2**63, 3, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PASSAGE_WORDS = (*range(0, PASSAGE - 8, 8), PASSAGE - 8)      # where eight bytes start that cover a passage
_RUNS = "doc_id long, digest long, begin int, end int"


def eight_bytes(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one big-endian number; zeros follow the text."""
    out = np.r_[text, np.zeros(8, np.uint8)].astype(np.uint64)
    for width in (1, 2, 4):
        out[:-width] = out[:-width] << np.uint64(8 * width) | out[width:]
    return out[:len(text)]


# ---- suffix arrays

def names(*columns: np.ndarray) -> np.ndarray:
    """Numbers for tuples, given column by column: equal for equal tuples and rising with them."""
    key, used = np.zeros(len(columns[0]), np.uint64), 0
    for column in columns:
        width = int(column.max(initial=0)).bit_length()
        if used + width > 64:
            key = np.unique(key, return_inverse=True)[1].astype(np.uint64)
            used = int(key.max()).bit_length()
        key = key << np.uint64(width) | column
        used += width
    return np.unique(key, return_inverse=True)[1].astype(np.uint64)


def suffix_order(text: np.ndarray, starts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """`starts` in an order in which suffixes of `text` with the same first 50 bytes stand together.

    It is the order of the suffixes' first 54 bytes or more. `words` are the `eight_bytes` of the text.
    """
    size = len(text)
    covered = np.flatnonzero(np.arange(size) % 3)             # the positions 1 and 2 of every 3
    name = np.zeros(size + 3 * PASSAGE, np.uint64)
    name[covered] = names(words[covered] >> np.uint64(8 * (8 - WORD)))
    reach = WORD
    while reach < PASSAGE:                                    # reach is a multiple of 3: covered positions lead to covered ones
        if 3 * reach >= PASSAGE:                              # the last names are only needed at the starts and after them
            needed = np.zeros(size + 2, dtype=bool)
            needed[starts] = needed[starts + 1] = needed[starts + 2] = True
            covered = covered[needed[covered]]
        name[covered] = names(name[covered], name[covered + reach], name[covered + 2 * reach])
        reach *= 3
    one, two, other = (starts[starts % 3 == r] for r in (1, 2, 0))
    letter = np.r_[text, np.zeros(2, np.uint8)].astype(np.uint64)

    def after_one(at: np.ndarray) -> np.ndarray:
        return letter[at] << np.uint64(32) | name[at + 1]

    def after_two(at: np.ndarray) -> np.ndarray:
        return letter[at] << np.uint64(40) | letter[at + 1] << np.uint64(32) | name[at + 2]

    named = np.r_[one, two]
    named = named[np.argsort(name[named], kind="stable")]
    other = other[np.argsort(after_one(other), kind="stable")]
    before = (np.searchsorted(np.sort(after_one(one)), after_one(other))
              + np.searchsorted(np.sort(after_two(two)), after_two(other)))
    return np.insert(named, before, other)


# ---- shards

def pieces(data: np.ndarray, offsets: np.ndarray,
           crowded: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, first, end, mark): runs of passage starts first to end - 1 with the same smallest hash, the mark.

    Starts whose mark is in `crowded` stand alone, with the hash of their whole passage as mark.
    """
    starts = len(data) - PASSAGE + 1
    if starts <= 0:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.uint64)
    words, count, low = eight_bytes(data), len(data) - MARK + 1, np.uint64(0)
    for odd, at in zip(_ODD, (0, 8, MARK - 8), strict=True):
        low = low + words[at:at + count] * odd
    low, width, wanted = mix64(low), 1, PASSAGE - MARK + 1
    while width < wanted:                                     # low[i] is the smallest hash of `width` strings from i on
        step = min(width, wanted - width)
        low, width = np.minimum(low[:-step], low[step:]), width + step
    first = np.unique(np.r_[0, np.flatnonzero(low[1:] != low[:-1]) + 1, offsets[:-1]])
    first = first[first < starts]
    text = np.searchsorted(offsets, first, "right") - 1
    end = np.minimum(np.r_[first[1:], starts], offsets[text + 1] - PASSAGE + 1)
    mark = low[np.minimum(first, len(low) - 1)]
    kept, alone = end > first, np.isin(mark, crowded)
    split, kept = kept & alone, kept & ~alone
    single = _spans(first[split], (end - first)[split])
    whole = np.zeros(len(single), np.uint64)
    for at in _PASSAGE_WORDS:
        whole = mix64(whole + words[single + at])
    return (np.r_[text[kept], np.searchsorted(offsets, single, "right") - 1], np.r_[first[kept], single],
            np.r_[end[kept], single + 1], np.r_[mark[kept], whole])


def _spans(begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The positions begin, begin + 1, ... of every span, one span after the other."""
    total = np.cumsum(length)
    return np.repeat(begin - total + length, length) + np.arange(total[-1] if len(total) else 0)


def _whole_repeats(data: np.ndarray, docs: np.ndarray, first: np.ndarray, length: np.ndarray,
                   marks: np.ndarray) -> np.ndarray:
    """Which pieces equal, as a whole, one of an earlier document among those at hand.

    They need no place in a suffix array. So a frequent passage reaches the shards once for each run of texts, and
    their suffix arrays once, not once for each document.
    """
    order = np.lexsort((docs, length, marks))
    a, b = order[:-1], order[1:]
    alike = np.flatnonzero((marks[a] == marks[b]) & (length[a] == length[b]))
    a, b = a[alike], b[alike]
    if not len(a):
        return np.zeros(len(first), dtype=bool)
    differs = data[_spans(first[a], length[a])] != data[_spans(first[b], length[b])]
    same = ~np.logical_or.reduceat(differs, np.cumsum(length[a]) - length[a])
    group = np.ones(len(first), dtype=bool)                   # in `order`: whether a new text of a piece begins
    group[alike[same] + 1] = False
    least = docs[order][np.maximum.accumulate(np.where(group, np.arange(len(first)), 0))]
    repeated = np.zeros(len(first), dtype=bool)
    repeated[order] = docs[order] > least
    return repeated


_NUMBERS = ("doc_id", "digest", "begin", "starts", "mark")


def _joined(known: np.ndarray, text: np.ndarray, first: np.ndarray, end: np.ndarray, marks: np.ndarray) -> tuple:
    """(text, first, end, mark, known) with neighbouring pieces known to repeat as one, however many there are."""
    order = np.flatnonzero(known)
    order = order[np.argsort(first[order])]
    opens = np.flatnonzero(np.r_[True, (first[order][1:] != end[order][:-1]) | (text[order][1:] != text[order][:-1])][:len(order)])
    closes = np.r_[opens[1:], len(order)][:len(opens)] - 1
    begin, last, fresh = order[opens], order[closes], ~known
    return (np.r_[text[fresh], text[begin]], np.r_[first[fresh], first[begin]], np.r_[end[fresh], end[last]],
            np.r_[marks[fresh], marks[begin]], np.arange(fresh.sum() + len(begin)) >= fresh.sum())


def _packed(runs: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """One row for each shard with its pieces of these runs of text, which come as in `_deal`."""
    bases = np.cumsum([0, *(len(data) for data, *_ in runs)])
    data = np.concatenate([run[0] for run in runs])
    first = np.concatenate([run[1] + base for run, base in zip(runs, bases, strict=False)])
    starts, shard, known, docs, digest, at, marks = (np.concatenate(c) for c in list(zip(*runs, strict=True))[2:])
    length = starts + PASSAGE - 1
    order = np.lexsort((known, shard))
    cuts = np.flatnonzero(np.diff(shard[order] * 2 + known[order], prepend=-1))
    parts = np.split(order, cuts[1:])
    return pa.record_batch({
        "shard": shard[order][cuts],
        "known": known[order][cuts],
        "pieces": [len(p) for p in parts],
        **{name: [pack(v[p]) for p in parts] for name, v in zip(_NUMBERS, (docs, digest, at, starts, marks), strict=True)},
        "letters": [b"" if known[p[0]] else pa.compress(
            data[_spans(first[p], length[p])].tobytes(), "zstd", asbytes=True) for p in parts]})


def _deal(shards: int, crowded: np.ndarray, shared: Broadcast):
    """Cuts texts into pieces and packs those of each shard; pieces known to repeat become runs at once.

    There are more shards the more text there is, so pieces are gathered first: small rows for every run of text
    would be as many as the square of the text's size.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            ids, digests = (batch[c].to_numpy(zero_copy_only=False) for c in ("doc_id", "digest"))
            for start, _, data, offsets in text_slices(batch["text"], RUN_BYTES):
                found = pieces(data, offsets, crowded)
                text, first, end, marks = (column[shared.value.may_hold(found[3])] for column in found)
                if not len(text):
                    continue
                known = _whole_repeats(data, ids[start + text], first, end - first + PASSAGE - 1, marks)
                text, first, end, marks, known = _joined(known, text, first, end, marks)
                # Runs already known pass through any shard, so those at hand take the same.
                shard = (np.where(known, marks[0], marks) % np.uint64(shards)).astype(np.int64)
                waiting.append((data, first, end - first, shard, known, ids[start + text], digests[start + text],
                                first - offsets[text], marks >> np.uint64(32)))
                size += len(data)
                if size >= SENT_BYTES:
                    yield _packed(waiting)
                    waiting, size = [], 0
        if waiting:
            yield _packed(waiting)
    return deal


def repeated_starts(letters: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, repeated) of all passage starts in pieces of text that follow one another in `letters`.

    Piece i belongs to document docs[i] and holds `starts[i]` passage starts. A passage is repeated if a smaller
    document has it too.
    """
    length = starts + PASSAGE - 1
    at = _spans(np.cumsum(length) - length, starts)
    words = eight_bytes(letters)
    order = np.argsort(at)[:0] if not len(at) else suffix_order(letters, at, words)
    same = np.ones(max(len(order) - 1, 0), dtype=bool)
    for step in _PASSAGE_WORDS:
        column = words[order + step]
        same &= column[1:] == column[:-1]
    owner = np.zeros(len(letters), np.int64)
    owner[at] = np.repeat(docs, starts)
    owner = owner[order]
    group = np.flatnonzero(np.r_[True, ~same])[:len(order)]
    least = np.repeat(np.minimum.reduceat(owner, group), np.diff(np.r_[group, len(order)])) if len(order) else owner
    repeated = np.zeros(len(letters), dtype=bool)
    repeated[order] = owner > least
    return at, repeated[at]


def _sort_shard(table: pa.Table) -> pa.Table:
    """The repeated runs of one shard."""
    def numbers(rows: pa.Table) -> list[np.ndarray]:
        return [np.concatenate([np.zeros(0, np.int64), *map(unpack, rows[name].to_pylist(), rows["pieces"].to_pylist())])
                for name in _NUMBERS]

    ids, digest, begin, starts, _ = numbers(table.filter(table["known"]))
    out = [(ids, digest, begin, begin + starts + PASSAGE - 1)]
    table = table.filter(pc.invert(table["known"]))
    ids, digest, begin, starts, marks = numbers(table)
    if len(ids):
        ends = np.cumsum(table["pieces"].to_numpy())
        sizes = np.add.reduceat(starts + PASSAGE - 1, np.r_[0, ends[:-1]]).tolist()
        letters = np.concatenate([np.frombuffer(pa.decompress(t, n, "zstd", asbytes=True), np.uint8)
                                  for t, n in zip(table["letters"].to_pylist(), sizes, strict=True)])
        # Only marks of several documents can hold repeated passages.
        order = np.argsort(marks)
        group = np.flatnonzero(np.r_[True, np.diff(marks[order]) != 0])
        several = np.minimum.reduceat(ids[order], group) != np.maximum.reduceat(ids[order], group)
        kept = np.sort(order[np.repeat(several, np.diff(np.r_[group, len(order)]))])
        length = starts + PASSAGE - 1
        first = (np.cumsum(length) - length)[kept]
        whole = _whole_repeats(letters, ids[kept], first, length[kept], marks[kept])
        again, kept = kept[whole], kept[~whole]
        out.append((ids[again], digest[again], begin[again], begin[again] + length[again]))
        letters = letters[_spans(first[~whole], length[kept])]
        ids, digest, begin, starts = ids[kept], digest[kept], begin[kept], starts[kept]
        _, repeated = repeated_starts(letters, ids, starts)
        piece = np.repeat(np.arange(len(ids)), starts)
        step = np.flatnonzero(np.diff(np.where(repeated, piece, -1), prepend=-1, append=-1))
        place = np.arange(len(piece)) - np.repeat(np.cumsum(starts) - starts, starts)
        opens = step[:-1][repeated[step[:-1]]] if len(step) else step
        closes = step[1:][repeated[step[:-1]]] - 1 if len(step) else step
        p = piece[opens]
        out.append((ids[p], digest[p], begin[p] + place[opens], begin[p] + place[closes] + PASSAGE))
    return pa.table({name: np.concatenate([o[i] for o in out]).astype(kind) for i, (name, kind) in enumerate(
        [("doc_id", "i8"), ("digest", "i8"), ("begin", "i4"), ("end", "i4")])})


def _marks_by_text(data: np.ndarray, offsets: np.ndarray, crowded: np.ndarray) -> np.ndarray:
    """The marks of all pieces, each once for every text that has it."""
    text, _, _, marks = pieces(data, offsets, crowded)
    order = np.lexsort((text, marks))
    text, marks = text[order], marks[order]
    return marks[np.r_[True, (marks[1:] != marks[:-1]) | (text[1:] != text[:-1])]] if len(marks) else marks


def crowded_marks(docs: DataFrame) -> np.ndarray:
    """Marks that many documents share, by a sample of the documents.

    They only decide how passages are dealt to shards, so that no shard grows with the most frequent string.
    """
    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch["text"], RUN_BYTES):
                yield pa.record_batch({"mark": _marks_by_text(data, offsets, np.zeros(0, np.uint64)).view(np.int64)})

    rows = docs.count()
    sampled = docs.select("text").sample(min(1.0, SAMPLED_DOCUMENTS / max(rows, 1)), seed=1)
    often = max(2, int(min(rows, SAMPLED_DOCUMENTS) * CROWDED_SHARE))
    found = sampled.mapInArrow(marks, "mark long").groupBy("mark").count().where(F.col("count") > often)
    return np.sort(np.array([r.mark for r in found.collect()], np.int64).view(np.uint64))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, digest, begin, end): byte ranges of the texts that repeat passages of documents with smaller ids.

    `docs` has the columns doc_id, digest and text. The ranges of a document may overlap.
    """
    docs = docs.where(f"doc_id is not null and octet_length(text) >= {PASSAGE}")
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    crowded = crowded_marks(docs)

    def marks(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, _, data, offsets in text_slices(batch["text"], RUN_BYTES):
            yield _marks_by_text(data, offsets, crowded)

    expected = 1 + size // 16                                 # a mark serves about 16 starts
    shared = frequent_hashes(docs.select("text"), marks, 2, 1 << max(3, (expected >> 20).bit_length()),
                             1 << max(16, (4 * expected).bit_length()))
    shards = 1 + 4 * size // SHARD_BYTES                      # pieces overlap, which makes about four bytes of one
    packed = docs.mapInArrow(_deal(shards, crowded, docs.sparkSession.sparkContext.broadcast(shared)), "shard long, known boolean, pieces long, " + ", ".join(
        f"{name} binary" for name in (*_NUMBERS, "letters")))
    return packed.groupBy("shard").applyInArrow(_sort_shard, _RUNS)


# ---- removal

_REMOVED = {"doc_id": "long", "text": "binary", "n_bytes": "long", "n_removed": "long", "n_spans": "long",
            "kept_sha256": "string"}


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, text, runs in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "runs")), strict=True):
            data, at, spans, kept = (text or "").encode(), 0, 0, []
            for begin, end in sorted((r["begin"], r["end"]) for r in runs or []):
                if begin > at or not spans:
                    kept.append(data[at:begin])
                    spans += 1
                at = max(at, end)
            left = b"".join([*kept, data[at:]])
            rows.append((doc, left, len(data), len(data) - len(left), spans, hashlib.sha256(left).hexdigest()))
        if rows:
            yield pa.record_batch(dict(zip(_REMOVED, map(list, zip(*rows, strict=True)), strict=True)))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Removes each byte that lies in a 50-byte string which also starts in a document of a smaller id.

    Returns (doc_id, text, n_bytes, n_removed, n_spans, kept_sha256), one row for each document: what is left of
    its UTF-8 text as bytes, since a cut can fall within a character, the bytes it had and lost, the number of
    gaps, and the digest of what is left. Null texts read as empty. Documents without an id lose nothing, and
    rows that share an id do not count as earlier than each other.
    """
    shared_ids = not docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty()
    digest = F.xxhash64("text") if shared_ids else F.lit(0).cast("long")
    docs = docs.select("doc_id", "text", digest.alias("digest"))
    runs = (repeated_runs(docs).groupBy("doc_id", "digest")
            .agg(F.collect_list(F.struct("begin", "end")).alias("runs")))
    return docs.join(runs, ["doc_id", "digest"], "left").select("doc_id", "text", "runs").mapInArrow(
        _remove, ", ".join(f"{name} {kind}" for name, kind in _REMOVED.items()))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What each document of the table `documents` loses to passages of earlier documents."""
    return remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet")).drop("text")
