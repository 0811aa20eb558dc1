"""Removal of repeated passages against a search through all 50-byte strings."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest

from gridcast.llm import passages
from gridcast.llm.frequent import HashTable, frequent_hashes


def plain(rows):
    """What each row loses, by its position in `rows`."""
    texts = [(i, (t or "").encode()) for i, t in rows]
    first = {}
    for i, t in texts:
        for k in range(len(t) - 49):
            if i is not None:
                first[t[k:k + 50]] = min(i, first.get(t[k:k + 50], i))
    out = []
    for i, t in texts:
        gone = np.zeros(len(t) + 1, dtype=bool)
        for k in range(len(t) - 49):
            if i is not None and first[t[k:k + 50]] < i:
                gone[k:k + 50] = True
        left = bytes(b for b, g in zip(t, gone, strict=False) if not g)
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        out.append((i, left, len(t), len(t) - len(left), spans, hashlib.sha256(left).hexdigest()))
    return out


def in_order(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))


def invented_rows():
    rng = np.random.default_rng(9)
    words = ["the", "cat", "élan", "of", "stone", "A", "a", "walks", "日本"]
    shared = [" ".join(rng.choice(words, 40)) for _ in range(6)] + ["ab" * 300, "x" * 400, "Common line, in many documents. " * 2]
    rows = []
    for i in range(60):
        parts = [" ".join(rng.choice(words, rng.integers(0, 12))) if rng.random() < .6 else
                 shared[rng.integers(len(shared))][rng.integers(0, 30):] for _ in range(rng.integers(1, 6))]
        rows.append((int(rng.integers(-5, 200)), "\n".join(parts)))     # some ids occur twice
    return rows + [(300, None), (301, ""), (None, shared[0]), (None, shared[0]), (302, shared[0][:49]), (303, shared[0][:50]),
                   (304, shared[0] + "!"), (305, "long " + " ".join(rng.choice(words, 20_000)))]


@pytest.mark.parametrize("shard_bytes", [passages.SHARD_BYTES, 3000])
def test_removed_passages_equal_a_plain_search(spark, make_docs, monkeypatch, shard_bytes):
    monkeypatch.setattr(passages, "SHARD_BYTES", shard_bytes)
    rows = invented_rows()
    got = passages.remove_repeated_passages(make_docs(rows).repartition(4)).collect()
    assert in_order((r[0], bytes(r[1]), *r[2:]) for r in got) == in_order(plain(rows))


def test_no_documents_and_only_short_ones(make_docs):
    assert passages.remove_repeated_passages(make_docs([])).count() == 0
    got = passages.remove_repeated_passages(make_docs([(1, "short"), (2, "short"), (3, None)])).collect()
    assert [(r.doc_id, r.n_bytes, r.n_removed) for r in sorted(got)] == [(1, 5, 0), (2, 5, 0), (3, 0, 0)]


def test_crowded_marks_are_split(make_docs):
    rng = np.random.default_rng(2)
    line = "This sentence stands in every one of the documents of this test. "
    rows = [(i, f"{rng.bytes(30).hex()} {line}{rng.bytes(30).hex()}") for i in range(300)]
    docs = make_docs(rows).selectExpr("doc_id", "text", "0L as digest")
    crowded = passages.crowded_marks(docs)
    assert 0 < len(crowded) < 40
    data = np.frombuffer(rows[0][1].encode(), np.uint8)
    _, first, end, mark = passages.pieces(data, np.array([0, len(data)]), crowded)
    assert sorted(np.concatenate([np.arange(a, b) for a, b in zip(first, end, strict=True)])) == list(range(len(data) - 49))
    assert not np.isin(mark, crowded).any()
    got = passages.remove_repeated_passages(docs).collect()
    assert in_order((r[0], bytes(r[1]), *r[2:]) for r in got) == in_order(plain(rows))


def test_suffixes_with_equal_beginnings_stand_together():
    rng = np.random.default_rng(1)
    for letters in (1, 2, 4):
        text = np.r_[rng.integers(97, 97 + letters, 500), np.full(60, 97 + letters)].astype(np.uint8)
        starts = np.sort(rng.choice(500, 300, replace=False))
        order = passages.suffix_order(text, starts, passages.eight_bytes(text))
        assert sorted(order) == starts.tolist()
        prefixes = [text[i:i + 50].tobytes() for i in order]
        assert prefixes == sorted(prefixes)


def test_shards_get_few_rows_however_many_runs_of_text_there_are(spark, monkeypatch):
    monkeypatch.setattr(passages, "RUN_BYTES", 2000)
    rng = np.random.default_rng(3)
    texts = [rng.bytes(500).hex() for _ in range(200)]
    everything = HashTable(np.full(64, 255, np.uint8))
    deal = passages._deal(20, np.zeros(0, np.uint64), spark.sparkContext.broadcast(everything))
    batch = pa.record_batch({"doc_id": range(200), "digest": [0] * 200, "text": texts})
    sent = list(deal(iter([batch, batch])))
    assert sum(b.num_rows for b in sent) <= 2 * 20
    assert sum(sum(b["pieces"].to_pylist()) for b in sent) > 10_000


def test_frequent_hashes_are_found_by_all_partitions_at_once(spark, make_docs):
    spark.sparkContext.setJobGroup("frequent", "frequent")
    try:
        docs = make_docs([(i, "ab"[i % 2]) for i in range(40)]).select("text")
        table = frequent_hashes(docs, lambda batch: iter([np.array([5 << 60, 1 << 62], np.uint64)]), 2, 32, 1 << 10)
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("frequent")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert table.may_hold(np.array([5 << 60, 1 << 62, 1 << 63], np.uint64)).tolist() == [True, True, False]
    assert len(jobs) < 8
