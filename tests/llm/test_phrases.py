"""Set phrases against a plain count of all word sequences."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from gridcast.llm import frequent, phrases

SCHEMA = "doc_id long, text string, lang string, a string, words string, phrase string, rank int"


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, "a", "w", None, 0) for i, (t, lang) in enumerate(rows)], SCHEMA)


def plain(rows, threshold, per_language=2000):
    counts, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", text):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in range(1, 6):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= threshold}
        inside = {q[i:i + k] for q, a in frequent.items() for k in range(2, len(q)) for i in range(len(q) - k + 1)
                  if 100 * a >= 100 * f[q[i:i + k]]}
        found = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * n[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, n[lang], -s)
                for rank, (s, a, p, left, right) in enumerate(sorted(found)[:per_language], 1)]
    return sorted(out)


def prose(seed, n):
    rng = np.random.default_rng(seed)
    words = ["the", "The", "of", "a", "ox", "élan", "ÉLAN", "new york", "in  short", "\x00x", "we ", "b\tc"]
    ends = rng.choice([" ", " ", " ", " ", "\t", ". ", ",", "\n", "\r", "\x0b", "?"], n)
    return "".join(w + e for w, e in zip(rng.choice(words, n), ends, strict=True))


ROWS = [(prose(i, 200), ["en", "de", None, "und", ""][i % 5]) for i in range(60)] + [
    (None, "en"), ("", None), (" . ", "fr"), ("once", "fr"), ("a b a b a b a b", "en"), (prose(99, 30_000), "en")]


def test_phrases_equal_a_plain_count(spark):
    got = phrases.set_phrases(table(spark, ROWS).repartition(5), threshold=8)
    assert sorted(map(tuple, got.collect())) == plain(ROWS, 8)
    got = phrases.set_phrases(table(spark, ROWS), threshold=100, per_language=7)
    assert sorted(map(tuple, got.collect())) == plain(ROWS, 100, 7)


def test_few_counters_lose_no_frequent_phrase(spark, monkeypatch):
    monkeypatch.setattr(phrases, "COUNTERS", 300)
    got = phrases.set_phrases(table(spark, ROWS).repartition(9), threshold=20)
    assert sorted(map(tuple, got.collect())) == plain(ROWS, 20)


def test_no_documents_and_no_phrases(spark):
    assert phrases.set_phrases(table(spark, [])).count() == 0
    assert phrases.set_phrases(table(spark, [("a b", "en"), (None, None)])).count() == 0


def test_summary_keeps_all_frequent_values():
    rng = np.random.default_rng(5)
    stream = np.r_[np.repeat(np.arange(30), 50), rng.integers(100, 4000, 4000)].astype(np.int64)
    rng.shuffle(stream)
    for capacity in (10, 120, 5000):     # the first is too small for this stream
        summary = frequent.Summary(50, capacity)
        for part in np.array_split(stream, 40):
            summary.add(*frequent.added_up(part, np.ones(len(part), np.int64)))
        assert set(range(30)) <= set(summary.frequent().tolist())
        assert summary.fallen < 50


def test_a_task_sends_one_row_to_each_bucket():
    rows = [{"bucket": i % 8, "lang": "en", "phrase": f"w{i}", "words": 1, "a": i} for i in range(3000)]
    sent = pa.Table.from_batches(phrases._by_bucket(phrases._added([pa.Table.from_pylist(rows)] * 2))).to_pylist()
    assert [row["bucket"] for row in sent] == list(range(8))
    assert {(row["bucket"], p, a) for row in sent for p, a in zip(row["phrase"], row["a"], strict=True)} == {
        (r["bucket"], r["phrase"], 2 * r["a"]) for r in rows}
