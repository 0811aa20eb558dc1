"""Each operator against a plain version, on small tables with nulls, repeats, ties and empty tables."""

import base64
import hashlib
import itertools
import os
import re
import time
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridcast.llm import (components, decontaminate, id_filter, jaccard, knn, packing, pseudonyms, quality, sharding,
                          token_files, toxicity, warc)
from gridcast.llm.text import TokenEncoder

WORDS = [f"{a}{b}" for a in "bcdfglmnprst" for b in ("a", "el", "in", "or", "um")]


def prose(seed, n):
    """Invented text of n words."""
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def shingles(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def encode():
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(token_files.vocabulary_path())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


ODD_TEXTS = [None, "", " ", "a", "Two  spaces\n\n and\ttabs ", "<|endoftext|> it's 12² x　y", prose(1, 3000), prose(2, 40),
             prose(2, 40), "\x00\x1c z"]


def test_encoder_gives_the_ids_of_the_tokenizers_library(encode):
    pieces = [" ", " ", "\n", "\t", "\r", "a", "the", "'s", "12", ".", "é", "\xa0", "\u3000", "\x1c", "\x85", "<|endoftext|>"]
    rng = np.random.default_rng(8)
    texts = ["".join(rng.choice(pieces, rng.integers(0, 15))) for _ in range(5000)]
    for text, ids in zip(texts, TokenEncoder(token_files.vocabulary_path()).encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == encode(text), repr(text)


# --- near duplicates ------------------------------------------------------------------------------

def groups_by_hand(rows):
    sets = {i: shingles(t) for i, t in rows}
    part = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        x, y = sets[a], sets[b]
        if x and y and 100 * len(x & y) >= 80 * len(x | y) and part[a] != part[b]:
            low, high = sorted((part[a], part[b]))
            part = {i: low if p == high else p for i, p in part.items()}
    return {i: (len(sets[i]), part[i]) for i in sets}


def test_similar_documents_equal_all_pairs(make_docs):
    rng, rows = np.random.default_rng(3), []
    for family in range(12):
        base = prose(100 + family, int(rng.integers(3, 120))).split()
        for _ in range(int(rng.integers(1, 9))):
            copy = list(base)
            for at in rng.integers(0, len(copy), int(rng.integers(0, 4))):
                copy[at] = "changed" + str(rng.integers(9))
            rows.append(" ".join(copy))
    rows = list(enumerate(rows + ODD_TEXTS + ["A b", "a B"]))
    found = jaccard.similar_documents(make_docs(rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups_by_hand(rows)


def test_similar_documents_without_ids_or_rows(make_docs):
    rows = [(None, prose(5, 30)), (3, prose(5, 30)), (3, prose(5, 30)), (9, prose(5, 30))]
    found = jaccard.similar_documents(make_docs(rows)).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found if r.doc_id) == [(3, 3), (3, 3), (9, 3)]
    assert [r.component_id for r in found if r.doc_id is None] == [None]
    assert jaccard.similar_documents(make_docs([])).count() == 0


def test_tile_pairs_split_large_tiles(make_docs, monkeypatch):
    """Many texts that share half of their words with each other, in blocks of four rows."""
    monkeypatch.setattr(jaccard, "TILE_ROWS", 4)
    common = prose(7, 60)
    rows = [(i, common + " " + prose(200 + i // 2, 12)) for i in range(24)]
    found = jaccard.similar_documents(make_docs(rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups_by_hand(rows)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


# --- benchmark items ------------------------------------------------------------------------------

def test_contaminated_equals_brute_force(spark, make_docs):
    items = [(1, prose(11, 30)), (2, prose(12, 9)), (3, "two words"), (4, None), (None, prose(13, 20)), (2, prose(12, 9)),
             (5, ""), (6, prose(14, 70))]
    edited = prose(14, 70).split()
    edited[35] = "other"
    rows = [(1, prose(21, 4000) + " " + prose(11, 30).upper() + "\n" + prose(22, 50)), (2, prose(12, 9)), (3, "Two words"),
            (4, prose(23, 60) + " two words"), (5, None), (6, " ".join(edited)), (None, prose(11, 30)), (2, prose(12, 9)),
            (7, " ".join(prose(11, 30).split()[:15]))]
    found = decontaminate.contaminated(make_docs(rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    expected = {(d, i) for d, t in rows for i, x in items if d and i and shingles(x)
                and len(shingles(x) & shingles(t)) >= 0.8 * len(shingles(x))}
    assert sorted((r.doc_id, r.item_id) for r in found) == sorted(expected)
    empty = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.contaminated(make_docs(rows), empty).count() == 0
    assert decontaminate.contaminated(make_docs([]), empty).count() == 0


def test_contaminated_takes_a_very_long_text(spark, make_docs):
    item = prose(11, 30)
    text = " ".join([prose(31, 100_000), item, prose(32, 100_000)])
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    started = time.monotonic()
    assert [r.doc_id for r in decontaminate.contaminated(make_docs([(1, text), (2, prose(33, 50))]), items).collect()] == [1]
    assert time.monotonic() - started < 60


def test_id_filter_finds_every_id(spark):
    ids = spark.range(0, 40_000, 4)
    others = spark.range(40_000).withColumn("hit", id_filter.may_be_among(ids, "id"))
    found = {r.known: r.n for r in others.where("hit").groupBy((F.col("id") % 4 == 0).alias("known")).agg(F.count("*").alias("n")).collect()}
    assert found[True] == 10_000 and found.get(False, 0) < 1_000
    assert spark.range(9).where(id_filter.may_be_among(ids.limit(0), "id")).count() == 0


# --- personal values ------------------------------------------------------------------------------

# Made up for these tests: no value below belongs to anybody.
PRIVATE = "Card 4111 1111 1111 1111, mail jane.doe7@mail.example.com, 10.1.2.3, +1 (212) 555-0123, 219-09-9999, 1987-03-12"


@pytest.mark.parametrize("n", [2, 3, 10, 257])
def test_permutation_moves_every_value(n):
    move = pseudonyms.Permutation(b"test")
    moved = [move(i, n, "x") for i in range(n)]
    assert sorted(moved) == list(range(n)) and all(i != x for i, x in enumerate(moved))


def test_pseudonyms_keep_format_and_links(make_docs):
    texts = [PRIVATE, "again 4111111111111111 here", "4111 1111 1111 1112 and 999.1.1.1 and 2004-13-45", None, "", "no numbers",
             prose(3, 2000) + " jane.doe7@mail.example.com"]
    out = {r.doc_id: r for r in pseudonyms.pseudonymize(make_docs(enumerate(texts)), "k", count_name="hidden").collect()}
    new = out[0].text
    assert out[0].hidden == 6
    assert not any(v in new for v in ("4111 1111", "jane.doe7", "10.1.2.3", "555-0123", "219-09-9999", "1987-03-12"))
    card = re.search(r"Card (\d{4} \d{4} \d{4} \d{4}),", new)[1].replace(" ", "")
    assert pseudonyms.luhn_digit(card[:-1]) == card[-1] and card in out[1].text
    assert re.search(r"[a-z]{4}\.[a-z]{3}\d@mail\.example\.com", new)[0] in out[6].text
    assert [out[i].text for i in (2, 3, 4, 5)] == texts[2:6] and out[0].replaced_values == "r"
    assert pseudonyms.pseudonymize(make_docs([]), "k", count_name="hidden").count() == 0


# Made up for this test, like the values above.
NEIGHBOURS = ["jane.doe7@mail.example.com", "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "1987-03-12", "12.03.1987",
              "12 March 1987", "March 12, 1987", "10.1.2.3", "219-09-9999", "4111 1111 1111 1111", "5500-0000-0000-0004",
              "4111111111111111", "9777 9464 2700 4854", "3782 822463 10005", "+1 (826) 555-4081", "+44 20 7946 0958",
              "+12125550123", "(212) 555-0123", "212-555-0123"]
PLAIN = ["7", "42", "365", "2024", "90210", "1234567", "4111 1111 1111 1112"]

# The last two groups of the card and the first two of the number are a valid card, too.
AMBIGUOUS = {("9777 9464 2700 4854", " ", "4111 1111 1111 1112")}


def test_values_next_to_each_other_are_read_one_by_one():
    key = pseudonyms.Permutation(b"test")
    alone = {v: pseudonyms.pseudonymized(v, key) for v in NEIGHBOURS + PLAIN}
    assert all(alone[v] == (v, 0) for v in PLAIN) and all(alone[v][1] == 1 for v in NEIGHBOURS)
    for a, b in itertools.product(alone, repeat=2):
        if a in PLAIN and b in PLAIN:
            continue
        for between in (" ", ", ", "\n"):
            if (a, between, b) in AMBIGUOUS:
                new = pseudonyms.pseudonymized(a + between + b, key)[0]
                assert not set(new.split()) & set("9777 9464 2700 4854".split())
                continue
            expected = alone[a][0] + between + alone[b][0], alone[a][1] + alone[b][1]
            assert pseudonyms.pseudonymized(a + between + b, key) == expected, (a, b)


def test_no_possible_card_stays_readable():
    key = pseudonyms.Permutation(b"test")
    # Made up: `first` makes a second valid card of the first three groups.
    first = next(n for n in range(4000, 5000) if pseudonyms.luhn_digit(f"{n}41111111111") == "1")
    new, count = pseudonyms.pseudonymized(f"{first} 4111 1111 1111 1111", key)
    assert count == 2 and not any(a == b for a, b in zip(new.split(), (str(first), "4111", "1111", "1111", "1111"), strict=True))


def test_mail_names_of_any_script_are_replaced():
    key = pseudonyms.Permutation(b"test")
    for name in ("иван.петров", "γιώργος7", "jörg", "x" * 200, "李小龙"):
        new, count = pseudonyms.pseudonymized(f"to {name}@mail.example.com.", key)
        hidden = new.removeprefix("to ").removesuffix("@mail.example.com.")
        assert count == 1 and len(hidden) == len(name) and not any(a == b for a, b in zip(hidden.split("."), name.split("."), strict=True))


def test_personal_values_of_very_long_texts():
    key = pseudonyms.Permutation(b"test")
    started = time.monotonic()
    for filler in ("x" * 1_000_000, "x@" * 500_000, "4111 1112 " * 100_000, "7" * 1_000_000, "1.2." * 250_000):
        new, count = pseudonyms.pseudonymized(f"{filler} jane.doe7@mail.example.com", key)
        assert count and "jane.doe7" not in new
    assert time.monotonic() - started < 60


def test_rows_of_numbers_stay():
    for row in (" ".join(map(str, range(1900, 2100))), " ".join(map(str, range(10, 99))), "1 2 3 " * 40):
        assert pseudonyms.pseudonymized(row, pseudonyms.Permutation(b"test")) == (row, 0)


# --- token ids ------------------------------------------------------------------------------------


def test_idle_encoder_forgets_its_words(monkeypatch):
    vocabulary = token_files.vocabulary_path()
    batch = pa.record_batch({"doc_id": [1, 2], "text": ["some words to know", None]})
    monkeypatch.setattr(token_files, "IDLE_SECONDS", 60.0)
    first = list(token_files.encoded_batches([batch], vocabulary))
    assert token_files.encoder(vocabulary).ids
    monkeypatch.setattr(token_files, "IDLE_SECONDS", 0.0)
    assert list(token_files.encoded_batches([batch], vocabulary)) == first
    token_files._cleanups[0].join()
    assert not token_files.encoder(vocabulary).ids
    assert list(token_files.encoded_batches([batch], vocabulary)) == first


def test_full_encoder_keeps_words_in_use(monkeypatch):
    encoder = TokenEncoder(token_files.vocabulary_path(), known_words=40)
    learned = []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda words: (learned.extend(words), learn(words)))
    texts = [f"a {'' if i % 3 else 'usual '}{'x' * (i + 1)} {'y' * (i + 1)} {'z' * (i + 1)}" for i in range(60)]
    coded = [encoder.encode([t])[0] for t in texts]
    assert learned.count("usual") == 1 and len(encoder.ids) + len(encoder.older) <= 40
    assert coded == [np.array(encoder.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]


def test_pairs_are_compared_without_copying_a_whole_batch():
    sets = [np.arange(i % 2, 1000 + i % 2 * 500, dtype=np.uint64) for i in range(2000)]
    bits = [jaccard.bitmap(s) for s in sets]
    coded = [s.tobytes() for s in sets]
    batch = pa.record_batch({"a": range(2000), "b": range(2000), "bits_a": bits, "bits_b": [bits[0]] * 2000,
                             "hashes_a": coded, "hashes_b": [coded[0]] * 2000})
    tracemalloc.start()
    found = list(jaccard._similar_pairs(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found[0].column("a").to_pylist() == list(range(0, 2000, 2))
    assert peak < batch.nbytes / 8


def test_token_files_round_trip(make_docs, encode):
    rows = list(enumerate(ODD_TEXTS))
    manifest = token_files.write_token_files(make_docs(rows[::-1]), token_files.vocabulary_path(), end_id=2)
    found = {r.doc_id: r for r in token_files.read_token_files(manifest, zlib.crc32).collect()}
    start = 0
    for i, text in rows:
        ids = np.array([*encode(text), 2], dtype="<u4")
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    none = token_files.write_token_files(make_docs([]), token_files.vocabulary_path(), end_id=2)
    assert token_files.read_token_files(none, zlib.crc32).count() == 0


def test_packed_sequences_hold_every_id_once(make_docs, encode):
    rows = [*enumerate(ODD_TEXTS), (None, "no id"), *((20 + i, prose(i, 300)) for i in range(30))]
    pieces = packing.pack_documents(make_docs(rows), token_files.vocabulary_path(), end_id=0).collect()
    texts, sequences = defaultdict(dict), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(bytes(p.ids), dtype="<u4").tolist()
        assert len(ids) == p.length
        texts[p.doc_id][p.start] = ids
        sequences[p.sequence_id].append((p.offset, p.length))
    for i, text in rows:
        assert [x for _, part in sorted(texts[i].items()) for x in part] == [*encode(text), 0]
    for parts in sequences.values():
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in itertools.pairwise(parts)) and parts[0][0] == 0
        total = sum(n for _, n in parts)
        assert total <= 1024 and total & (total - 1) == 0
    assert packing.pack_documents(make_docs([]), token_files.vocabulary_path(), end_id=0).count() == 0


# --- shards ---------------------------------------------------------------------------------------

def test_shards_are_balanced_and_keep_groups(make_docs):
    texts = [prose(i % 700, 20 + i % 60) for i in range(900)] + [None, "", "hot text of many copies"] + ["hot text"] * 400
    found = sharding.shard_documents(make_docs(enumerate(texts)), shards=5).toPandas()
    assert sorted(found.doc_id) == list(range(len(texts)))
    by_id = found.set_index("doc_id")
    assert all(by_id["size"][i] == len((t or "").encode()) + 16 for i, t in enumerate(texts))
    per = found.groupby("shard").agg(size=("size", "sum"), rows=("size", "count"), last=("slot", "max"), slots=("slot", "nunique"))
    assert (per["last"] + 1 == per["rows"]).all() and (per["slots"] == per["rows"]).all()
    assert per["size"].max() < 1.02 * per["size"].mean() and per["rows"].max() < 1.1 * per["rows"].mean()
    copies = [by_id["shard"][i] == by_id["shard"][i + 700] for i in range(200) if texts[i] == texts[i + 700]]
    assert all(copies)
    assert sharding.shard_documents(make_docs([]), shards=5).count() == 0


# --- archives -------------------------------------------------------------------------------------

def test_warc_round_trip(spark):
    rows = [(1, "http://a.example/ä b", "<p>one</p>"), (2, None, "<p>one</p>"), (3, "http://c.example", None), (4, "x", ""),
            (5, "http://e.example", "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n" + "é" * 5000), (None, "n", "<p>one</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    manifest = warc.write_warc(pages, file_bytes=1500)
    assert manifest.agg(F.sum("records")).first()[0] == len(rows)
    found = {r.page_id: r for r in warc.read_warc(manifest).collect()}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        r = found[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert r.html is None if r.refers_to else r.html == (html or "")
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {1: 2, 3: 4}
    assert warc.read_warc(warc.write_warc(pages.limit(0))).count() == 0


def test_warc_keeps_every_payload_of_a_repeated_id(spark):
    rows = [(1, "http://a.example", "one"), (1, "http://a.example", "two"), (1, "http://a.example", "three"), (2, "http://b.example", "one"),
            (3, "http://c.example", "two")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = warc.read_warc(warc.write_warc(pages)).collect()
    assert sorted((r.page_id, r.refers_to or 0, r.html or "") for r in found) == [
        (1, 0, "three"), (1, 2, ""), (1, 3, ""), (2, 0, "one"), (3, 0, "two")]


def test_warc_files_repeat_byte_for_byte(spark):
    pages = spark.createDataFrame([(i, f"http://p{i}.example", prose(i, 50)) for i in range(40)], "page_id long, url string, html string")
    runs = []
    for _ in range(2):
        files = [r.file.removeprefix("file://") for r in warc.write_warc(pages).collect()]
        runs.append({os.path.basename(f): open(f, "rb").read() for f in files})
    assert runs[0] == runs[1]


# --- nearest neighbours ---------------------------------------------------------------------------

def test_top_matches_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(knn, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(8)
    x = np.r_[rng.normal(size=(150, 6)), np.repeat(rng.normal(size=(1, 6)), 60, axis=0)]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6)]
    vectors = spark.createDataFrame(rows, "vec_id long, e array<double>") \
        .select("vec_id", knn.quantized(F.col("e")).alias("v")).where("v is not null")
    found = knn.top_matches(vectors.where("vec_id % 7 = 0"), vectors, k=5, pivots=8).collect()
    whole = np.floor(256 * x).astype(int)
    expected = []
    for q in range(0, len(x), 7):
        score = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(len(x)), -score)) if i != q][:5]
        expected += [(q, rank, int(i), int(score[i])) for rank, i in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == expected
    assert knn.top_matches(vectors.limit(0), vectors, k=5).count() == 0
    assert knn.top_matches(vectors.limit(0), vectors.limit(0), k=5).count() == 0


# --- classifiers ----------------------------------------------------------------------------------

def labelled(spark, make_docs, spoil):
    """600 invented documents, half of them spoiled."""
    texts = [prose(i, 60) if i % 2 else spoil(i, prose(i, 60)) for i in range(600)]
    docs = make_docs([*enumerate(texts), (1000, None), (1001, ""), (1002, prose(1, 5000)), (None, "x")])
    labels = spark.createDataFrame([*((i, i % 2, 1 - i % 2) for i in range(600)), (1000, None, None), (None, 1, 1), (1001, 1, 0)],
                                   "doc_id long, quality int, toxic int")
    return docs, labels


def plain_triples(word):
    """Weights of a word's letter triples, by trying all positions. A run of other characters counts as one."""
    text, found = re.sub("[^a-z]+", "-", word.lower()), Counter()
    for a, b, c in itertools.combinations(range(len(text)), 3):
        if "-" not in text[a] + text[b] + text[c] and b - a <= 3 and c - b <= 3:
            found[text[a] + text[b] + text[c]] += 0.5 ** (c - a - 2)
    return found


def test_subsequence_kernel_equals_a_plain_one():
    words = [b"nitwit", b"ni--twit", b"blockhead", b"tiwtin", b"NitWit!", b"hn.i.t"]
    rows, features = toxicity._features(words)
    data, starts, ends = toxicity._word_table(words)
    found = toxicity.word_values(data, starts, ends, features, rows)
    plain = [plain_triples(w.decode()) for w in words]
    # The length of a word's own vector leaves repeated triples apart, as it is summed while the text is read.
    lengths = [sum(0.25 ** (c - a - 2) for t in [re.sub("[^a-z]+", "-", w.decode().lower())] for a, b, c in itertools.combinations(range(len(t)), 3)
                   if "-" not in t[a] + t[b] + t[c] and b - a <= 3 and c - b <= 3) ** 0.5 for w in words]
    expected = [[sum(x[t] * y[t] for t in x) / length / sum(v * v for v in y.values()) ** 0.5 for y in plain]
                for x, length in zip(plain, lengths, strict=True)]
    assert np.allclose(found, expected)
    # Two words in a row have the value of one word with a character between its parts.
    weights = features[:, 0][rows]
    data, starts, ends = toxicity._word_table([b"nit", b"wit", b"nitwit"])
    alone, joined = toxicity.joined_values(data, starts, ends, np.array([0, 0, 1]), weights)
    one = toxicity.word_values(*toxicity._word_table([b"nit", b"nit-wit", b"nitwit"]), weights[:, None])[:, 0]
    assert np.allclose([alone[0], joined[0], alone[2], joined[2]], [one[0], one[1], one[2], one[2]])


def test_toxicity_finds_spelling_variants(spark, make_docs):
    insults = ["blockhead", "bl-ockhead", "blo.ckhead", "block*head", "nitwit", "nit.wit", "ni-twit"]

    def insult(i, text):
        words = text.split()
        words[i % 50] = insults[i % len(insults)]
        return " ".join(words)

    docs, labels = labelled(spark, make_docs, insult)
    model = toxicity.toxicity_model(docs, labels, F.col("doc_id") % 5 != 0)
    found = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, model, score_name="score").collect()}
    held = range(0, 600, 5)
    assert np.mean([(found[i] >= 0.5) == (i % 2 == 0) for i in held]) > 0.95
    assert len(found) == 604 and found[1000] == found[1001] and max(found[1000], found[1002]) < 0.5
    # Made-up spellings of the invented insults.
    spelled = ["b l o c k h e a d", "n i t w i t", "bl oc kh ea d", "n  i  t\nw i t", "n - i - t - w - i - t", "n***i***t***w***i***t",
               "block head", "blockh ead", "nit wit", "bloc\nkhead"]
    texts = make_docs([*enumerate(f"{prose(7, 30)} {word} {prose(8, 30)}" for word in spelled), (99, f"{prose(7, 30)} a b c {prose(8, 30)}")])
    found = {r.doc_id: r.score >= 0.5 for r in toxicity.toxicity_scores(texts, model, score_name="score").collect()}
    assert found == {**dict.fromkeys(range(len(spelled)), True), 99: False}
    assert toxicity.toxicity_scores(make_docs([]), model, score_name="score").count() == 0
    with pytest.raises(ValueError):
        toxicity.toxicity_model(docs, labels.limit(0), F.lit(True))


def test_quality_rules_separate_held_out_texts(spark, make_docs):
    docs, labels = labelled(spark, make_docs, lambda i, t: t.upper() if i % 4 else " ".join(t.split()[:3] * 20))
    rules = quality.quality_rules(docs, labels, F.col("doc_id") % 3 != 1)
    found = {r.doc_id: r.quality for r in quality.quality_scores(docs, rules, ["doc_id"]).collect()}
    assert np.mean([(found[i] >= 0.5) == (i % 2 == 1) for i in range(1, 600, 3)]) > 0.95
    assert len(found) == 604 and all(0 <= s <= 1 for s in found.values()) and found[1000] == found[1001]
    assert quality.quality_scores(make_docs([]), rules, ["doc_id"]).count() == 0
    with pytest.raises(ValueError):
        quality.quality_rules(docs, labels.limit(0), F.lit(True))


@pytest.mark.parametrize("rows", [[], [(1, "one"), (2, None), (3, "three")]])
def test_scores_are_the_known_share_without_labels_of_both_classes(spark, make_docs, tmp_path, rows):
    make_docs(rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 1) for i in range(9)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for query in (toxicity.document_toxicity, quality.document_quality):
        found = query(spark, str(tmp_path)).collect()
        assert sorted((r.doc_id, r.score, r.predicted) for r in found) == [(i, 1.0, 1) for i, _ in rows]
