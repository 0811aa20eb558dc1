"""Toxicity scores from a support vector machine with a gapped subsequence kernel, trained on labelled sentences.

The kernel compares two words by the character triples that they share in order, where up to two other
characters may stand between neighbours: each gap character halves a triple's weight. So an insult
stays close to its spellings with inserted characters. Several characters in a row that are no letters
count as one. The triples also run across the blank between two words, which finds insults cut in two.
Words of one or two letters in a row are read as one word, which finds insults spelled with blanks.
A sentence, and a document, is as toxic as its worst word.

The machine works on the kernel's Nystroem map for a few hundred landmark words. Its decision function
is linear in the triples, so it is stored as one weight per triple and scores whole texts with numpy.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from gridcast.llm.labelled import MissingClass, fold, known_share, labelled_sample
from gridcast.llm.text import text_groups, text_slices, word_hashes, word_spans

SAMPLE_PER_CLASS = 3000
SAMPLE_TEXT_CHARS = 30_000
LANDMARKS = 256
DECAY = 0.5
GAPS = [(a, b) for a in (1, 2, 3) for b in (1, 2, 3)]
CODE_BITS = 6
SHORT_WORD = 2
SPELLED_WORDS = range(3, 13)

# Letters and bytes of other scripts have codes of their own; everything else only makes a gap.
_CODES = np.zeros(256, dtype=np.uint32)
_CODES[97:123] = _CODES[65:91] = np.arange(1, 27)
_CODES[128:192] = 28 + np.arange(64) % 18
_CODES[192:256] = 46 + np.arange(64) % 18


def _triples(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, stops: np.ndarray | None = None
             ) -> Iterator[tuple[np.ndarray, np.ndarray, float, np.ndarray]]:
    """Per pair of gaps: positions where a triple starts, its code, its weight, and whether it ends in the same word.

    A triple ends before `ends` of its word, or before `stops` where that lies further on.
    """
    codes = _CODES[data]
    kept = codes > 0
    kept[1:] |= codes[:-1] > 0
    kept[starts] = True
    place = np.r_[0, np.cumsum(kept)]
    kept = np.flatnonzero(kept)
    n = len(kept)
    codes = np.r_[codes[kept], np.zeros(8, dtype=np.uint32)]
    word = np.zeros(n, dtype=np.int32)
    word[place[starts]] = 1
    word = np.maximum(np.cumsum(word) - 1, 0)
    own = (place[ends][word] - np.arange(n)).astype(np.int32) if n else np.zeros(0, dtype=np.int32)
    left = own if stops is None or not n else (place[stops][word] - np.arange(n)).astype(np.int32)
    for a, b in GAPS:
        first, second, third = codes[:n], codes[a:n + a], codes[a + b:n + a + b]
        at = np.flatnonzero((left > a + b) & (first > 0) & (second > 0) & (third > 0))
        yield (kept[at], (first[at] << 2 * CODE_BITS) | (second[at] << CODE_BITS) | third[at], DECAY ** (a + b - 2),
               own[at] > a + b)


def _spelled_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray,
                   limit: int = 50_000) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Neighbouring short words of a text joined to one, in every way: (data, starts, ends, text of each), up to `limit` at once.

    Words without letters are passed over.
    """
    letters = np.r_[0, np.cumsum(_CODES[data] > 0)]
    letters = letters[ends] - letters[starts]
    some = np.flatnonzero(letters)
    starts, ends, owner, short = starts[some], ends[some], owner[some], letters[some] <= SHORT_WORD
    if not short.any():
        return
    new = np.r_[True, ~short[1:] | ~short[:-1] | (owner[1:] != owner[:-1])]
    left = np.r_[np.flatnonzero(new)[1:], len(new)][np.cumsum(new) - 1] - np.arange(len(new))
    for size in SPELLED_WORDS:
        chosen = np.flatnonzero(short & (left >= size))
        for at in (chosen[i:i + limit] for i in range(0, len(chosen), limit)):
            words = (at[:, None] + np.arange(size)).ravel()
            lengths = ends[words] - starts[words]
            stops = np.cumsum(lengths)
            joined = data[np.arange(stops[-1]) + np.repeat(starts[words] - stops + lengths, lengths)]
            stops = stops[size - 1::size]
            yield joined, np.r_[0, stops[:-1]], stops, owner[at]


def word_values(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray,
                rows: np.ndarray | None = None) -> np.ndarray:
    """Per word: the sum of its triples' weights over the length of its feature vector.

    `weights` has one column per function to evaluate, and a row per triple or, with `rows`, the rows
    that `rows` gives for the triples.
    """
    sums = np.zeros((len(data) + 1, weights.shape[1]), dtype=np.float64)
    squares = np.zeros(len(data) + 1)
    for at, code, weight, _ in _triples(data, starts, ends):
        sums[at] += weight * weights[code if rows is None else rows[code]]
        squares[at] += weight * weight
    if not len(starts):
        return np.zeros((0, weights.shape[1]))
    total, norm = (np.add.reduceat(x, starts, axis=0) for x in (sums, squares))
    return total / np.sqrt(np.maximum(norm, 1e-9))[:, None]


def joined_values(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray, weights: np.ndarray
                  ) -> tuple[np.ndarray, np.ndarray]:
    """The value of each word, and of each word read together with the next one of its text.

    The last word of a text has no next one, so its second value is the first one again.
    """
    if not len(starts):
        return np.zeros(0), np.zeros(0)
    follows = np.r_[owner[1:] == owner[:-1], False]
    sums, squares = np.zeros((2, len(data) + 1)), np.zeros((2, len(data) + 1))
    for at, code, weight, inside in _triples(data, starts, ends, np.where(follows, np.r_[ends[1:], 0], ends)):
        for part, chosen in enumerate((inside, ~inside)):
            sums[part][at[chosen]] += weight * weights[code[chosen]]
            squares[part][at[chosen]] += weight * weight
    (total, across), (norm, norm_across) = (np.add.reduceat(x, starts, axis=1) for x in (sums, squares))
    both, norm_both = (own + follows * np.r_[own[1:], 0] + rest for own, rest in ((total, across), (norm, norm_across)))
    return tuple(t / np.sqrt(np.maximum(q, 1e-9)) for t, q in ((total, norm), (both, norm_both)))


def _word_table(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = np.frombuffer(b" ".join(words) + b" ", dtype=np.uint8)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    return data, ends - [len(w) for w in words], ends


def _features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Unit feature vectors of a few words: the row of every triple, and (rows, words). Row 0 is of all unused triples."""
    data, starts, ends = _word_table(words)
    entries = [(code, np.searchsorted(starts, at, "right") - 1, weight) for at, code, weight, _ in _triples(data, starts, ends)]
    used = np.unique(np.concatenate([code for code, _, _ in entries]))
    rows = np.zeros(1 << 3 * CODE_BITS, dtype=np.int32)
    rows[used] = np.arange(1, len(used) + 1)
    out = np.zeros((len(used) + 1, len(words)))
    for code, word, weight in entries:
        np.add.at(out, (rows[code], word), weight)
    return rows, out / np.maximum(np.sqrt((out ** 2).sum(0)), 1e-9)


def _svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by Newton steps; the last weight is the bias."""
    x = np.c_[x, np.ones(len(x))]
    w = np.zeros(x.shape[1])
    penalty = ridge * np.eye(len(w))
    penalty[-1, -1] = 1e-6
    for _ in range(30):
        active = y * (x @ w) < 1
        xa = x[active] * weight[active][:, None]
        new = np.linalg.solve(penalty + xa.T @ x[active], xa.T @ y[active])
        if np.allclose(new, w, atol=1e-7):
            break
        w = new
    return w


def _badness(values: np.ndarray) -> np.ndarray:
    """0 to 1 for values from well below to well above the margin of clean words."""
    return 1 / (1 + np.exp(np.minimum(-8 * (values + 0.5), 700)))


@dataclass
class ToxicityModel:
    weights: np.ndarray  # one per triple
    bias: float
    evidence: np.ndarray  # weights of a document's evidence, see evidence_of

    def evidence_of(self, column: pa.Array) -> np.ndarray:
        """Per text: the value of its worst word, the soft count of bad words, the logarithm of its words, and 1.

        Two neighbouring words, and several short ones, also count as one word. Such readings overlap, so only
        the worst one of a text counts.
        """
        out = [np.zeros((0, 4))]
        for _, _, data, offsets in text_slices(column):
            starts, ends, first = word_spans(data, offsets)
            owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
            values, joined_pairs = (v + self.bias for v in joined_values(data, starts, ends, owner, self.weights))
            rows = np.tile([self.bias, 0.0, 0.0, 1.0], (len(offsets) - 1, 1))
            some = np.flatnonzero(first[1:] > first[:-1])
            if len(some):
                at = first[:-1][some]
                rows[some, 0] = np.maximum.reduceat(values, at)
                rows[some, 1] = np.add.reduceat(_badness(values), at)
                rows[some, 2] = np.log1p(np.diff(first)[some])
                worst = np.full(len(rows), -np.inf)
                worst[some] = np.maximum.reduceat(joined_pairs, at)
                for joined, begins, stops, texts in _spelled_words(data, starts, ends, owner):
                    np.maximum.at(worst, texts, word_values(joined, begins, stops, self.weights[:, None])[:, 0] + self.bias)
                split = worst > rows[:, 0]
                rows[split, 0] = worst[split]
                rows[split, 1] += _badness(worst[split])
            rows[:, 1] = np.log1p(rows[:, 1])
            out.append(rows)
        return np.concatenate(out)

    def scores(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.evidence_of(column) @ self.evidence, -30, 30)))


def _sentences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """The words of all sentences: (number of each word, first word of each sentence, text of each sentence, distinct words).

    A sentence ends with a word that ends in a full stop, an exclamation or a question mark, or with its text.
    """
    hashes, firsts, owners, spelling, total = [], [], [], {}, 0
    for first_text, _, data, offsets in text_slices(texts):
        starts, ends, first = word_spans(data, offsets)
        if not len(starts):
            continue
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first)) + first_text
        begins = np.flatnonzero(np.r_[True, np.isin(data[ends[:-1] - 1], list(b".!?")) | (owner[1:] != owner[:-1])])
        hashes.append(word_hashes(data, starts, ends))
        firsts.append(begins + total)
        owners.append(owner[begins])
        total += len(starts)
        found, at = np.unique(hashes[-1], return_index=True)
        raw = data.tobytes()
        for h, a, b in zip(found.tolist(), starts[at].tolist(), ends[at].tolist(), strict=True):
            if h not in spelling:
                spelling[h] = raw[a:b]
    known, words = np.unique(np.concatenate(hashes), return_inverse=True)
    return words.astype(np.int32), np.concatenate(firsts), np.concatenate(owners), [spelling[h] for h in known.tolist()]


def _hardest_joins(texts: pa.Array, weights: np.ndarray, bias: float, limit: int = 4000) -> dict[bytes, int]:
    """How often neighbouring words occur that lie within the margin when read as one word, but not each by itself.

    The `limit` readings of the highest values are returned.
    """
    values, counts = {}, Counter()
    for _, _, data, offsets in text_slices(texts):
        starts, ends, first = word_spans(data, offsets)
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        alone, joined = joined_values(data, starts, ends, owner, weights)
        raw = data.tobytes()
        for i in np.flatnonzero((joined + bias > -1) & (joined > np.maximum(alone, np.r_[alone[1:], 0]))).tolist():
            pair = raw[starts[i]:ends[i + 1]]
            values[pair] = joined[i]
            counts[pair] += 1
        for joined, begins, stops, _ in _spelled_words(data, starts, ends, owner):
            found = word_values(joined, begins, stops, weights[:, None])[:, 0]
            for i in np.flatnonzero(found + bias > -1).tolist():
                word = joined[begins[i]:stops[i]].tobytes()
                values[word] = found[i]
                counts[word] += 1
    return {pair: counts[pair] for pair in sorted(values, key=lambda w: (-values[w], w))[:limit]}


def fit_toxicity(texts: list[str], toxic: np.ndarray, ridge: float = 0.1) -> ToxicityModel:
    """Fits the machine on the sentences of labelled documents.

    All sentences of a clean document are clean. Of a toxic document, the sentence with the highest value is
    toxic, and so is every other one on the toxic side; the rest may be either and is left out. Which ones
    these are is settled in turn with the machine. A sentence has the value of its worst word, so that word
    stands for it in the training set. Clean sentences also add neighbouring words that look bad as one. The start comes from how much more often a word occurs in toxic
    documents. A fifth of the documents is kept aside to turn values into probabilities.
    """
    column = pa.array(texts, pa.string())
    word, first, owner, words = _sentences(column)
    held = np.arange(len(texts)) % 5 == 0
    label = toxic.astype(bool)
    bad, good = (label & ~held), (~label & ~held)
    pairs = np.unique(np.repeat(owner, np.diff(np.r_[first, len(word)])) * len(words) + word)
    in_toxic, in_clean = (np.bincount(pairs % len(words), weights=part[pairs // len(words)], minlength=len(words)) for part in (bad, good))
    del pairs
    ratio = np.log((in_toxic + 0.5) / max(bad.sum(), 1)) - np.log((in_clean + 0.5) / max(good.sum(), 1))
    ratio = np.where(in_toxic + in_clean >= 3, ratio, np.minimum(ratio, 0))

    rng = np.random.default_rng(5)
    frequent = np.argsort(-in_clean, kind="stable")[:LANDMARKS // 4]
    telling = np.argsort(-(ratio * np.sqrt(in_toxic)), kind="stable")[:LANDMARKS // 2]
    landmarks = np.unique(np.r_[telling, frequent, rng.choice(len(words), min(len(words), LANDMARKS // 4), replace=False)])
    rows, features = _features([words[i] for i in landmarks])
    values, vectors = np.linalg.eigh(features.T @ features)
    sound = values > 1e-4 * values.max()
    half = vectors[:, sound] / np.sqrt(values[sound])  # kernel values times this give the Nystroem map

    value, weights, bias = ratio, None, 0.0
    clean_words = np.flatnonzero(in_clean > 0)
    clean_texts, clean_joins = column.filter(pa.array(good)), {}
    text_starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    for turn in range(6):
        order = np.argsort(value, kind="stable")
        rank = np.empty(len(words), dtype=np.int64)
        rank[order] = np.arange(len(words))
        worst = np.maximum.reduceat(rank[word], first)  # of each sentence
        top = np.repeat(np.maximum.reduceat(worst, text_starts), np.diff(np.r_[text_starts, len(owner)]))
        worst_word = order[worst]
        is_toxic = bad[owner] & ((worst == top) | (weights is not None and value[worst_word] > 0))
        positive, count = np.unique(worst_word[is_toxic], return_counts=True)
        # The hardest words of clean sentences and some of their other words.
        hard = clean_words[np.argsort(-value[clean_words], kind="stable")[:4000]]
        negative = np.unique(np.r_[hard, rng.choice(clean_words, min(len(clean_words), 4000), replace=False)])
        chosen = [words[i] for i in np.r_[positive, negative]] + list(clean_joins)
        x = np.concatenate([np.concatenate([word_values(*_word_table(chosen[a:b]), features[:, i:i + 64], rows)
                                            for i in range(0, features.shape[1], 64)], axis=1)
                            for a, b in text_groups(chosen, 1 << 17)]) @ half
        y = np.r_[np.ones(len(positive)), -np.ones(len(negative) + len(clean_joins))]
        w = _svm(x, y, np.r_[count, np.maximum(in_clean[negative], 1), list(clean_joins.values())].astype(float), ridge)
        weights, bias = (features @ (half @ w[:-1]))[rows], float(w[-1])
        value = np.concatenate([word_values(*_word_table(words[a:b]), weights[:, None])[:, 0]
                                for a, b in text_groups(words, 1 << 20)]) + bias
        if turn in (1, 3):
            clean_joins |= _hardest_joins(clean_texts, weights, bias)
    model = ToxicityModel(weights, bias, np.zeros(4))
    model.evidence = _logistic(model.evidence_of(column.filter(pa.array(held))), label[held].astype(float))
    return model


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(50):
        q = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (q * (1 - q))[:, None]).T @ x + ridge * np.eye(len(w))
        w = w - np.linalg.solve(hessian, x.T @ (q - y) + ridge * w)
    return w


def toxicity_model(docs: DataFrame, labels: DataFrame, usable: Column, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fits a model on at most `per_class` toxic and as many clean documents among the usable labels.

    Documents of more than `SAMPLE_TEXT_CHARS` characters are scored but not learned from, so the sample has
    a bounded size. One task takes it and returns the weights.
    """
    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"doc_id": [], "text": [], "label": []}), *batches])
        rows = rows.sort_values("doc_id", ignore_index=True)
        if rows.loc[rows["text"].astype(str).str.strip() != "", "label"].nunique() == 2:
            model = fit_toxicity(rows["text"].tolist(), rows["label"].to_numpy().astype(int))
            yield pd.DataFrame({"weights": [model.weights.tobytes()], "bias": [model.bias], "evidence": [model.evidence]})

    sample = labelled_sample(docs.where(F.length("text") <= SAMPLE_TEXT_CHARS), labels, "toxic", usable, per_class)
    fitted = sample.repartition(1).mapInPandas(fit, "weights binary, bias double, evidence array<double>").collect()
    if not fitted:
        raise MissingClass("the labels name no toxic or no clean document to learn from")
    weights, bias, evidence = fitted[0]
    return ToxicityModel(np.frombuffer(bytes(weights)), bias, np.array(evidence))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, text: str = "text", score_name: str = "toxicity") -> DataFrame:
    """Adds a score (0 to 1) to every document. Null and empty texts score as a neutral word does."""
    index, names = docs.columns.index(text), [*docs.columns, score_name]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(shared.value.scores(batch.column(index)), pa.float64())], names=names)

    return docs.mapInArrow(score, StructType([*docs.schema, StructField(score_name, DoubleType())]))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels of four of five folds.

    If those labels do not name documents of both classes, every score is the share of toxic ones among them.
    """
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    docs = docs.select("doc_id", "text")
    try:
        scored = toxicity_scores(docs, toxicity_model(docs, labels, fold(5) != 0))
    except MissingClass:
        scored = docs.withColumn("toxicity", F.lit(known_share(labels, "toxic", fold(5) != 0)))
    return scored.select(
        "doc_id", (fold(5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
