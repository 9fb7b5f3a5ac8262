"""Toxicity scores from averaged subword embeddings.

A text is the bag of the character n-grams of its words, word ends included.  Every n-gram has a small
vector; the mean of a text's vectors goes through a linear softmax.  Vectors and softmax are trained
together, so a misspelling never seen in training still scores by the n-grams it shares with known words.

The model is fitted with NumPy on a bounded sample of labelled texts (``sample_rows``, half of them toxic
where there are enough).  Because the softmax is linear, the trained model folds into one number per n-gram
bucket, a table of fixed size that every task uses to score whole texts in one pass over their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from chromaflow.llm.shingles import text_runs

NGRAMS = (3, 4, 5, 6)
BUCKET_BITS = 18
DIMENSION = 8

# Letters, digits and all bytes of non-ASCII characters belong to words; A-Z count as a-z, the rest as a word's end.
_LETTER = np.zeros(256, dtype=np.uint32)
for _b in [*range(48, 58), *range(97, 123), *range(128, 256)]:
    _LETTER[_b] = _b
_LETTER[65:91] = np.arange(97, 123)


def ngram_buckets(offsets: np.ndarray, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, where in the run an n-gram starts (with one separator before each text) and its bucket."""
    n_texts = len(offsets) - 1
    letters = np.zeros(len(data) + n_texts + 1, dtype=np.uint32)
    letters[np.arange(len(data)) + np.repeat(np.arange(1, n_texts + 1), np.diff(offsets))] = _LETTER[data]
    inside = letters > 0
    rolled, whole = letters.copy(), np.ones(len(letters), dtype=bool)
    for n in range(2, max(NGRAMS) + 1):
        size = len(letters) - n + 1
        if size <= 0:
            return
        rolled = rolled[:size] * np.uint32(0x01000193) + letters[n - 1:]
        if n > 2:  # all but the first and the last character must be letters
            whole = whole[:size] & inside[n - 2:n - 2 + size]
        if n in NGRAMS:
            at = np.flatnonzero(whole[:size])
            h = rolled[at] ^ np.uint32(n * 0x9E3779B1 & 0xFFFFFFFF)
            h = (h ^ (h >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            yield at, (h >> np.uint32(32 - BUCKET_BITS)).astype(np.int32)


@dataclass
class ToxicityModel:
    """``weights`` holds what an n-gram adds to the log odds before averaging, by bucket."""
    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        out = np.zeros(len(column))
        for first, last, offsets, data in text_runs(column):
            total, count = np.zeros(last - first), np.zeros(last - first)
            bounds = offsets + np.arange(last - first + 1)
            for at, bucket in ngram_buckets(offsets, data):
                edges = np.searchsorted(at, bounds)
                sums = np.concatenate(([0.0], np.cumsum(self.weights[bucket], dtype=np.float64)))
                total += np.diff(sums[edges])
                count += np.diff(edges)
            out[first:last] = total / np.maximum(count, 1)
        return 1 / (1 + np.exp(-np.clip(out + self.bias, -500, 500)))


def text_bags(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text its n-gram buckets and the share of the text's n-grams that fall into each."""
    bags = []
    for first, last, offsets, data in text_runs(column):
        bounds = offsets + np.arange(last - first + 1)
        parts = [np.split(bucket, np.searchsorted(at, bounds[1:-1])) for at, bucket in ngram_buckets(offsets, data)]
        for i in range(last - first):
            buckets, counts = np.unique(np.concatenate([p[i] for p in parts]) if parts else np.zeros(0, np.int32), return_counts=True)
            bags.append((buckets, (counts / max(1, counts.sum())).astype(np.float32)))
    return bags


def fit(column: pa.Array, toxic: np.ndarray, toxic_share: float | None = None, steps: int = 400, batch_rows: int = 128,
        rate: float = 0.02, min_texts: int = 3, scale: float = 100.0, seed: int = 7) -> ToxicityModel:
    """Trains n-gram vectors and softmax together by Adam.  N-grams of fewer than ``min_texts`` texts stay at zero.

    ``toxic_share`` is the share of toxic texts where the model will be used, if it differs from the sample's.
    """
    size, rng = 1 << BUCKET_BITS, np.random.default_rng(seed)
    if not len(toxic) or toxic.min() == toxic.max():
        # nothing to tell apart: the only label seen, or even odds without labels
        return ToxicityModel(np.zeros(size, np.float32), 0.0 if not len(toxic) else (4.0 if toxic[0] else -4.0))
    bags = text_bags(column)
    seen = np.zeros(size, dtype=np.int32)
    for buckets, _ in bags:
        seen[buckets] += 1
    slot = np.cumsum(seen >= min_texts, dtype=np.int32) * (seen >= min_texts)  # 0: not used
    for i, (b, w) in enumerate(bags):  # one by one, so that old and new bags never both exist
        used = slot[b] > 0
        bags[i] = slot[b[used]], w[used] * np.float32(scale)
    vectors = rng.normal(0, 0.05, (int(slot.max()) + 1, DIMENSION)).astype(np.float32)
    softmax, bias = rng.normal(0, 0.5, (DIMENSION, 2)).astype(np.float32), np.zeros(2, np.float32)
    state = [[np.zeros_like(p), np.zeros_like(p)] for p in (vectors, softmax, bias)]
    target = np.eye(2, dtype=np.float32)[toxic.astype(int)]
    step = 0
    while step < steps:
        order = rng.permutation(len(bags))
        for rows in np.array_split(order, max(1, len(order) // batch_rows)):
            index = np.concatenate([bags[i][0] for i in rows])
            share = np.concatenate([bags[i][1] for i in rows])
            row = np.repeat(np.arange(len(rows)), [len(bags[i][0]) for i in rows])
            taken = vectors[index] * share[:, None]
            mean = np.stack([np.bincount(row, taken[:, d], len(rows)) for d in range(DIMENSION)], 1).astype(np.float32)
            logits = mean @ softmax + bias
            chance = np.exp(logits - logits.max(1, keepdims=True))
            error = (chance / chance.sum(1, keepdims=True) - target[rows]) / len(rows)
            back = (error @ softmax.T)[row] * share[:, None]
            slopes = (np.stack([np.bincount(index, back[:, d], len(vectors)) for d in range(DIMENSION)], 1).astype(np.float32) + 1e-6 * vectors,
                      mean.T @ error + 1e-4 * softmax, error.sum(0))
            step += 1
            for value, slope, (first, second) in zip((vectors, softmax, bias), slopes, state):
                first += 0.1 * (slope - first)
                second += 0.01 * (slope * slope - second)
                value -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    folded = (vectors @ (softmax[:, 1] - softmax[:, 0])) * scale
    folded[0] = 0
    sampled, share = toxic.mean(), toxic.mean() if toxic_share is None else toxic_share
    shift = np.log(share / (1 - share)) - np.log(sampled / (1 - sampled))
    return ToxicityModel(folded[slot].astype(np.float32), float(bias[1] - bias[0] + shift))


def labelled_sample(docs: DataFrame, labels: DataFrame, sample_rows: int, key: str = "doc_id", text: str = "text",
                    label: str = "toxic") -> DataFrame:
    """``(key, text, toxic)`` of at most ``sample_rows`` documents, chosen by a hash of the key, half of them toxic if possible.

    Rows with a NULL key or label are left out; a key with several labels counts as toxic if one of them says so.
    """
    one = (labels.where(labels[label].isNotNull() & labels[key].isNotNull())
           .groupBy(labels[key].alias("key")).agg(F.max(labels[label].cast("int")).alias("toxic")))
    chosen = reduce(DataFrame.union, (one.where(F.col("toxic") == t).orderBy(F.xxhash64("key"), "key").limit(max(1, sample_rows // 2)) for t in (0, 1)))
    return (docs.select(docs[key].alias("key"), docs[text].alias("text")).join(F.broadcast(chosen), "key")
            .groupBy("key").agg(F.min("text").alias("text"), F.max("toxic").alias("toxic")))


def score(df: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, score)`` for every row of ``df``: 0 (clean) to 1 (toxic), from the whole text.

    A NULL or empty text gets the score of a text without n-grams.  Repeated keys give repeated rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column("key"), pa.array(model.scores(batch.column("text")))], ["key", "score"])

    rows = df.select(df[key].alias("key"), df[text].alias("text"))
    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, score double").withColumnRenamed("key", key)


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 4000, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """A model fitted in one task on at most ``sample_rows`` labelled documents; the toxic share is taken from all ``labels``."""
    share = labels.agg(F.avg(labels[label].cast("double"))).first()[0]
    share = share if share and share < 1 else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("key", key_arrow), ("text", pa.string()), ("toxic", pa.int32())])).sort_by("key")
        model = fit(rows["text"].combine_chunks(), rows["toxic"].to_numpy(), share)
        yield pa.record_batch([pa.array([model.weights.tobytes()], pa.binary()), pa.array([model.bias])], ["weights", "bias"])

    sample = labelled_sample(docs, labels, sample_rows, key, text, label)
    key_arrow = to_arrow_type(sample.schema["key"].dataType)
    found = sample.repartition(1).mapInArrow(run, "weights binary, bias double").first()
    return ToxicityModel(np.frombuffer(found["weights"], np.float32), found["bias"]) if found else fit(pa.array([], pa.string()), np.zeros(0))


def reject_toxic(df: DataFrame, model: ToxicityModel, threshold: float = 0.5, text: str = "text") -> DataFrame:
    """The rows of ``df`` that score under ``threshold``, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.scores(batch.column(text)) < threshold))

    return df.mapInArrow(run, df.schema)
