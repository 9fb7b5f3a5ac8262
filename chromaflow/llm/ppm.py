"""Language-model scores by prediction by partial matching (PPM), beside a word-unigram baseline.

The model is a trie of byte contexts with counts from all training texts.  A byte is predicted from the longest
context that the trie knows; if it never followed there, the model escapes to the next shorter context, where the
bytes it has already ruled out are excluded.  The chance to escape is that
of followers the trie does not hold, to which each one it holds gives half of one occurrence.  Every text ends with a byte that UTF-8 never uses, which also fills the contexts at its
start.  The log probabilities of all bytes add up to the text's score.

Every string of training counts, however rare, so the trie grows with the corpus and no task holds all of it.  It is cut
into parts by the last ``SHORT`` bytes of the context.  Each block of texts asks the parts for the scores of its distinct
strings, and the answers return to the block.  Shorter contexts reach across the parts, but strings of up to ``SHORT``
bytes are few in any text, so every part gets the counts of all of them.  The baseline's word counts go the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chromaflow.llm.shingles import lower_ascii, mix, text_runs, word_hashes
from chromaflow.session import new_work_dir

ORDER = 5
SHORT = 3
END = 0xFF
# Strings that are gathered before equal ones are merged, text of a block, and text per part of the tables of strings and words.
MERGE = 4_000_000
BLOCK_BYTES = 32 << 20
PART_BYTES = 64 << 20
END_WORD = np.uint64(0x5851F42D4C957F2D)


def byte_strings(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of a run of texts, and each text's end, as one number with the ``ORDER`` bytes before it; and where each text's begin."""
    n = len(offsets) - 1
    padded = np.full(len(data) + n * (ORDER + 1), END, dtype=np.uint64)
    text = np.repeat(np.arange(n), np.diff(offsets))
    padded[np.arange(len(data)) + text * (ORDER + 1) + ORDER] = lower_ascii(data)
    strings = np.zeros(len(padded) - ORDER if n else 0, dtype=np.uint64)
    for k in range(ORDER + 1):
        strings = (strings << np.uint64(8)) | padded[k:k + len(strings)]
    begins = offsets + np.arange(n + 1) * (ORDER + 1)
    real = np.ones(len(strings), dtype=bool)
    for k in range(ORDER):  # strings that end in the filling before the next text
        real[begins[1:-1] - 1 - k] = False
    return strings[real], offsets + np.arange(n + 1)


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, sorted, and the sum of each one's counts."""
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place, counts, len(distinct)).astype(np.int64)


class Tally:
    """Sums the counts of equal keys that come piece by piece."""

    def __init__(self) -> None:
        self.keys, self.counts, self.held, self.limit = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0, MERGE

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.keys.append(keys)
        self.counts.append(counts)
        self.held += len(keys)
        if self.held > self.limit:
            self.limit = MERGE + 2 * len(self.merged()[0])

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = summed(np.concatenate(self.keys), np.concatenate(self.counts))
        self.keys, self.counts, self.held = [keys], [counts], len(keys)
        return keys, counts


class Places:
    """Finds the places of numbers in a sorted array: by one look into a table, or by bisection where slots clash."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        bits = max(4, int(4 * len(keys)).bit_length())
        self.shift = np.uint64(64 - bits)
        slot = self._slot(keys)
        self.table = np.full(1 << bits, -1, dtype=np.int32)
        self.table[slot] = np.arange(len(keys))
        self.table[np.flatnonzero(np.bincount(slot, minlength=1 << bits) > 1)] = -2

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, -1 if it is missing."""
        if not len(self.keys):
            return np.full(len(keys), -1, dtype=np.int64)
        at = self.table[self._slot(keys)].astype(np.int64)
        clash = np.flatnonzero(at == -2)
        at[clash] = np.minimum(np.searchsorted(self.keys, keys[clash]), len(self.keys) - 1)
        at[self.keys[at] != keys] = -1
        return at


class ContextTrie:
    """``strings[k]`` and ``counts[k]`` hold the known strings of ``k + 1`` bytes, sorted, and how often they occur.

    ``contexts[k]`` and ``totals[k]`` hold what precedes their last bytes, sorted, and how often that occurs before any
    byte, known string or not.
    """

    def __init__(self, strings: list[np.ndarray], counts: list[np.ndarray], contexts: list[np.ndarray], totals: list[np.ndarray]):
        self.strings = [Places(s) for s in strings]
        self.counts = [c.astype(np.float64) for c in counts]
        self.contexts, self.total, self.escape, self.below, self.spared = [Places(c) for c in contexts], [], [], [], []
        for k, (s, c) in enumerate(zip(strings, self.counts)):
            owner, size = self.contexts[k].find(s >> np.uint64(8)), len(contexts[k])
            self.total.append(totals[k].astype(np.float64))
            # unknown followers, and half of one occurrence of each known one
            self.escape.append(self.total[k] - np.bincount(owner, c - 0.5, size))
            # what an escape to the next shorter context rules out there: occurrences, and their share of its escape
            shorter = self.counts[k - 1][self.strings[k - 1].find(s & np.uint64((1 << 8 * k) - 1))] if k and len(s) else np.zeros(len(s))
            self.below.append(np.bincount(owner, shorter, size))
            self.spared.append(np.bincount(owner, minlength=size) * 0.5)
        self.direct = np.log10((self.counts[-1] - 0.5) / self.total[-1][owner])

    def log10(self, strings: np.ndarray) -> np.ndarray:
        """The log probability of each string's last byte after the others."""
        at = self.strings[-1].find(strings)
        out = np.where(at >= 0, self.direct[at] if len(self.direct) else 0.0, 0.0)
        left = np.flatnonzero(at < 0)
        longer = np.full(len(left), -1)
        for k in range(len(self.strings) - 1, -1, -1):
            string = strings[left] & np.uint64((1 << 8 * (k + 1)) - 1)
            context = self.contexts[k].find(string >> np.uint64(8))
            known = context >= 0
            total, escape = (np.where(known, x[k][context] if len(x[k]) else 0.0, 0.0) for x in (self.total, self.escape))
            if k + 1 < len(self.strings):
                ruled_out = longer >= 0
                total[ruled_out] -= self.below[k + 1][longer[ruled_out]]
                escape[ruled_out] -= self.spared[k + 1][longer[ruled_out]]
            place = self.strings[k].find(string)
            hit = place >= 0
            out[left[hit]] += np.log10((self.counts[k][place[hit]] - 0.5) / total[hit])
            escaped = ~hit & known & (escape > 0) & (escape < total)
            out[left[escaped]] += np.log10(escape[escaped] / total[escaped])
            left, longer = left[~hit], context[~hit]
        out[left] -= np.log10(max(1, 256 - len(self.strings[0].keys)))
        return out


def build_trie(strings: np.ndarray, counts: np.ndarray, short: np.ndarray, short_counts: np.ndarray) -> ContextTrie:
    """The trie of the given strings of ``ORDER + 1`` bytes, with all strings of up to ``SHORT`` bytes from ``short``."""
    known = []
    for k in range(ORDER + 1):
        of, n = (short, short_counts) if k < SHORT else (strings, counts)
        known.append(summed(of & np.uint64((1 << 8 * (k + 1)) - 1), n))
    before = [summed(s >> np.uint64(8), n) for s, n in known]
    return ContextTrie([s for s, _ in known], [n for _, n in known], [s for s, _ in before], [n for _, n in before])


def string_parts(strings: np.ndarray, parts: int) -> np.ndarray:
    """The part of the trie that holds each string's contexts of at least ``SHORT`` bytes."""
    context = (strings >> np.uint64(8)) & np.uint64((1 << 8 * SHORT) - 1)
    return (mix(context) % np.uint64(parts)).astype(np.int64)


def read_blocks(df: DataFrame, parts: int, key_type: str) -> DataFrame:
    """Blocks of texts, each as one row of texts (part -1) and one row for each part of its distinct words and strings.

    Input columns are ``key, text, learn``.  Rows of words have parts from 0, rows of strings from ``parts``; ``counts``
    says how often each occurs in texts to learn from.  Strings are given by their differences.  Part -2 has the block's
    learnt strings of ``SHORT`` bytes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("block", pa.int64()), ("part", pa.int32()), ("keys", pa.list_(key_arrow)), ("sizes", pa.list_(pa.int64())),
                            ("asked", pa.binary()), ("counts", pa.binary())])
        keys, sizes, texts, words, strings, held = [], [], [], Tally(), Tally(), 0
        block = TaskContext.get().partitionId() << 32

        def passed_on() -> pa.RecordBatch:
            rows = [{"block": block, "part": -1, "keys": pa.concat_arrays(keys).to_pylist(), "sizes": np.concatenate(sizes),
                     "asked": pa.compress(np.concatenate(texts).tobytes(), "zstd", asbytes=True)}]
            distinct, n = words.merged()
            bounds = np.searchsorted(distinct, part_bounds(parts))
            rows += [{"block": block, "part": p, "asked": distinct[a:b].tobytes(), "counts": n[a:b].astype(np.uint32).tobytes()}
                     for p, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if a < b]
            distinct, n = strings.merged()
            short, short_n = summed(distinct[n > 0] & np.uint64((1 << 8 * SHORT) - 1), n[n > 0])
            rows.append({"block": block, "part": -2, "asked": short.tobytes(), "counts": short_n.astype(np.uint32).tobytes()})
            part = string_parts(distinct, parts)
            order = np.argsort(part, kind="stable")
            distinct, n, bounds = distinct[order], n[order].astype(np.uint32), np.searchsorted(part[order], np.arange(parts + 1))
            rows += [{"block": block, "part": parts + p, "asked": np.diff(distinct[a:b], prepend=np.uint64(0)).tobytes(), "counts": n[a:b].tobytes()}
                     for p, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if a < b]
            return pa.RecordBatch.from_pylist(rows, schema)

        for batch in batches:
            flags = batch.column("learn").to_numpy(zero_copy_only=False)
            for first, last, offsets, data in text_runs(batch.column("text")):
                learn = flags[first:last]
                for tally, (found, n) in ((words, text_words(offsets, data)), (strings, text_strings(offsets, data))):
                    learnt = np.repeat(learn, n)
                    tally.add(*np.unique(found[learnt], return_counts=True))
                    others = np.unique(found[~learnt])
                    tally.add(others, np.zeros(len(others), np.int64))
                keys.append(batch.column("key").slice(first, last - first))
                sizes.append(np.diff(offsets))
                texts.append(data)
                held += len(data)
                if held >= BLOCK_BYTES:
                    yield passed_on()
                    keys, sizes, texts, words, strings, held, block = [], [], [], Tally(), Tally(), 0, block + 1
        if keys:
            yield passed_on()

    key_arrow = pa.int64() if key_type == "bigint" else pa.int32() if key_type == "int" else pa.string()
    return df.mapInArrow(run, f"block bigint, part int, keys array<{key_type}>, sizes array<bigint>, asked binary, counts binary")


def text_words(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of a run of texts, each text's followed by an end, and their number in each text."""
    found, n = word_hashes(offsets, data)
    return np.insert(found, np.cumsum(n), END_WORD), n + 1


def text_strings(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The byte strings of a run of texts and their number in each text."""
    strings, begins = byte_strings(offsets, data)
    return strings, np.diff(begins)


def part_bounds(parts: int) -> np.ndarray:
    """The first word hash of each part; the last bound lies beyond all but the highest hash."""
    return np.array([*((i << 64) // parts for i in range(parts)), (1 << 64) - 1], dtype=np.uint64)


def word_counts(asked: DataFrame) -> DataFrame:
    """``(block, part, counts, tokens, kinds)``: for each row of ``asked`` how often its words occur in training, in their order.

    ``tokens`` and ``kinds`` are all training tokens and distinct ones of the part, given in one row of it.
    """
    def answer(table: pa.Table) -> pa.Table:
        words = [np.frombuffer(w, dtype=np.uint64) for w in table["asked"].to_pylist()]
        learned = np.concatenate([np.frombuffer(c, dtype=np.uint32) for c in table["counts"].to_pylist()])
        distinct, place = np.unique(np.concatenate(words), return_inverse=True)
        total = np.bincount(place, learned, len(distinct))
        found = np.split(total[place].astype("<u8"), np.cumsum([len(w) for w in words])[:-1])
        once = np.arange(len(words)) == 0
        return pa.table({"block": table["block"], "part": table["part"], "counts": pa.array([f.tobytes() for f in found], pa.binary()),
                         "tokens": pa.array(np.where(once, int(total.sum()), 0)), "kinds": pa.array(np.where(once, int((total > 0).sum()), 0))})

    return asked.groupBy("part").applyInArrow(answer, "block bigint, part int, counts binary, tokens bigint, kinds bigint")


def short_strings(blocks: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All learnt strings of ``SHORT`` bytes and how often they occur."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally()
        for batch in batches:
            for strings, n in zip(batch.column("asked").to_pylist(), batch.column("counts").to_pylist()):
                tally.add(np.frombuffer(strings, np.uint64), np.frombuffer(n, np.uint32))
        strings, n = tally.merged()
        yield pa.record_batch([pa.array(strings.view(np.int64)), pa.array(n)], ["string", "n"])

    found = (blocks.where("part = -2").select("asked", "counts").mapInArrow(add_up, "string bigint, n bigint")
             .groupBy("string").agg(F.sum("n").alias("n")).toArrow())
    return found["string"].to_numpy().astype(np.uint64), found["n"].to_numpy()


def string_scores(asked: DataFrame, short: np.ndarray, short_counts: np.ndarray) -> DataFrame:
    """``(block, part, answers)``: for each row of ``asked`` the log10 probability of each string's last byte, in their order."""
    def answer(table: pa.Table) -> pa.Table:
        tally = Tally()
        rows = [np.frombuffer(s, np.uint64) for s in table["asked"].to_pylist()]
        for row, n in zip(rows, table["counts"].to_pylist()):
            tally.add(np.cumsum(row, dtype=np.uint64), np.frombuffer(n, np.uint32))
        strings, n = tally.merged()
        scores, places = build_trie(strings[n > 0], n[n > 0], short, short_counts).log10(strings), Places(strings)
        return pa.table({"block": table["block"], "part": table["part"],
                         "answers": pa.array([scores[places.find(np.cumsum(row, dtype=np.uint64))].tobytes() for row in rows], pa.binary())})

    return asked.groupBy("part").applyInArrow(answer, "block bigint, part int, answers binary")


def score_texts(df: DataFrame, learn: str = "true", key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_tokens, n_known, train_tokens, base_score, score)`` for every row of ``df``.

    ``learn`` is a SQL condition that says which rows the model learns from.  ``score`` is the PPM model's log10
    probability of the text with A-Z lower-cased.  ``base_score`` is that of its words and one end under add-half
    unigram counts; ``n_known`` of the ``n_tokens`` tokens occur in training, which has ``train_tokens``.  A NULL text
    is empty: one end.  Keys may be integers or strings, repeated or NULL; every row is scored.
    """
    spark, path = df.sparkSession, new_work_dir(df.sparkSession, "ppm")
    rows = df.select(df[key].alias("key"), df[text].alias("text"), F.coalesce(F.expr(learn), F.lit(False)).alias("learn"))
    key_type = rows.schema["key"].dataType.simpleString()
    parts = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES
    read_blocks(rows, parts, key_type).write.option("compression", "zstd").parquet(f"{path}/blocks")
    blocks = spark.read.parquet(f"{path}/blocks")
    asked = blocks.select("block", "part", "asked", "counts")
    word_counts(asked.where(f"part >= 0 and part < {parts}")).write.option("compression", "zstd").parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    tokens, kinds = counts.agg(F.sum("tokens"), F.sum("kinds")).first()
    scale = (tokens or 0) + 0.5 * ((kinds or 0) + 1)
    answers = counts.select("block", "part", F.col("counts").alias("answers")).union(string_scores(asked.where(f"part >= {parts}"), *short_strings(blocks)))

    def add_up(block: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("part")
        of_words = answers["part"].to_numpy() < parts
        known, scores = (np.frombuffer(b"".join(answers["answers"].filter(pa.array(which)).to_pylist()), dtype=kind)
                         for which, kind in ((of_words, "<u8"), (~of_words, "<f8")))
        sizes = block["sizes"].combine_chunks().flatten().to_numpy()
        offsets = np.concatenate(([0], np.cumsum(sizes)))
        data = pa.decompress(block["asked"][0].as_py(), int(offsets[-1]), "zstd")
        texts = pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), data)
        words, strings = (np.unique(np.concatenate([np.unique(split(*run)[0]) for _, _, *run in text_runs(texts)])) for split in (text_words, text_strings))
        by_part = np.empty(len(strings))
        by_part[np.argsort(string_parts(strings, parts), kind="stable")] = scores
        word_places, string_places, base, found = Places(words), Places(strings), np.log10((known + 0.5) / scale), []
        for _, _, *run in text_runs(texts):
            (w, n_tokens), (s, n_bytes) = text_words(*run), text_strings(*run)
            number, begins = word_places.find(w), np.cumsum(n_tokens) - n_tokens
            found.append((n_tokens, np.add.reduceat((known > 0).astype(np.int64)[number], begins), np.add.reduceat(base[number], begins),
                          np.add.reduceat(by_part[string_places.find(s)], np.cumsum(n_bytes) - n_bytes)))
        return pa.table([block["keys"].combine_chunks().flatten(), *map(np.concatenate, zip(*found))], ["key", "n_tokens", "n_known", "base_score", "score"])

    found = (blocks.where("part = -1").select("block", "keys", "sizes", "asked").groupBy("block").cogroup(answers.groupBy("block"))
             .applyInArrow(add_up, f"key {key_type}, n_tokens bigint, n_known bigint, base_score double, score double"))
    return found.select(F.col("key").alias(key), "n_tokens", "n_known", F.lit(tokens or 0).cast("bigint").alias("train_tokens"), "base_score", "score")
