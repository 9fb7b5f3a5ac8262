"""Byte-level BPE encoding and decoding by forced boundaries.

Some pairs of neighbouring bytes occur inside no token of the vocabulary.  No merge can ever join the two
sides of such a pair, so it is a certain cut: the fragments between certain cuts are encoded on their own
and their ids concatenated.  Fragments are short and repeat often, which makes their ids cheap to keep.

The vocabulary comes from a ``tokenizers`` JSON file with a byte-level BPE model.  Its path must be readable
by every executor (or ship the file with ``spark.files`` and pass the name that ``SparkFiles`` gives).
Ids equal those of the tokenizers library for the same file with ``add_special_tokens=False``: the strings
of added tokens inside a text become their ids, and decoding gives them back.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from chromaflow.llm.batches import text_slices

# White space as the word pattern means it (Unicode's White_Space property).
WHITE = "".join(map(chr, [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
# The split of a text into words before merging, as byte-level BPE tokenizers with this vocabulary define it.
WORD = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+"
                     rf"|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
# A space after white space: only then can a split at spaces differ from a split into words.
SPACE_RUNS = [c + " " for c in WHITE]
SPACE_AFTER_WORD = regex.compile(rf"(?<=[^{WHITE}])(?= )", regex.V1)
# Entries a worker keeps per table, and the longest key kept; both bound memory, not what is encoded.
CACHE_ENTRIES, LONGEST_KEPT = 250_000, 64


def byte_letters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class _Kept(dict):
    """Results by key, made on first use; those of long keys are not kept.  When full, only those used again since the last time stay."""

    def __init__(self, make, entries: int = CACHE_ENTRIES):
        super().__init__()
        self.make, self.entries, self.older = make, entries, {}

    def __missing__(self, key):
        if len(key) > LONGEST_KEPT:
            return self.make(key)
        if len(self) >= self.entries:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        self[key] = value
        return value


class ByteBPE:
    """Encodes texts to ids (little-endian unsigned 32-bit integers in ``bytes``) and back."""

    def __init__(self, path: str):
        spec = json.load(open(path, encoding="utf-8"))
        letters = byte_letters()
        byte_of = {c: b for b, c in enumerate(letters)}
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocab = {t: bytes(byte_of[c] for c in t) for t in spec["model"]["vocab"] if t not in added}
        self._bytes = [b""] * (1 + max([*spec["model"]["vocab"].values(), *added.values()]))
        for token, raw in vocab.items():
            self._bytes[spec["model"]["vocab"][token]] = raw
        for content, token_id in added.items():
            self._bytes[token_id] = content.encode()
        # tokens merge in the order of their ids
        self._merges = tiktoken.Encoding(os.path.basename(path), pat_str=WORD.pattern, special_tokens={},
                                         mergeable_ranks={raw: spec["model"]["vocab"][token] for token, raw in vocab.items()})
        self._inside = {pair for raw in vocab.values() for pair in zip(raw, raw[1:])}
        self._added = {c: np.uint32(i).tobytes() for c, i in added.items()}
        self._at_added = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self._fragments = _Kept(self._encode_fragment, CACHE_ENTRIES // 4)
        self._words = _Kept(self._encode_word)
        self._pieces = _Kept(self._encode_piece)
        self._after_space = _Kept(self._encode_after_space)

    def fragments(self, word: bytes) -> list[bytes]:
        """``word`` cut at every pair of bytes that occurs inside no token."""
        if self._inside.issuperset(zip(word, word[1:])):
            return [word]
        cuts = [0, *(i for i, pair in enumerate(zip(word, word[1:]), 1) if pair not in self._inside), len(word)]
        return [word[a:b] for a, b in zip(cuts, cuts[1:])]

    def _encode_fragment(self, fragment: bytes) -> bytes:
        return array("I", self._merges._encode_single_piece(fragment)).tobytes()

    def _encode_word(self, word: str) -> bytes:
        fragments = self.fragments(word.encode())
        return self._encode_fragment(fragments[0]) if len(fragments) == 1 else b"".join(map(self._fragments.__getitem__, fragments))

    def _encode_after_space(self, piece: str) -> bytes:
        if piece.isalpha():
            return self._encode_word(" " + piece)
        if piece[:-1].isalpha() and piece[-1] in ",.":
            return self._after_space[piece[:-1]] + self._words[piece[-1]]
        return self._encode_piece(" " + piece)

    def _encode_piece(self, piece: str) -> bytes:
        return b"".join(map(self._words.__getitem__, WORD.findall(piece)))

    def _encode_plain(self, text: str) -> bytes:
        if not text:
            return b""
        for run in SPACE_RUNS:
            if run in text:
                return b"".join(map(self._pieces.__getitem__, SPACE_AFTER_WORD.split(text)))
        pieces = text.split(" ")
        head = self._pieces[pieces[0]] if pieces[0] else b""
        return head + b"".join(map(self._after_space.__getitem__, islice(pieces, 1, None)))

    def encode(self, text: str) -> bytes:
        if self._at_added is None or not self._at_added.search(text):
            return self._encode_plain(text)
        return b"".join(self._added.get(part) or self._encode_plain(part) for part in self._at_added.split(text))

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that form no character become U+FFFD, ids outside the vocabulary nothing."""
        known = ids[(ids >= 0) & (ids < len(self._bytes))]
        return b"".join(map(self._bytes.__getitem__, known.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load(path: str) -> ByteBPE:
    """The encoder of a vocabulary file, read once per worker."""
    return ByteBPE(path)


def default_tokenizer() -> str:
    """``byte_bpe_50k.json`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_texts(df: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, ids array<int>)`` for every row of ``df``; NULL and empty texts give an empty array.

    Rows are kept as they are: repeated keys give repeated rows, other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(tokenizer)
        for batch in text_slices(batches, "text"):
            ids = [bpe.encode(t or "") for t in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), dtype="<i4"))
            yield pa.record_batch([batch.column("key"), pa.ListArray.from_arrays(pa.array(ends), values)], ["key", "ids"])

    rows = df.select(df[key].alias("key"), df[text].alias("text"))
    return rows.mapInArrow(encode, f"key {rows.schema['key'].dataType.simpleString()}, ids array<int>").withColumnRenamed("key", key)


def decode_ids(df: DataFrame, tokenizer: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``(key, ids, text)`` for every row of ``df``; a NULL array gives an empty text."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(tokenizer)
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                column = batch.column("ids")
                values, ends = column.flatten().fill_null(-1).to_numpy(), np.cumsum(column.value_lengths().fill_null(0).to_numpy())
                texts = [bpe.decode(x) for x in np.split(values, ends[:-1])]
                yield pa.record_batch([batch.column("key"), column, pa.array(texts, pa.string())], ["key", "ids", "text"])

    rows = df.select(df[key].alias("key"), df[ids].alias("ids"))
    return rows.mapInArrow(decode, f"key {rows.schema['key'].dataType.simpleString()}, ids array<int>, text string").withColumnRenamed("key", key)
