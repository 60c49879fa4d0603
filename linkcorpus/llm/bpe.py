"""Byte-level BPE: encode texts to token ids and decode ids back to text.

The merges of a word are found with a segment tree over the ranks of its
adjacent symbol pairs. The root names the leftmost pair of the lowest rank;
merging it changes at most three leaves, so a word of n bytes costs O(n log n)
however long it is. Words repeat, so each Python worker keeps the ids of recent
words, with and without the punctuation around them, in caches of bounded size.
"""

from __future__ import annotations

import json
import re
import struct

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcorpus.llm.memory import give_back, kept

# How byte-level vocabularies split a text before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# Strings whose ids one cache of a Python worker holds before it starts afresh.
CACHED_WORDS = 500_000

# A space that doesn't stand before a visible character.
LONE_SPACE = re.compile(r" (?!\S)")

# Children of a node of the segment tree.
FAN_OUT = 16

_NO_PAIR = 1 << 62
_POSITION = (1 << 32) - 1


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write a byte as itself if printable, else as the next character from U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """The vocabulary of one tokenizer file with the ids of recently met words."""

    def __init__(self, spec: str):
        data = json.loads(spec)
        byte = _byte_of_character()
        vocab = data["model"]["vocab"]
        self.specials = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
        self.token_bytes = {i: bytes(byte[c] for c in t) for t, i in vocab.items() if t not in self.specials}
        self.token_bytes |= {i: t.encode() for t, i in self.specials.items()}
        self.byte_ids = {byte[t]: i for t, i in vocab.items() if len(t) == 1}
        self.merges = {}
        for rank, pair in enumerate(data["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocab[left], vocab[right]] = (rank, vocab[left + right])
        self.special_pattern = (
            regex.compile("(" + "|".join(map(regex.escape, sorted(self.specials, key=len, reverse=True))) + ")")
            if self.specials
            else None
        )
        self.words = _Remembered(lambda word: _packed(self.merge([self.byte_ids[b] for b in word.encode()])))
        self.pieces = _Remembered(lambda piece: b"".join(map(self.words.__getitem__, WORDS.findall(" " + piece))))

    def merge(self, ids: list[int]) -> list[int]:
        """Apply merges, always the leftmost of the lowest rank, until no pair can be merged."""
        pairs = len(ids) - 1
        if pairs < 1:
            return ids
        merges, ids = self.merges, list(ids)

        def leaf(i: int, j: int) -> int:
            found = merges.get((ids[i], ids[j]))
            return _NO_PAIR if found is None else found[0] << 32 | i

        levels = [[leaf(i, i + 1) for i in range(pairs)]]
        while len(levels[-1]) > FAN_OUT:
            below = levels[-1]
            levels.append([min(below[at : at + FAN_OUT]) for at in range(0, len(below), FAN_OUT)])
        leaves = levels[0]
        after, before = list(range(1, pairs + 2)), list(range(-1, pairs))
        while (lowest := min(levels[-1])) != _NO_PAIR:
            i = lowest & _POSITION
            j = after[i]
            ids[i] = merges[ids[i], ids[j]][1]
            ids[j] = -1
            k = after[i] = after[j]
            if j < pairs:
                leaves[j] = _NO_PAIR
            if k <= pairs:
                before[k] = i
                leaves[i] = leaf(i, k)
            else:
                leaves[i] = _NO_PAIR
            first = before[i]
            if first >= 0:
                leaves[first] = leaf(first, i)
            if len(levels) == 1:
                continue
            changed = {max(first, 0), i, min(j, pairs - 1)}
            for below, above in zip(levels, levels[1:], strict=False):
                changed = {node // FAN_OUT for node in changed}
                for node in changed:
                    above[node] = min(below[node * FAN_OUT : (node + 1) * FAN_OUT])
        return [i for i in ids if i >= 0]

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if self.special_pattern is None or not any(t in text for t in self.specials):
            return self._encode_plain(text)
        parts = self.special_pattern.split(text)
        return b"".join(
            _packed([self.specials[part]]) if n % 2 else self._encode_plain(part) for n, part in enumerate(parts)
        )

    def _encode_plain(self, text: str) -> bytes:
        """Encode a text without special tokens.

        A space before a visible character always begins a word, so a text whose
        spaces all stand there can be cut at them and looked up piece by piece.
        """
        if LONE_SPACE.search(text):
            return b"".join(map(self.words.__getitem__, WORDS.findall(text)))
        first, *rest = text.split(" ")
        return b"".join(map(self.words.__getitem__, WORDS.findall(first))) + b"".join(map(self.pieces.__getitem__, rest))

    def decode(self, ids: bytes) -> str:
        tokens = np.frombuffer(ids, "<u4").tolist()
        return b"".join(map(self.token_bytes.__getitem__, tokens)).decode("utf-8", "replace")


class _Remembered(dict):
    """Results of a function of short strings, emptied when it holds CACHED_WORDS of them."""

    def __init__(self, function):
        self.function = function

    def __missing__(self, string: str) -> bytes:
        found = self.function(string)
        if len(string) <= 64:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[string] = found
        return found


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _tokenizer(spec) -> ByteBpe:
    """The tokenizer of a broadcast file, which a worker process keeps until it needs another model."""
    return kept(("tokenizer", hash(spec.value)), lambda: ByteBpe(spec.value))


def _functions(df: DataFrame, tokenizer_file: str):
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = df.sparkSession.sparkContext.broadcast(f.read())

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        give_back()
        bpe = _tokenizer(spec)
        return texts.map(lambda t: bpe.encode(t or ""))

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        bpe = _tokenizer(spec)
        return ids.map(lambda i: bpe.decode(i or b""))

    @F.pandas_udf("token_ids binary, decoded string")
    def encode_and_decode(texts: pd.Series) -> pd.DataFrame:
        give_back()
        bpe = _tokenizer(spec)
        ids = texts.map(lambda t: bpe.encode(t or ""))
        return pd.DataFrame({"token_ids": ids, "decoded": ids.map(bpe.decode)})

    return encode, decode, encode_and_decode


def encode_documents(
    docs: DataFrame, tokenizer_file: str, text: str = "text", id: str = "doc_id", decoded: bool = False
) -> DataFrame:
    """Token ids of every whole text: ``id, token_ids, n_tokens``.

    ``token_ids`` packs the ids as little-endian unsigned 32-bit integers, the
    usual layout of training shards. Special tokens spelled out in a text get
    their own id; none are added. A null or empty text has no tokens. Repeated
    rows stay, and other columns of ``docs`` are not read. The tokenizer file is
    read on Spark's driver and sent to the workers.

    With ``decoded``, the ids are decoded again in the same pass, as a column of
    that name. ``decode_documents`` after this function would encode twice,
    because Spark repeats a function inside one that reads its result.
    """
    encode, _, encode_and_decode = _functions(docs, tokenizer_file)
    if decoded:
        ids = docs.select(F.col(id), encode_and_decode(F.col(text)).alias("both")).select(id, "both.*")
    else:
        ids = docs.select(F.col(id), encode(F.col(text)).alias("token_ids"))
    return ids.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``decoded``, the text of ``token_ids`` with special tokens spelled out; null ids give an empty text."""
    _, decode, _ = _functions(encoded, tokenizer_file)
    return encoded.withColumn("decoded", decode(F.col("token_ids")))


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and decode every document and return digests of both sides.

    ``doc_id, n_tokens, ids_sha256`` (of the packed ids) and ``decoded_sha256``
    (of the decoded text in UTF-8). A text that survives the round trip has the
    digest of the original, so a corpus can be verified without comparing texts.
    """
    return encode_documents(docs, tokenizer_file, decoded=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
