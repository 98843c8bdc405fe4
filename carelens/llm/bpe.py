"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into pre-tokens, and equal pre-tokens have equal ids, so only the
distinct ones of a batch are encoded.  They are laid out side by side, and an
index maps each pair of neighbouring symbols that has a merge to all of its
positions.  Merges are applied in ascending rank: all positions of a pair at
once, after which only the lists of the pairs beside them change.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.text import Codes, in_portions, packed

PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# No pre-token reaches across these chunks: a word with the blank before it, or white space.
CHUNK = re.compile(r" ?[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+(?![\S\x1c-\x1f])|[^\S\x1c-\x1f]+")
# Chunks that a worker remembers between batches.
CACHE = 250_000


def byte_letters() -> dict[str, int]:
    """The printable letter that vocabulary files write for each byte."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBPE:
    """Encoder and decoder for a tokenizers file of the byte-level BPE kind."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters, vocab = byte_letters(), spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = 1 + max([*vocab.values(), *self.special.values()])
        self.pieces = np.full(size, b"", dtype=object)
        for token, i in vocab.items():
            self.pieces[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.pieces[i] = token.encode()
        self.first = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.first[byte] = vocab[letter]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._forget()

    def _forget(self) -> None:
        self.codes, self.ids = Codes(), np.zeros(0, "<u4")
        self.start, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's merge, -1 where there is none (or an end, -1)."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.ranks[at], -1)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all non-empty byte strings in a row, and how many each has."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        n, ends = int(sizes.sum()), np.cumsum(sizes)
        # A symbol of -1 between strings keeps pairs from crossing over.
        place = np.arange(n) + np.repeat(np.arange(len(words)), sizes) + 1
        symbol = np.full(n + len(words) + 2, -1, np.int64)
        symbol[place] = self.first[np.frombuffer(b"".join(words), np.uint8)]
        after, before = np.arange(1, len(symbol) + 1), np.arange(-1, len(symbol) - 1)
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def note(at: np.ndarray) -> None:
            """Add the pairs that start at these positions to the index."""
            rank = self._rank(symbol[at], symbol[after[at]])
            at, rank = at[rank >= 0], rank[rank >= 0]
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            cuts = np.flatnonzero(np.diff(rank)) + 1
            for r, part in zip(rank[np.concatenate(([0], cuts))].tolist() if len(rank) else [], np.split(at, cuts)):
                if r not in index:
                    index[r] = []
                    heapq.heappush(active, r)
                index[r].append(part)

        note(place)
        while active:
            r = heapq.heappop(active)
            at = index.pop(r)
            at = np.sort(np.concatenate(at)) if len(at) > 1 else at[0]
            at = at[self._rank(symbol[at], symbol[after[at]]) == r]
            if len(at) > 1:  # in a run like "aaaa" every second pair is taken, from the left
                chained = np.concatenate(([False], after[at[:-1]] == at[1:]))
                run = np.arange(len(at)) - np.maximum.accumulate(np.where(chained, 0, np.arange(len(at))))
                at = at[run % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            symbol[at], symbol[gone] = self.merged[r], -2
            after[at] = after[gone]
            before[after[at]] = at
            left = before[at]
            note(np.concatenate([at, left[np.concatenate(([True], left[1:] != at[:-1]))]]))
        ids = symbol[place]
        return ids[ids >= 0].astype("<u4"), np.add.reduceat((ids >= 0).astype(np.int64), ends - sizes)

    def _learn(self) -> None:
        """Encode the chunks that are new in this batch, together."""
        chunks, self.codes.fresh = self.codes.fresh, []
        tokens = [PRE_TOKEN.findall(c) for c in chunks]
        distinct = Codes()
        which = distinct.of([t for chunk in tokens for t in chunk])
        ids, size = self.merge([t.encode() for t in distinct.fresh])
        ids, size = self._laid_out(ids, np.cumsum(size) - size, size, which), size[which]
        per_chunk = np.fromiter(map(len, tokens), np.int64, len(tokens))
        size = np.add.reduceat(size, np.cumsum(per_chunk) - per_chunk)
        self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(size) - size])
        self.size, self.ids = np.concatenate([self.size, size]), np.concatenate([self.ids, ids])

    @staticmethod
    def _laid_out(ids: np.ndarray, start: np.ndarray, size: np.ndarray, which: np.ndarray) -> np.ndarray:
        """The id runs named by ``which``, one after another."""
        sizes = size[which]
        stops = np.cumsum(sizes)
        return ids[np.arange(stops[-1] if len(stops) else 0) + np.repeat(start[which] - stops + sizes, sizes)]

    def encode_batch(self, texts: list[str], budget: int = 1 << 23) -> Iterator[np.ndarray]:
        """The ids of each text; about ``budget`` characters are worked on at once."""
        for portion in in_portions(texts, budget):
            if len(self.codes) > CACHE:
                self._forget()
            parts = [self.cut.split(t) if self.cut else [t] for t in portion]
            chunks = [[self.codes.of(CHUNK.findall(p)) for p in text[::2]] for text in parts]
            if self.codes.fresh:
                self._learn()
            for text, pieces in zip(parts, chunks):
                out = [self._laid_out(self.ids, self.start, self.size, piece) for piece in pieces]
                for i, special in enumerate(text[1::2]):
                    out.insert(2 * i + 1, np.array([self.special[special]], "<u4"))
                yield out[0] if len(out) == 1 else np.concatenate(out)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(self.pieces[ids]).decode("utf-8", "replace")


_loaded: dict[str, ByteBPE] = {}


def tokenizer(path: str) -> ByteBPE:
    """The tokenizer of a file, read once per worker process."""
    if path not in _loaded:
        _loaded[path] = ByteBPE(path)
    return _loaded[path]


def encode(docs: DataFrame, path: str) -> DataFrame:
    """``doc``, its ``token_ids``, and ``decoded``, the text that they stand for.

    A null text counts as empty and has no ids.  ``path`` names the tokenizer
    file on the executors.  Special tokens that stand in a text become their own
    id, as the file asks.  Texts are encoded whole and where they are read, and
    decoded in the same worker: nothing is shuffled, and each task needs only one
    tokenizer in memory.
    """
    @F.pandas_udf("token_ids array<int>, decoded string")
    def ids(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = tokenizer(path)
        for batch in texts:
            found = [ids.view("<i4") for ids in bpe.encode_batch([t or "" for t in batch])]
            yield pd.DataFrame({"token_ids": found, "decoded": [bpe.decode(x) for x in found]})

    return packed(docs, made=ids(docs["text"])).select("doc", "made.*")


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """Add ``decoded``, the text of stored ``token_ids``; null ids count as none."""
    @F.pandas_udf("string")
    def text(batch: pd.Series) -> pd.Series:
        return pd.Series([tokenizer(path).decode(np.asarray([] if x is None else x, "<i8"))
                          for x in batch], dtype=object)

    return encoded.withColumn("decoded", text("token_ids"))


def round_trip(docs: DataFrame, path: str) -> DataFrame:
    """``doc`` with digests of its ids and of the text they decode to.

    The ids are digested and decoded in the worker that made them, so a text
    that takes 4 bytes per token does not travel back and forth.
    """
    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = tokenizer(path)
        for batch in texts:
            rows = [(len(x), sha256(x).hexdigest(), sha256(bpe.decode(x).encode()).hexdigest())
                    for x in bpe.encode_batch([t or "" for t in batch])]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return packed(docs, made=digests(docs["text"])).select("doc", "made.*")
