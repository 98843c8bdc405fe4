"""Token counts under a sentencepiece BPE model, without producing the tokens.

Texts are cut where no piece of the vocabulary can reach across, and each
distinct cut is counted once.  All cuts of a batch form one ragged array of
symbols.  In every step each cut merges its best pair, all cuts at the same
time; a cut drops out when no pair is left, and its surviving symbols are its
tokens.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from carelens.llm.text import Codes, in_portions, packed

SPACE = "▁"
NONE = np.iinfo(np.int64).max
# Cuts that a worker remembers between batches.
CACHE = 600_000


class TokenCounter:
    """Counts tokens as a sentencepiece BPE model with byte fallback makes them."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        plain = [i for i in range(model.get_piece_size())
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        score = {model.id_to_piece(i): model.get_score(i) for i in plain}
        place = {s: r for r, s in enumerate(sorted(set(score.values()), reverse=True))}
        self.symbol = {piece: i for i, piece in enumerate(score)}
        order = np.array([place[s] for s in score.values()], np.int64)
        pairs = [(self.symbol[p[:i]] << 32 | self.symbol[p[i:]], self.symbol[p])
                 for p in score for i in range(1, len(p)) if p[:i] in score and p[i:] in score]
        self.letter = np.full(0x110000, -1, np.int64)
        self.letter[[ord(p) for p in score if len(p) == 1]] = [i for p, i in self.symbol.items() if len(p) == 1]
        keys, made = (np.array(x, np.int64) for x in zip(*pairs))
        by_key = np.argsort(keys)
        self.keys, self.made = keys[by_key], made[by_key]
        self.order = np.append(order, NONE)
        # Pieces with a merge that comes before, or along with, their own.
        early = self.order[self.made] <= np.maximum(self.order[self.keys >> 32], self.order[self.keys & 0xFFFFFFFF])
        self.early = np.zeros(len(self.order), bool)
        self.early[self.keys[early] >> 32] = self.early[self.keys[early] & 0xFFFFFFFF] = True
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in score):
            raise ValueError("this vocabulary has pieces that reach across words")
        alone = "".join(re.escape(c) for c in "\n\r\t" if not any(c in p for p in score))
        pieces = (f"[{alone}]|" if alone else "") + f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+"
        # A run of blanks merges from its start, one blank at a time.  Where the
        # longest blank piece always splits off whole, it is cut off beforehand,
        # so very long runs take no longer than their length.
        blank = max([1] + [len(p) for p in score if set(p) == {SPACE}])
        runs = self.merge([SPACE * n for n in range(1, 2 * blank + 2)])
        if blank > 1 and (runs[blank + 1:] == runs[1:blank + 1] + 1).all():
            pieces = f"{SPACE}{{{blank}}}(?={SPACE}{{2}})|" + pieces
        self.cut = re.compile(pieces)
        self.codes, self.counts = Codes(), np.zeros(0, np.int64)

    def _made(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair merges into, or -1."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.made[at], -1)

    def merge(self, cuts: list[str]) -> np.ndarray:
        """Number of tokens of each non-empty cut."""
        sizes = np.fromiter(map(len, cuts), np.int64, len(cuts))
        letters = np.frombuffer("".join(cuts).encode("utf-32-le"), "<u4")
        symbol, owner = self.letter[letters], np.repeat(np.arange(len(cuts)), sizes)
        # A character that is no piece becomes its UTF-8 bytes.
        cost = np.where(symbol < 0, 1 + np.searchsorted([0x80, 0x800, 0x10000], letters, "right"), 1)
        total = np.bincount(owner, cost, len(cuts)).astype(np.int64)
        made = np.append(np.where(owner[1:] == owner[:-1], self._made(symbol[:-1], symbol[1:]), -1), -1)
        while len(symbol):
            rank = self.order[made]
            starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            lengths = np.diff(np.append(starts, len(owner)))
            best = np.minimum.reduceat(rank, starts)
            going = np.repeat(best < NONE, lengths)
            taken = (rank == np.repeat(best, lengths)) & going
            at = np.flatnonzero(taken)
            if not len(at):
                break
            # Overlapping pairs of one rank: every second one, from the left.
            place = np.arange(len(at))
            run = place - np.maximum.accumulate(np.where(np.concatenate(([False], np.diff(at) == 1)), 0, place))
            at = at[run % 2 == 0]
            at = self._until_early(at, symbol, made, owner)
            total -= np.bincount(owner[at], minlength=len(total))
            symbol[at] = made[at]
            going[at + 1] = False
            # Sequences without a pair leave; the rest close up.
            symbol, owner, made = symbol[going], owner[going], made[going]
            at = np.cumsum(going)[at] - 1
            beside = np.concatenate(([True], np.diff(at) > 1)) & (at > 0)
            touched = np.concatenate([at, at[beside] - 1])
            after = np.minimum(touched + 1, len(symbol) - 1)
            inside = (touched + 1 < len(symbol)) & (owner[after] == owner[touched])
            made[touched] = np.where(inside, self._made(symbol[touched], symbol[after]), -1)
        return total

    def _until_early(self, at: np.ndarray, symbol: np.ndarray, made: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Drop merges that must wait because one to their left opens a better pair."""
        some = np.flatnonzero(self.early[made[at]])
        if not len(some):
            return at
        pos, new = at[some], made[at[some]]
        end = len(symbol) - 1
        right = np.where((pos + 2 <= end) & (owner[np.minimum(pos + 2, end)] == owner[pos]), symbol[np.minimum(pos + 2, end)], -1)
        joined = (some > 0) & (at[some - 1] == pos - 2)
        left = np.where(joined, made[np.maximum(pos - 2, 0)], symbol[np.maximum(pos - 1, 0)])
        left = np.where((pos > 0) & (owner[np.maximum(pos - 1, 0)] == owner[pos]), left, -1)
        opens = np.minimum(self.order[self._made(new, right)], self.order[self._made(left, new)]) <= self.order[new]
        if not opens.any():
            return at
        first = np.full(int(owner[-1]) + 1, len(symbol))
        np.minimum.at(first, owner[pos[opens]], pos[opens])
        return at[at <= first[owner[at]]]

    def count_batch(self, texts: list[str], budget: int = 1 << 24) -> list[int]:
        """Number of tokens of each text; ``budget`` characters are worked on at once."""
        out = []
        for portion in in_portions(texts, budget):
            if len(self.codes) > CACHE:
                self.codes, self.counts = Codes(), self.counts[:0]
            cuts = [self.codes.of(self.cut.findall(SPACE + t.replace(" ", SPACE)) if t else []) for t in portion]
            if self.codes.fresh:
                self.counts = np.concatenate([self.counts, self.merge(self.codes.fresh)])
                self.codes.fresh = []
            out += [int(self.counts[c].sum()) for c in cuts]
        return out


_loaded: dict[str, TokenCounter] = {}


def counter(path: str) -> TokenCounter:
    """The counter of a model file, built once per worker process."""
    if path not in _loaded:
        _loaded[path] = TokenCounter(path)
    return _loaded[path]


def count_tokens(docs: DataFrame, path: str) -> DataFrame:
    """``doc`` and ``n_tokens`` of its whole text; a null or empty text has none.

    ``path`` names the model file on the executors.  Nothing is shuffled.
    """
    @F.pandas_udf("long")
    def counts(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(counter(path).count_batch([t or "" for t in batch]), dtype="int64")

    return packed(docs, n_tokens=counts(docs["text"]))
