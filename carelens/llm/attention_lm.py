"""Language-model scores: a small causal self-attention model over subword ids.

Texts count in lower case as words in a row, followed by an end.  The most
frequent words are one subword each; all others are cut into pieces of up to
three bytes, of which the most frequent have ids.  The model predicts the class
of the next subword (a very frequent word, or a kind of subword and its first
byte) by attention over those before it.  The subwords of a class are the leaves
of a binary tree in alphabetical order; the same hidden state chooses a side at
each of its nodes, starting from the corpus counts.  All factors are normalised, so their
product is the probability of the text.

Words that are not frequent enough for an id of their own keep their counts in a
table, which grows with the corpus.  After the first piece of such a word, its
share among the counted words that start alike takes the place of its other
pieces.  Only words without a count are spelled to the end; their share is that
of the words seen once.

A text is scored in overlapping windows.  Each scores its second half, with at
least half a window of context, so every subword is scored once.  Beside the
model stands a word-frequency baseline with add-one smoothing.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.session import checkpoint_dir

WINDOW, STEP, WIDTH, CLASSES = 32, 16, 16, 128
# Pieces with an id, and subwords with a class or an embedding of their own.
PIECES, OWN_CLASS, EMBEDDED = 50_000, 60, 1 << 10
# Weight vectors of tree nodes: the most frequent nodes have their own, the others share the last ``SHARED``.
NODES, SHARED = 1 << 13, 1 << 10
# Words whose counts go to every worker; the counts of all others are joined.
COMMON_WORDS, COMMON_BYTES = 400_000, 64
# Windows that a task shuffles at a time while it trains.
PORTION = 8192
# Windows that one model is trained on in a round, before the models' mean is taken.
WINDOWS_PER_MODEL = 100_000
END = b""
# log10 of the number of pieces of three bytes.
SPELLED = 3 * np.log10(256)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def pieces_of(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Piece codes of words in a row, and each word's number of pieces.

    A code has the piece's bytes, and bit 24 for the first piece of a word.  An
    end is one piece without bytes.
    """
    size = np.fromiter(map(len, words), np.int64, len(words))
    data = np.frombuffer(b"".join(words) + b"\0\0\0", np.uint8).astype(np.int32)
    count = np.maximum(1, (size + 2) // 3)
    word = np.repeat(np.arange(len(words)), count)
    nth = np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count)
    at, left = (np.cumsum(size) - size)[word] + 3 * nth, size[word] - 3 * nth
    code = np.where(left > 0, data[at], 0) | np.where(left > 1, data[at + 1] << 8, 0) | np.where(left > 2, data[at + 2] << 16, 0)
    return code | (nth == 0).astype(np.int32) << 24, count


class Subwords:
    """Ids and classes of frequent words and pieces, and the tree of each class.

    ``words`` are the common words by falling count.  Those seen twice or more have
    ids 0, 1, ...; words seen once teach the model how unseen ones are spelled.
    The id after the words stands for all pieces without one, seen ``others`` times.
    ``starts`` and ``once`` count, for that id and each piece, the words without an id
    that start with it, and those of them seen only once.

    All of it is held in arrays; the dictionary of the words is made by the workers.
    """

    def __init__(self, words: list[bytes], counts: np.ndarray, code: np.ndarray, code_count: np.ndarray,
                 others: int = 0, starts: np.ndarray | None = None, once: np.ndarray | None = None):
        self.text, self.ends = b"".join(words), np.cumsum([len(w) for w in words], dtype=np.int64)
        self.rare = n = int(np.count_nonzero(counts > 1))
        share = np.concatenate([counts[:n], [others + 1], code_count]).astype(float)
        first = np.array([w[0] if w else 0 for w in words[:n]], np.int64)
        kind = np.concatenate([np.where(np.arange(n) < OWN_CLASS, (1 << 20) + np.arange(n), first), [1 << 10],
                               2 << 10 | code >> 24 << 8 | code & 0xFF]).astype(np.int64)
        kinds, at = np.unique(kind, return_inverse=True)
        group = np.full(len(kinds), CLASSES - 1)
        top = np.argsort(-np.bincount(at, share), kind="stable")[:CLASSES - 1]
        group[top] = np.arange(len(top))
        self.group = group[at]
        self.frequency = np.bincount(self.group, share, CLASSES) + 1
        self._grow(words[:n], code, share)
        none = np.zeros(1 + len(code))
        starts, once = (np.concatenate([np.zeros(n), none if x is None else x]) for x in (starts, once))
        # What a word's first piece leaves to a counted word, per count, and to all words without a count.
        self.counted = -np.log10(starts + once + 1)
        self.uncounted = np.log10(once + 1) + self.counted
        order = np.argsort(code)
        self.codes, self.code_ids = np.append(code[order], 1 << 25), np.append(n + 1 + order, n)
        # Frequent subwords have their own input embedding, the others that of their class.
        self.input = EMBEDDED + self.group
        own = np.argsort(-share, kind="stable")[:EMBEDDED]
        self.input[own] = np.arange(len(own))
        self.start = EMBEDDED + CLASSES

    @cached_property
    def place(self) -> dict[bytes, int]:
        """Each common word's place."""
        ends = self.ends.tolist()
        return {self.text[a:b]: i for i, (a, b) in enumerate(zip([0, *ends], ends))}

    def _grow(self, words: list[bytes], code: np.ndarray, share: np.ndarray) -> None:
        """Cut each class into halves of about equal count, down to single subwords.

        A node is named by the place in the order at which its right side starts,
        so every node has a name of its own; 0 stands for none.
        """
        pieces = [bytes((c & 0xFF, c >> 8 & 0xFF, c >> 16 & 0xFF)) for c in code.tolist()]
        spelling = [*words, b"", *pieces]
        order = np.lexsort((np.array(spelling), self.group))
        self.leaf = np.empty(len(order), np.int32)
        self.leaf[order] = np.arange(len(order))
        mass = np.concatenate([[0], np.cumsum(share[order])])
        # Of each node: its left and right side, its weight vector and its lean, side by side for one look-up.
        self.tree = np.zeros((len(order), 4), np.int32)
        left, right, vector, lean = *self.tree.T[:3], self.tree.view(np.float32)[:, 3]
        weight = np.zeros(len(order))
        cuts = np.searchsorted(self.group[order], np.arange(CLASSES + 1))
        self.root = np.zeros(CLASSES, np.int32)
        low, high, side, parent = cuts[:-1], cuts[1:], self.root, np.arange(CLASSES)
        many = high - low > 1
        low, high, parent = low[many], high[many], parent[many]
        sides = np.zeros(len(low), bool)
        while len(low):
            node = np.clip(np.searchsorted(mass, (mass[low] + mass[high]) / 2), low + 1, high - 1)
            if side is self.root:
                side[parent], side = node, None
            else:
                right[parent[sides]], left[parent[~sides]] = node[sides], node[~sides]
            lean[node] = np.log((mass[high] - mass[node]) / (mass[node] - mass[low]))
            weight[node] = mass[high] - mass[low]
            low, high = np.concatenate([low, node]), np.concatenate([node, high])
            parent, sides = np.tile(node, 2), np.repeat([False, True], len(node))
            many = high - low > 1
            low, high, parent, sides = low[many], high[many], parent[many], sides[many]
        vector[:] = NODES - SHARED + np.arange(len(order)) % SHARED
        own = np.argsort(-weight, kind="stable")[:NODES - SHARED]
        vector[own] = np.arange(len(own))

    def choices(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The sides to take to each subword: its place in ``ids``, the node's vector and lean, and 1 for right or -1."""
        at, leaf = np.arange(len(ids)), self.leaf[ids]
        node, found = self.root[self.group[ids]], []
        while True:
            inner = np.flatnonzero(node)
            if not len(inner):
                break
            at, leaf, node = at[inner], leaf[inner], node[inner]
            right, looked_up = leaf >= node, self.tree.take(node, axis=0)
            found.append((at, looked_up[:, 2], looked_up.view(np.float32)[:, 3], np.where(right, np.float32(1), np.float32(-1))))
            node = np.where(right, looked_up[:, 1], looked_up[:, 0])
        if not found:
            return at[:0], leaf[:0], np.zeros(0, np.float32), np.zeros(0, np.float32)
        return tuple(np.concatenate(part) for part in zip(*found))

    def encode(self, words: list[bytes], found: np.ndarray) -> np.ndarray:
        """Subword ids of a text; ``found`` has each word's place among the common ones, or -1."""
        whole = (found >= 0) & (found < self.rare)
        if whole.all():
            return found
        code, count = pieces_of([words[i] for i in np.flatnonzero(~whole)])
        size = np.ones(len(words), np.int64)
        size[~whole] = count
        out = np.repeat(np.where(whole, found, -1), size)
        at = np.searchsorted(self.codes, code)
        out[out < 0] = np.where(self.codes[at] == code, self.code_ids[at], self.rare)
        return out

    def places(self, words: list[bytes]) -> np.ndarray:
        return np.array([self.place.get(w, -1) for w in words])

    def windows(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Input windows of a text, and its piece ids by window, -1 after the end."""
        n = -(-len(ids) // STEP) * STEP
        before = np.full(WINDOW - STEP + 1 + n, self.start, np.int64)
        before[WINDOW - STEP + 1:WINDOW - STEP + 1 + len(ids)] = self.input[ids]
        targets = np.full(n, -1, np.int64)
        targets[:len(ids)] = ids
        return np.lib.stride_tricks.sliding_window_view(before, WINDOW)[::STEP][:n // STEP], targets.reshape(-1, STEP)


def add_rows(out: np.ndarray, rows: np.ndarray, changes: np.ndarray) -> None:
    """Add ``changes`` to the ``rows`` of ``out``, which may repeat; both have an even number of columns."""
    # Seen as complex numbers, two columns need one place.
    out, changes = out.view(np.complex64), changes.view(np.complex64)
    width = out.shape[1]
    np.add.at(out.reshape(-1), (rows[:, None] * width + np.arange(width)).reshape(-1), changes.reshape(-1))


def adam(part: np.ndarray, moment: np.ndarray, square: np.ndarray, gradient: np.ndarray, rate: float, step: int) -> None:
    """One step of Adam in place; the gradient is used up."""
    change = gradient * gradient
    change -= square
    change *= 0.01
    square += change
    gradient -= moment
    gradient *= 0.1
    moment += gradient
    np.divide(square, 1 - 0.99 ** step, out=change)
    np.sqrt(change, out=change)
    change += 1e-8
    np.multiply(moment, rate / (1 - 0.9 ** step), out=gradient)
    gradient /= change
    part -= gradient


@dataclass
class Attention:
    """One causal attention head between an embedding, a softmax over classes and their trees."""
    embed: np.ndarray
    query: np.ndarray
    near: np.ndarray
    out: np.ndarray
    bias: np.ndarray
    nodes: np.ndarray

    @classmethod
    def new(cls, frequency: np.ndarray, seed: int = 0) -> Attention:
        rng = np.random.default_rng(seed)

        def draw(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        return cls(draw(EMBEDDED + 1 + CLASSES, WIDTH, scale=0.5), draw(WIDTH, WIDTH, scale=0.1),
                   np.zeros(WINDOW, np.float32), draw(2 * WIDTH, CLASSES, scale=0.1),
                   np.log(frequency / frequency.sum()).astype(np.float32), np.zeros((NODES, 2 * WIDTH), np.float32))

    def parts(self) -> list[np.ndarray]:
        return [self.embed, self.query, self.near, self.out, self.bias, self.nodes]

    @classmethod
    def of(cls, flat: np.ndarray, like: Attention) -> Attention:
        cuts = np.cumsum([p.size for p in like.parts()])[:-1]
        return cls(*(part.reshape(p.shape).astype(np.float32) for part, p in zip(np.split(flat, cuts), like.parts())))

    def forward(self, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
        """Class probabilities after each input of the second half, and what led to them."""
        x = self.embed[inputs]
        last = x[:, WINDOW - STEP:]
        q = (last.reshape(-1, WIDTH) @ self.query).reshape(last.shape)
        a = np.matmul(q, x.transpose(0, 2, 1)) * np.float32(WIDTH ** -0.5)
        a += self._offsets(self.near)
        a -= a.max(axis=2, keepdims=True)
        np.exp(a, out=a)
        a /= a.sum(axis=2, keepdims=True)
        h = np.concatenate([last, np.matmul(a, x)], axis=2).reshape(-1, 2 * WIDTH)
        z = h @ self.out
        z += self.bias
        z -= z.max(axis=1, keepdims=True)
        np.exp(z, out=z)
        z /= z.sum(axis=1, keepdims=True)
        return z, h, a, q, x

    @staticmethod
    def _distance() -> np.ndarray:
        return np.arange(WINDOW - STEP, WINDOW)[:, None] - np.arange(WINDOW)

    def _offsets(self, near: np.ndarray) -> np.ndarray:
        """The learned weight of each distance; what comes later is masked."""
        distance = self._distance()
        return np.where(distance >= 0, near[distance], np.float32(-1e9))

    def sides(self, h: np.ndarray, choices: tuple[np.ndarray, ...]) -> np.ndarray:
        """How clearly the hidden states favour the sides to take; the logistic function makes it a probability."""
        at, vector, lean, side = choices
        return side * (lean + np.einsum("ij,ij->i", h.take(at, axis=0), self.nodes.take(vector, axis=0)))

    def gradient(self, inputs: np.ndarray, target: np.ndarray, choices: tuple[np.ndarray, ...] | None = None) -> list[np.ndarray]:
        """Gradient of the mean cross-entropy; targets of -1 don't count.

        ``target`` has classes; ``choices`` lead on to the subwords, by place in the flat targets.
        """
        z, h, a, q, x = self.forward(inputs)
        flat = target.reshape(-1)
        used = flat >= 0
        z[np.flatnonzero(used), flat[used]] -= 1
        z *= (used / max(1, used.sum())).astype(np.float32)[:, None]
        dh, nodes = z @ self.out.T, np.zeros_like(self.nodes)
        if choices is not None and len(choices[0]):
            at, vector, lean, side = choices
            states, vectors = h.take(at, axis=0), self.nodes.take(vector, axis=0)
            clear = side * (lean + np.einsum("ij,ij->i", states, vectors))
            d = (-side / (1 + np.exp(np.minimum(clear, 80))) / max(1, used.sum())).astype(np.float32)[:, None]
            vectors *= d
            states *= d
            add_rows(dh, at, vectors)
            add_rows(nodes, vector, states)
        dh = dh.reshape(len(x), STEP, 2 * WIDTH)
        d_last, dc = dh[:, :, :WIDTH].copy(), dh[:, :, WIDTH:]
        da = np.matmul(dc, x.transpose(0, 2, 1))
        ds = a * (da - (da * a).sum(axis=2, keepdims=True))
        near = np.bincount(np.maximum(self._distance(), 0).reshape(-1), ds.sum(axis=0).reshape(-1), WINDOW)
        ds *= np.float32(WIDTH ** -0.5)
        dq = np.matmul(ds, x)
        dx = np.matmul(a.transpose(0, 2, 1), dc) + np.matmul(ds.transpose(0, 2, 1), q)
        last = x[:, WINDOW - STEP:].reshape(-1, WIDTH)
        d_last += (dq.reshape(-1, WIDTH) @ self.query.T).reshape(d_last.shape)
        dx[:, WINDOW - STEP:] += d_last
        embed = np.zeros_like(self.embed)
        add_rows(embed, inputs.reshape(-1), dx.reshape(-1, WIDTH))
        return [embed, last.T @ dq.reshape(-1, WIDTH), near, h.T @ z, z.sum(axis=0), nodes]

    def trained(self, subwords: Subwords, portions: Iterable[tuple[np.ndarray, np.ndarray]], rate: float,
                batch: int = 64) -> Attention:
        """One run of Adam over portions of windows and the subword ids to predict, in their order."""
        parts = [p.astype(np.float32) for p in self.parts()]
        model, step = Attention(*parts), 0
        moment, square = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
        for inputs, target in portions:
            for start in range(0, len(inputs), batch):
                step += 1
                ids = target[start:start + batch].reshape(-1)
                used = np.flatnonzero(ids >= 0)
                at, *others = subwords.choices(ids[used])
                gradient = model.gradient(inputs[start:start + batch], np.where(ids >= 0, subwords.group[ids], -1),
                                          (used[at], *others))
                for p, m, s, g in zip(parts, moment, square, gradient):
                    # Few rows at a time stay in the processor's cache.
                    for i in range(0, len(p), 2048):
                        adam(*(x[i:i + 2048] for x in (p, m, s, g)), rate, step)
        return model

    def by_subword(self, subwords: Subwords, texts: list[np.ndarray], chunk: int = 512) -> list[np.ndarray]:
        """log10 probability of each subword of each text, given those before it."""
        made = [subwords.windows(ids) for ids in texts]
        inputs, target = (np.concatenate([m[i] for m in made]) for i in (0, 1))
        each = []
        for start in range(0, len(inputs), chunk):
            probability, h, *_ = self.forward(inputs[start:start + chunk])
            ids = target[start:start + chunk].reshape(-1)
            at = np.flatnonzero(ids >= 0)
            ids = ids[at]
            value = np.log10(np.maximum(probability[at, subwords.group[ids]], 1e-30))
            choices = subwords.choices(ids)
            sides = np.logaddexp(0, -self.sides(h[at], choices))
            value = value - np.bincount(choices[0], sides, len(ids)) / np.log(10)
            # A piece without an id is spelled out, each byte being as likely as any.
            each.append(value - (ids == subwords.rare) * SPELLED)
        return np.split(np.concatenate(each), np.cumsum([len(ids) for ids in texts[:-1]]))

    def scores(self, subwords: Subwords, texts: list[np.ndarray]) -> np.ndarray:
        """log10 probability of each text, given by its subword ids and spelled to the end."""
        return np.array([each.sum() for each in self.by_subword(subwords, texts)])


def _saved(df: DataFrame) -> DataFrame:
    """The table, written once to the shared checkpoint folder."""
    path = f"{checkpoint_dir(df.sparkSession)}/scores-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, count`` over all texts, each with one end; words are bytes in lower case.

    Workers add up their own words first and hand them on before they fill the memory.
    """
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(words_of(text))
                seen[END] += 1
                if len(seen) > 400_000:
                    yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})
                    seen.clear()
        yield pd.DataFrame({"word": list(seen), "n": list(seen.values())}).astype({"n": "int64"})

    return docs.select("text").mapInPandas(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("count"))


def is_common(last: bytes, count: int) -> Column:
    """Whether a counted word is one of the common ones, given the last of these and its count."""
    n, word = F.col("count"), F.col("word")
    return (F.length(word) <= COMMON_BYTES) & ((n > count) | ((n == count) & (word <= F.lit(last))))


def subwords(counts: DataFrame) -> tuple[Subwords, np.ndarray]:
    """The subwords for a table of word counts, and the counts of the common words.

    Only as many words and pieces as have a place reach the driver.
    """
    # Written first, as a limit on collected rows would send those of every task to the driver.
    common = _saved(counts.where((F.length("word") <= COMMON_BYTES) & (F.col("count") > 1))
                    .orderBy(F.desc("count"), "word").limit(COMMON_WORDS))
    common = common.toArrow().sort_by([("count", "descending"), ("word", "ascending")])
    words, n_words = common["word"].to_pylist(), common["count"].to_numpy()
    others = counts.where(~is_common(words[-1], int(n_words[-1]))) if words else counts

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                code, size = pieces_of(batch["word"].to_list())
                n = np.repeat(batch["count"].to_numpy(), size)
                first = code >> 24
                yield pd.DataFrame({"code": code, "n": n, "starts": n * first, "once": (n == 1) * first}).groupby(
                    "code", as_index=False).sum()

    columns = ("n", "starts", "once")
    sums = _saved(others.mapInPandas(cut, "code int, n long, starts long, once long").groupBy("code").agg(
        *(F.sum(c).alias(c) for c in columns)))
    total = np.array(sums.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in columns)).first())
    top = _saved(sums.orderBy(F.desc("n"), "code").limit(PIECES)).toArrow().sort_by([("n", "descending"), ("code", "ascending")])
    code, n, starts, once = (top[c].to_numpy().astype(np.int64) for c in ("code", *columns))
    left = total - [n.sum(), starts.sum(), once.sum()]
    return Subwords(words, n_words, code, n, int(left[0]), np.append(left[1], starts), np.append(left[2], once)), n_words


def shuffled_windows(known: Subwords, texts: Iterable[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows of texts, given by their subword ids, and the ids to predict; mixed within portions."""
    rng, made, size = np.random.default_rng(0), [], 0

    def portion() -> tuple[np.ndarray, np.ndarray]:
        inputs, ids = (np.concatenate([m[i] for m in made]) for i in (0, 1))
        order = rng.permutation(len(inputs))
        return inputs[order], ids[order]

    for ids in texts:
        made.append(known.windows(ids))
        size += len(made[-1][0])
        if size >= PORTION:
            yield portion()
            made, size = [], 0
    if made:
        yield portion()


def train(docs: DataFrame, known: Broadcast[Subwords], rounds: int = 3) -> Attention:
    """Train on all windows of all documents, spread over the tasks.

    In each round every task starts from the same model and goes over its own
    documents; the next round starts from the mean of their results, which is
    taken block by block in Spark.  How many models there are and which documents
    each of them sees depends on the documents alone.
    """
    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        subwords = known.value
        for batch in batches:
            texts = ([*words_of(text), END] for text in batch["text"])
            yield pd.DataFrame({"key": batch["key"], "ids": [
                subwords.encode(words, subwords.places(words)).astype(np.int32) for words in texts]})

    texts = _saved(docs.select(F.xxhash64("doc_id", "text").alias("key"), "text").mapInPandas(encoded, "key long, ids array<int>"))
    n = texts.agg(F.sum(F.ceil(F.size("ids") / STEP))).first()[0] or 0
    models = -(-n // WINDOWS_PER_MODEL)
    dealt = texts.repartition(models, "key").sortWithinPartitions("key") if n else texts
    model = Attention.new(known.value.frequency)
    for i in range(rounds if n else 0):
        current = model

        def fitted(batches: Iterator[pd.DataFrame], rate: float = 0.01 / (1 + i)) -> Iterator[pd.DataFrame]:
            batches = (batch for batch in batches if len(batch))
            first = next(batches, None)
            if first is None:
                return
            own = (ids for batch in chain([first], batches) for ids in batch["ids"])
            new = current.trained(known.value, shuffled_windows(known.value, own), rate)
            flat = np.concatenate([p.reshape(-1) for p in new.parts()])
            blocks = np.array_split(flat, len(flat) // 1024)
            yield pd.DataFrame({"place": np.arange(len(blocks)), "value": blocks})

        def mean(rows: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"place": rows["place"].iloc[:1], "value": [np.mean(np.stack(rows["value"]), axis=0)]})

        means = (dealt.mapInPandas(fitted, "place int, value array<float>")
                 .groupBy("place").applyInPandas(mean, "place int, value array<float>").toPandas())
        model = Attention.of(np.concatenate(means.sort_values("place")["value"].to_list()), model)
    return model


def score(docs: DataFrame) -> DataFrame:
    """Score every document under the model and under the word-frequency baseline.

    Documents whose ``crc32(doc_id)`` leaves remainder 2 by 7 are held out; the
    others are learned from.  Rows with a null id are learned from.  A null text
    is empty: its only token is the end.  Repeated rows come back as often as
    they come in.  If nothing can be learned from, all words are unknown.

    The counts of common words go to every worker.  A text's other words are
    matched with the counts by a join, whose rows are spread by word.
    """
    spark = docs.sparkSession
    held = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2, F.lit(False))
    docs = docs.select("doc_id", "text", held.alias("held_out"))
    seen = docs.where(~F.col("held_out"))
    counts = _saved(word_counts(seen))
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    vocabulary, common = subwords(counts)
    known = spark.sparkContext.broadcast(vocabulary)
    model = train(seen, known)
    gain = np.log10(common + 1.0)
    unit = float(np.log10(total + distinct + 1))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = known.value
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.iloc[start:start + 256]
                rows, rare = [], []
                texts = [[*words_of(text), END] for text in part["text"]]
                places = [vocabulary.places(words) for words in texts]
                ids = [vocabulary.encode(words, found) for words, found in zip(texts, places)]
                for i, (words, found, own, each) in enumerate(zip(texts, places, ids, model.by_subword(vocabulary, ids))):
                    here = found[found >= 0]
                    base = float(gain[here].sum()) - len(words) * unit
                    if len(here) == len(words):
                        rows.append((len(words), len(here), base, each.sum()))
                        continue
                    size = np.array([1 if f >= 0 else max(1, (len(w) + 2) // 3) for w, f in zip(words, found)])
                    first = np.cumsum(size) - size
                    spelled = np.add.reduceat(each, first)
                    rows.append((len(words), len(here), base, spelled[found >= 0].sum()))
                    others: dict[bytes, np.ndarray] = {}
                    missing = np.flatnonzero(found < 0)
                    at = first[missing]
                    # The score of each such word if it has no count, and if it has one.
                    both = np.stack([np.ones(len(at)), spelled[missing] + vocabulary.uncounted[own[at]],
                                     each[at] + vocabulary.counted[own[at]] + (own[at] == vocabulary.rare) * SPELLED], axis=1)
                    for j, values in zip(missing, both):
                        others[words[j]] = others.get(words[j], 0) + values
                    rare += [(i, w, *values) for w, values in others.items()]
                keys = part[["doc_id", "digest", "held_out"]].reset_index(drop=True)
                whole = pd.DataFrame(rows, columns=["n_tokens", "n_known", "base_score", "score"])
                # No word has a blank, so these rows match none, and spread out.
                whole["word"] = [b" %d" % d for d in keys["digest"]]
                yield pd.concat([keys, whole.assign(counted=0.0, n=1)], axis=1)
                if rare:
                    i, word, n, score, counted = zip(*rare)
                    yield keys.iloc[list(i)].reset_index(drop=True).assign(
                        n_tokens=0, n_known=0, base_score=0.0, word=word, score=score, counted=counted,
                        n=np.array(n, np.int64))

    rows = docs.select("doc_id", "held_out", "text", F.xxhash64("text").alias("digest")).mapInPandas(
        scored, "doc_id long, digest long, held_out boolean, n_tokens long, n_known long, base_score double, "
                "word binary, score double, counted double, n long")
    matched = rows.join(counts, "word", "left")
    sums = matched.groupBy("doc_id", "digest", "held_out").agg(
        F.count_if(F.col("n_tokens") > 0).alias("copies"), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(F.col("count").isNotNull(), F.col("n")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base_score") + F.coalesce(F.col("n") * F.log10(F.col("count") + 1), F.lit(0.0))).alias("base_score"),
        F.sum(F.coalesce(F.col("counted") + F.col("n") * F.log10("count"), "score")).alias("score"))
    return sums.select(
        "doc_id", "held_out", (F.col("n_tokens") / F.col("copies")).cast("long").alias("n_tokens"),
        (F.col("n_known") / F.col("copies")).cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") / F.col("copies")).alias("base_score"), (F.col("score") / F.col("copies")).alias("score"),
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).drop("copy")
