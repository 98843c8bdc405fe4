"""Spelling variants against a comparison of all words."""

import random
from collections import Counter

import numpy as np
import pytest

from carelens.llm import variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(texts, min_letters, min_count, ratio):
    def runs(text):
        return "".join(c if c.isascii() and c.isalpha() or "À" <= c <= "ÿ" else " " for c in text or "").split()

    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    n = Counter(w.translate(lower) for t in texts for w in runs(t))
    n = {w: k for w, k in n.items() if len(w) >= min_letters and k >= min_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in best.items() if n[v] >= ratio * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def made_up_texts(seed):
    """Few letters, so that most words have neighbours, some along several edits."""
    rng, words = random.Random(seed), []
    for _ in range(25):
        word = "".join(rng.choices("abÉ", k=rng.randint(6, 11)))
        words += [word] * rng.choice([1, 3, 40, 400])
        for _ in range(6):
            i, letter = rng.randrange(len(word)), rng.choice(["", "a", "b", "É", "bb"])
            words += [word[:i] + letter + word[i + rng.randint(0, 1):]] * rng.randint(1, 4)
    words += ["kkkkkkkk"] * 600 + ["kkkkkkkm"] * 40 + ["kkkkkkmm"] * 3  # a form that has a form itself
    words += ["A" * 300, "a" * 301, "a" * 300, "a" * 301, "über×maß", "über×maß"]
    rng.shuffle(words)
    return [rng.choice([" ", "-", "\n", "7"]).join(words[i::40]) for i in range(40)] + [None, "", "  "]


@pytest.mark.parametrize("block", [50_000, 7])
def test_variants_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(variants, "BLOCK", block)
    monkeypatch.setattr(variants, "INDEX_ROWS", 300)
    texts = made_up_texts(block)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n long, text string")
    got = [tuple(r) for r in variants.spelling_variants(docs, 6, 2, 5).collect()]
    wanted = plain_variants(texts, 6, 2, 5)
    assert len(got) == len(wanted) and set(got) == wanted
    assert sum(r[1] is not None and r[1] != r[2] for r in got) > 0
    assert variants.spelling_variants(docs.limit(0)).count() == 0


def test_index_finds_the_suffixes_of_a_string():
    words = ["banana", "bandana", "ana", "nab"]
    letters = {c: i + 2 for i, c in enumerate("abdn")}
    index = variants.SuffixIndex(np.array([x for w in words for x in (1, *map(letters.get, w), 0)]))
    low, high = np.array([0]), np.array([len(words)])
    for c in reversed("ana"):
        low, high = index.extended(np.array([letters[c]]), low, high)
    assert high[0] - low[0] == 3  # words that end in "ana"
