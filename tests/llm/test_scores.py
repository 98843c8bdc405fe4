"""Language-model scores and toxicity: hand-computed baselines, gradients and held-out rows."""

import random
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest

from carelens.llm import attention_lm as lm
from carelens.llm import toxicity
from carelens.llm.text import read_documents


def test_baseline_matches_the_formula(docs, rows, empty):
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    tokens = [lm.words_of(r[1]) + [b""] for r in rows]
    counts = Counter(w for r, t in zip(rows, tokens) if not held(r[0]) for w in t)
    total = sum(counts.values())
    wanted = sorted((str(r[0]), held(r[0]), len(t), sum(counts[w] > 0 for w in t), total,
                     round(sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t), 4)) for r, t in zip(rows, tokens))
    got = lm.score(docs).collect()
    assert sorted((str(r["doc_id"]), r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"],
                   round(r["base_score"], 4)) for r in got) == wanted
    assert all(np.isfinite(r["score"]) and r["score"] < 0 for r in got)
    assert lm.score(empty).count() == 0


def test_gradient_matches_differences():
    rng = np.random.default_rng(1)
    model = lm.Attention.new(np.ones(lm.CLASSES))
    inputs, target = rng.integers(0, 40, (3, lm.WINDOW)), rng.integers(-1, lm.CLASSES, (3, lm.STEP))
    used = np.flatnonzero(target.reshape(-1) >= 0)
    model.nodes = rng.normal(0, 0.3, model.nodes.shape).astype(np.float32)
    choices = (rng.choice(used, 90), rng.integers(0, 40, 90), rng.normal(0, 1, 90), rng.choice([-1, 1], 90))

    def loss():
        p, h, *_ = model.forward(inputs)
        t = target.reshape(-1)
        sides = np.logaddexp(0, -model.sides(h, choices)).sum() / len(used)
        return -np.log(p.astype(float)[used, t[used]]).mean() + sides

    for part, grad in zip(model.parts(), model.gradient(inputs, target, choices)):
        for _ in range(4):
            at = tuple(rng.integers(0, min(n, 40)) for n in part.shape)
            kept = part[at]
            part[at] = kept + 0.01
            up = loss()
            part[at] = kept - 0.01
            down = loss()
            part[at] = kept
            assert grad[at] == pytest.approx((up - down) / 0.02, abs=2e-3)


def test_training_steps_match_their_formulas():
    rng = np.random.default_rng(3)
    rows, changes = rng.integers(0, 5, 400), rng.normal(size=(400, 4)).astype(np.float32)
    out = np.ones((6, 4), np.float32)
    lm.add_rows(out, rows, changes)
    assert out == pytest.approx(np.array([1 + changes[rows == i].sum(axis=0) for i in range(6)]), abs=1e-4)
    part, moment, square = (rng.random((3, 2)).astype(np.float32) for _ in range(3))
    p, m, s = (x.astype(float) for x in (part, moment, square))
    for step in (1, 2, 3):
        g = rng.normal(size=(3, 2)).astype(np.float32)
        m, s = 0.9 * m + 0.1 * g, 0.99 * s + 0.01 * g.astype(float) ** 2
        p -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
        lm.adam(part, moment, square, g, 0.01, step)
    assert part == pytest.approx(p, abs=1e-5) and moment == pytest.approx(m, abs=1e-5)


def test_every_subword_is_scored_once_and_later_ones_do_not_matter():
    words = [b"the", b"string", b"of", b"words", b"\xc3\xa9t\xc3\xa9"]
    code, _ = lm.pieces_of(words[3:])
    known = lm.Subwords([b"the", b"", b"string", b"of"], np.array([9, 5, 3, 2]), np.unique(code)[1:], np.ones(3, int), 1)
    model = lm.Attention.new(known.frequency)
    text = words * 15 + [b""]
    ids = known.encode(text, known.places(text))
    whole = model.scores(known, [ids])[0]
    steps = [model.scores(known, [ids[:i]])[0] for i in range(1, len(ids) + 1)]
    assert len(ids) == 15 * (3 + 2 + 2) + 1 and known.rare in ids
    assert steps[-1] == pytest.approx(whole) and all(b < a for a, b in zip(steps, steps[1:]))


def test_trees_share_out_their_class():
    words = [b"w%d" % i for i in range(900)]
    known = lm.Subwords(words, np.arange(902, 2, -1), np.array([1, 2, 1 << 24 | 5]), np.array([4, 3, 2]), 1)
    ids = np.arange(len(known.group))
    at, _, lean, side = known.choices(ids)
    share = np.exp(-np.bincount(at, np.logaddexp(0, -side * lean), len(ids)))
    assert np.bincount(known.group, share)[np.unique(known.group)] == pytest.approx(1, abs=1e-4)
    first, second = np.flatnonzero(known.group == known.group[500])[:2]
    assert share[first] / share[second] == pytest.approx((902 - first) / (902 - second), rel=1e-3)


def test_context_tells_words_of_one_class_apart(spark):
    # Invented sentences: which word with m follows depends on the word before it.
    rng = random.Random(4)
    pairs = [(f"k{i}", f"m{i}") for i in range(100)]
    rows = [(i, " ".join(w for pair in rng.choices(pairs, k=100) for w in pair)) for i in range(300)]
    got = [r for r in lm.score(spark.createDataFrame(rows, "doc_id long, text string")).collect() if r["held_out"]]
    assert len(got) > 20 and all(r["score"] > 0.8 * r["base_score"] for r in got)


@pytest.mark.xfail(strict=True, reason="the baseline gives each unseen word the same share, the model has to spell it")
def test_model_beats_the_word_baseline_on_held_out_documents(spark, sf001):
    held = [r for r in lm.score(read_documents(spark, sf001)).collect() if r["held_out"]]
    score, base, n = (sum(r[c] for r in held) for c in ("score", "base_score", "n_tokens"))
    assert score / n > base / n


def test_every_document_trains_the_model(spark):
    # Invented words, one for each document.
    df = spark.createDataFrame([(i, f"w{i} " * 40) for i in range(12)], "doc_id long, text string")
    known = spark.sparkContext.broadcast(lm.subwords(lm.word_counts(df))[0])
    new, trained = lm.Attention.new(known.value.frequency), lm.train(df, known)
    own = known.value.input[known.value.places([f"w{i}".encode() for i in range(12)])]
    assert len(set(own)) == 12 and np.all(np.abs(trained.embed - new.embed)[own].max(axis=1) > 0.01)


def test_scores_do_not_depend_on_the_cluster_settings(spark, monkeypatch):
    monkeypatch.setattr(lm, "WINDOWS_PER_MODEL", 100)
    rng = random.Random(6)
    # Invented words; with this few windows per model, several models are averaged.
    rows = [(i, " ".join(f"w{int(rng.paretovariate(0.8)) % 500}" for _ in range(60))) for i in range(120)]
    df, usual, scores = spark.createDataFrame(rows, "doc_id long, text string"), spark.conf.get("spark.sql.shuffle.partitions"), []
    for partitions, spread in (("3", df.repartition(2)), (usual, df.repartition(7))):
        monkeypatch.setattr(lm, "PORTION", 64)
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        scores.append([r["score"] for r in lm.score(spread).orderBy("doc_id").collect()])
    assert scores[0] == pytest.approx(scores[1], rel=1e-3)


def test_words_beyond_the_shared_ones_keep_their_counts(spark, monkeypatch):
    monkeypatch.setattr(lm, "COMMON_WORDS", 3)
    # Invented words: both of the last two start alike, only the first of them is in the texts to learn from.
    rows = [(i, "a b " * 20 + "mnopqrstu " * 9) for i in range(40)]
    held = [i for i in range(1000, 1100) if zlib.crc32(str(i).encode()) % 7 == 2][:2]
    rows += [(held[0], "a b mnopqrstu"), (held[1], "a b mnoqrstup")]
    got = {r["doc_id"]: r for r in lm.score(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i]["n_known"] for i in held] == [4, 3]
    # The known word costs little more than its first piece.
    assert got[held[0]]["score"] > got[held[1]]["score"] + 2 and got[held[0]]["score"] > -5


def test_toxicity_on_held_out_rows(spark, docs, empty):
    rng = random.Random(2)
    # Invented words; "grrk" and "blarg" stand for insults.
    words = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(1200):
        text, bad = rng.choices(words, k=rng.randint(20, 120)), i % 5 == 0
        if bad:
            text[rng.randrange(len(text))] = "Grrk,"
            text += ["blarg!"] * rng.randint(0, 6)
        rows.append((i, " ".join(text), int(bad)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(df, df.select("doc_id", "toxic").where("doc_id < 800"))
    got = toxicity.severity(df.where("doc_id >= 800"), model).select("doc.toxic", "toxic", "severity").collect()
    assert np.mean([bool(r[0]) == r[1] for r in got]) > 0.98
    assert np.all(np.diff(model.thresholds) > 0)
    mild = model.probabilities("w1 grrk").sum()
    assert model.probabilities("w1 w2").sum() < mild < model.probabilities("grrk" + " blarg" * 6).sum() <= 2
    assert toxicity.fit(df, df.select("doc_id", "toxic").where("toxic = 1")) is None
    assert toxicity.severity(docs, None).where("severity is null").count() == docs.count()
    assert toxicity.severity(empty, model).count() == 0
