"""Quality rules, secret scans and mixing against plain Python versions."""

import random
import re
import time
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from carelens.llm import mixing, quality, secret_scan

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def repeated_words(words):
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    return len({j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)})


def test_quality_measures_match_a_plain_count(docs):
    got = quality.quality_ledger(docs).select("doc.text", *quality.MEASURES, "failures").collect()
    assert len(got) == docs.count()
    for row in got:
        text = row["text"] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        assert row["n_words"] == len(words)
        assert row["word_chars"] == sum(map(len, words))
        assert row["n_symbols"] == sum(c in "#*$%&|<>" for c in text)
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == repeated_words(words)
        assert bool(row["failures"] & 1) == (len(words) < 50)
        assert bool(row["failures"] & 2) == (100 * row["n_repeat_words"] > 50 * len(words))


def test_ablation_counts_follow_from_the_ledger(docs, empty):
    ledger = quality.quality_ledger(docs)
    masks = [r["failures"] for r in ledger.select("failures").collect()]
    got = {r["rule"]: (r["failed"], r["rejected_alone"]) for r in quality.ablation(ledger).collect()}
    for i, rule in enumerate(quality.default_rules()):
        if rule.name in got:
            assert got[rule.name] == (sum(m >> i & 1 for m in masks), sum(m == 1 << i for m in masks))
    assert got["few_words"][1] > 0
    assert quality.keep_good(docs).columns == docs.columns
    assert quality.keep_good(empty).count() == 0


def known_spans(text):
    found = []
    for rank, kind in enumerate(secret_scan.KINDS):
        pattern = kind.pattern.replace("{24,}", "+").replace("(?i)", "")
        for m in re.finditer(pattern, text, re.I | re.A if kind.name == "assign" else 0):
            if len(m[kind.group]) >= kind.least:
                found.append((m.start(), rank, m.end(), kind.name))
    return sorted(found)


def test_known_secrets_match_a_plain_scan(docs, empty):
    got = secret_scan.scan_secrets(docs).select("doc.text", "known", "spans").collect()
    for row in got:
        wanted = known_spans(row["text"] or "")
        assert [tuple(s) for s in row["known"]] == wanted
        assert set(wanted) <= {tuple(s) for s in row["spans"]}
    assert sum(len(r["known"]) for r in got) == 9
    assert secret_scan.scan_secrets(empty).count() == 0


def test_random_strings_are_reported_and_allowed_ones_are_not(spark):
    # Invented strings without any use.
    texts = ["key q7Rz0PvL2mXc9TkB4wYs end", "see example_q7Rz0PvL2mXc9TkB4wYs", "thestionreerheonouingblean", "A1a" * 12]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["s"] for r in secret_scan.scan_secrets(df).select("doc.doc_id", secret_scan.joined("spans").alias("s")).collect()}
    assert got == {0: "entropy:4:24", 1: "", 2: "", 3: ""}


def test_random_strings_of_one_case_and_in_paths_are_reported(spark):
    # Invented strings without any use.
    texts = ["key k3x9q0vz7m2pw8rt5yb1 end", "seed JBX7WY3DPK5HQZ2N end", "at /example/q7Rz0PvL2mXc9TkB4wYs",
             "internationalisations2024 INTERNATIONALISATION", "sha256-q7Rz0PvL2mXc9/TkB4wYsq7Rz0PvL2mXc9TkB4wYs="]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["s"] for r in secret_scan.scan_secrets(df).select("doc.doc_id", secret_scan.joined("spans").alias("s")).collect()}
    assert got == {0: "entropy:4:24", 1: "entropy:5:21", 2: "entropy:3:32", 3: "", 4: ""}


def test_window_entropy_matches_the_definition(spark):
    from math import log2
    text = "aabbccddeeffgghhiijjkkllaaaaaaaaab"
    got = spark.range(1).select(secret_scan.window_entropy(F.lit(text), 8)).first()[0]
    windows = [Counter(text[i:i + 8]) for i in range(len(text) - 7)]
    assert got == pytest.approx(max(-sum(c / 8 * log2(c / 8) for c in w.values()) for w in windows))


def test_scan_time_grows_with_the_length_of_a_random_run(spark):
    # Invented strings without any use; a scan that grows with the square of their length would take hours.
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_-"
    rng, n = random.Random(6), 1_000_000
    texts = ["".join(rng.choices(letters, k=n)), "".join(rng.choices("0123456789", k=n)), "aB3" * (n // 3),
             "".join(rng.choices("0123456789", k=n)) + "g" * n]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    began = time.monotonic()
    got = {r["doc_id"]: r["s"] for r in secret_scan.scan_secrets(df).select("doc.doc_id", secret_scan.joined("spans").alias("s")).collect()}
    assert got == {0: f"entropy:0:{n}", 1: f"hex:0:{n}", 2: "", 3: f"hex:0:{n}"}
    assert time.monotonic() - began < 120


def plain_targets(sizes, weights, cap):
    """Reshare the excess of full sources until none is above its cap."""
    total, full = sum(sizes.values()), {}
    while True:
        free = {s: weights[s] for s in sizes if s not in full}
        rest = total - sum(full.values())
        targets = {s: rest * w / sum(free.values()) for s, w in free.items()}
        above = {s: cap * sizes[s] for s, t in targets.items() if t > cap * sizes[s]}
        if not above:
            return full | targets
        full |= above


def test_targets_and_copies(docs, rows, empty):
    plan = mixing.mixing_plan(docs).select("doc.doc_id", "doc.text", "doc.source", "size", "source_size", "target",
                                           "rate", "copies").collect()
    sizes = Counter()
    for _, text, source, _ in rows:
        sizes[source] += len(WORD.findall(text or ""))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    wanted = plain_targets(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 3)
    assert len(plan) == len(rows)
    for r in plan:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(wanted[r["source"]])
        assert r["copies"] - r["rate"] < 1 and r["rate"] - r["copies"] < 1 and r["copies"] <= 3
    again = mixing.mixing_plan(docs.repartition(3)).select("doc.doc_id", "doc.text", "copies").collect()
    key = lambda r: (str(r["doc_id"]), str(r["text"]), r["copies"])
    assert sorted(map(key, again)) == sorted(map(key, plan))
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in plan)
    assert mixing.mix_sources(empty).count() == 0


def test_many_small_documents_come_near_their_target(spark):
    df = spark.range(20000).selectExpr("id as doc_id", "'one two three' as text", "concat('s', id % 4) as source")
    got = mixing.mixing_plan(df).groupBy("doc.source").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target")).collect()
    assert all(abs(r["taken"] / r["target"] - 1) < 0.05 for r in got)
