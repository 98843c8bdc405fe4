"""Importance resampling against a count of every feature."""

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from carelens.llm import importance

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    runs = [" ".join(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]
    return len(words), [crc32(r.encode()) % 10000 for r in runs]


def plain_sample(rows, target, percent, min_words):
    own, wanted = (Counter(b for t in texts for b in features(t)[1]) for texts in ([r[1] for r in rows], target))
    S, T = sum(own.values()), sum(wanted.values())
    out = []
    for doc_id, text in rows:
        n, found = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (S + 10000) / ((own[b] + 1) * (T + 10000)))) for b in found)
        h = int(sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append((n >= min_words, score, doc_id, len(found), weight))
    order = sorted((r for r in out if r[0]), key=lambda r: (-r[1], r[2] is not None, r[2] or 0))
    drawn = order[:len(order) * percent // 100]
    return sorted([(str(r[2]), r[3], r[4], r[1], k + 1) for k, r in enumerate(drawn)]
                  + [(str(r[2]), r[3], r[4], r[1], 0) for r in out if r not in drawn])


def test_sample_matches_a_plain_count(spark, docs, rows, empty):
    lines = "A  b-c\n\nd, e_f\ng h i j\nk\r\nl m"
    texts = [(r[0], r[1]) for r in rows if r[0] is not None] + [(900, lines), (901, lines + "\n" + lines), (902, "\n"), (903, "x\ny\nz")]
    texts = list(dict(texts).items())
    target = [rows[2][1], rows[9][1], None, ""]
    df = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    got = importance.resample(df, spark.createDataFrame([(t,) for t in target], "text string"), 30, 20)
    assert sorted((str(r["doc_id"]), r["n_features"], r["weight"], r["score"], r["rank"] or 0) for r in got.collect()) == \
        plain_sample(texts, target, 30, 20)
    assert importance.resample(docs, docs).count() == docs.count()  # null and repeated ids
    assert importance.resample(empty, docs).count() == 0
    assert importance.resample(docs, empty).count() == docs.count()


@pytest.mark.parametrize("text", ["a b c d e\nf\ng h i j", "a\nb\nc\nd", "\n a \n\n b c d\n", "a b c\nd e", "one line", ""])
def test_lines_and_crossing_runs_make_up_the_text(text):
    whole = Counter(importance.feature_buckets(importance.words_of(text)).tolist())
    lines = Counter(b for x in text.split("\n") for b in importance.feature_buckets(importance.words_of(x)).tolist())
    across = Counter(crc32(b" ".join(r)) % 10000 for r in importance.crossing_runs(text))
    assert whole == lines + across
