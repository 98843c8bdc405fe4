"""Substring dedup against a scan that keeps every window."""

import random

import numpy as np
import pytest

from carelens.llm import substring_dedup


def plain_rest(rows, width):
    """(id, text) -> words left after cutting every window that occurs earlier, in order of id."""
    first, left = {}, {}
    for doc_id, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0)):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - width + 1):
            if first.setdefault(tuple(words[i:i + width]), (doc_id, i)) != (doc_id, i):
                gone.update(range(i, i + width))
        left[doc_id, text] = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
    return left


@pytest.mark.parametrize("portion, bucket, broadcast", [(6_000_000, 12_000_000, 1 << 26), (900, 700, 0)])
def test_only_first_copies_stay(spark, monkeypatch, portion, bucket, broadcast):
    for name, value in (("PORTION", portion), ("BUCKET", bucket), ("BROADCAST_BYTES", broadcast)):
        monkeypatch.setattr(substring_dedup, name, value)
    rng = random.Random(bucket)
    shared = [" ".join(rng.choices("abcdefgh", k=rng.randint(4, 30))) for _ in range(6)]
    rows = [(i, rng.choice([" ", "\n", " \t"]).join(rng.choices(shared + ["x y", "é ß 😀", "q"], k=rng.randint(0, 6)))
             + " " + " ".join(rng.choices("abcdefghijklmnop", k=rng.randint(0, 40)))) for i in range(-5, 60)]
    rows += [(None, shared[0] + " again"), (70, None), (71, ""), (72, "a " * 50), (73, "a " * 9), rows[3], rows[40], rows[40]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as own", "2 as `a.b`").repartition(4)
    got = substring_dedup.drop_repeated_passages(docs, 7).select("doc.doc_id", "doc.text", "n_words", "text", "removed").collect()
    wanted = plain_rest(rows, 7)
    assert len(got) == len(rows)
    for doc_id, text, n_words, rest, removed in got:
        assert (rest or "") == wanted[doc_id, text] and (rest is None) == (text is None)
        assert n_words - len((rest or "").encode().split()) == sum(r["end"] - r["start"] for r in removed)
        assert n_words == len((text or "").encode().split())
        assert all(a["end"] < b["start"] for a, b in zip(removed, removed[1:]))
    assert sum(bool(r["removed"]) for r in got) > 20
    assert substring_dedup.drop_repeated_passages(docs.limit(0)).count() == 0


def test_texts_of_one_id_are_documents_of_their_own(spark):
    passage = "one two three four five six seven eight"
    docs = spark.createDataFrame([(1, passage), (1, passage + " nine"), (1, "other words")], "doc_id long, text string")
    left = [r["text"] for r in substring_dedup.drop_repeated_passages(docs, 5).collect()]
    assert set(left) in ({"", "other words", passage + " nine"}, {"nine", "other words", passage})


def test_window_hashes_follow_their_words():
    words = np.random.default_rng(1).integers(0, 1 << 63, 200).astype(np.uint64)
    words = np.concatenate([words, words[50:90]])
    hashes = substring_dedup.window_hashes(words, 20)
    assert np.array_equal(hashes[50:71], hashes[200:221])
    assert len(np.unique(hashes)) == len(hashes) - 21
