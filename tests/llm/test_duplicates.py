"""Near-duplicates, sketches and line dedup against versions that compare everything."""

import random
from hashlib import sha256

import numpy as np
import pytest
import xxhash

from carelens.llm import line_dedup, simhash, sketch


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, max_bits):
    group = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= max_bits and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_groups_match_all_pairs(docs, rows, empty):
    got = simhash.near_duplicates(docs).collect()
    values = [plain_simhash(r[1]) for r in rows]
    group = plain_groups(values, 4)
    first = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    wanted = sorted((str(r[0]), v, str(first[g])) for r, v, g in zip(rows, values, group))
    assert sorted((str(r["doc_id"]), r["fingerprint"] % (1 << 64), str(r["component_id"])) for r in got) == wanted
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(group))
    texts = {(r[0], r[1]): g for r, g in zip(rows, group)}
    assert len({texts[r["doc_id"], r["text"]] for r in kept.collect()}) == len(set(group))
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("blocks", [5, 6, 8])
def test_trie_join_finds_every_link(blocks):
    rng = random.Random(blocks)
    centres = [rng.getrandbits(64) for _ in range(30)]
    values = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))) for c in centres for _ in range(20)})
    a, b = simhash.trie_links(np.zeros(len(values), np.uint64), np.array(values, np.uint64), 4, step=1000)
    assert all(group_of(len(values), a, b)[i] == g for i, g in enumerate(plain_groups(values, 4)))


def group_of(n, a, b):
    group = list(range(n))
    for x, y in zip(a.tolist(), b.tolist()):
        low, high = sorted((group[x], group[y]))
        group = [low if g == high else g for g in group]
    return group


def test_sketches_follow_the_next_document(docs, rows, empty):
    got = sketch.neighbour_likeness(docs, ranges=4).collect()
    order = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1] is not None, r[1] or ""))
    wanted = []
    for own, after in zip(order, order[1:] + order[:1]):
        text, following = own[1] or "", after[1] or ""
        third = len(text) // 3
        wanted.append((str(own[0]), len(text), sha256((text[:len(text) - third] + following[:third]).encode()).hexdigest()))
    assert sorted((str(r["doc_id"]), r["n_chars"], r["edited_sha256"]) for r in got) == sorted(wanted)
    assert all(0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1 for r in got)
    assert all(r["near_edited"] == 1 for r in got if r["fingerprint"] == r["edited_fingerprint"])
    assert sketch.neighbour_likeness(empty).count() == 0


def test_sketches_estimate_overlap_and_merge():
    known, rng = sketch.WordHashes(), random.Random(3)
    words = [f"w{rng.randint(0, 5000)}" for _ in range(30_000)]
    book, page = sketch.sketch(" ".join(words), known), sketch.sketch(" ".join(words[5000:8000]), known)
    half = sketch.sketch(" ".join(words[6500:9500]), known)
    assert sketch.containment(page, book) == 1
    assert sketch.containment(page, half) == pytest.approx(0.5, abs=0.1)
    both = set(book.tolist()) | set(half.tolist())
    assert set(sketch.merged(book, half).tolist()) == both


def plain_removals(rows, min_words):
    """Lines of every run of ``min_words`` words that an earlier place has too."""
    texts = sorted({(r[0] is not None, r[0] or 0, xxhash.xxh64_intdigest(r[1] or "", 42), r[1] or "") for r in rows},
                   key=lambda t: (t[0], t[1], (t[2] + (1 << 63)) % (1 << 64)))
    seen, removed = set(), {}
    for has_id, doc_id, _, text in texts:
        lines = [(i, x) for i, x in enumerate(text.split("\n")) if x.split()]
        gone = removed.setdefault((doc_id if has_id else None, text), set())
        for a in range(len(lines)):
            for b in range(a, len(lines)):
                run = tuple(x for _, x in lines[a:b + 1])
                if sum(len(x.encode().split()) for x in run) >= min_words:
                    if run in seen:
                        gone.update(i for i, _ in lines[a:b + 1])
                    seen.add(run)
    return removed


def test_later_copies_of_line_runs_go(spark, empty):
    rng = random.Random(5)
    lines = ["x y", "a b c d", "e", "f g h", " ", "", "i j k l m n o p q r s"]
    rows = [(i % 50 if i % 9 else None, "\n".join(rng.choices(lines, k=rng.randint(0, 14)))) for i in range(60)]
    rows += [(70, None), (71, "unique words stay here"), rows[1]]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    wanted = plain_removals(rows, 12)
    for r in line_dedup.drop_repeated_lines(df, 12).select("doc.*", F_text(), "removed_lines").collect():
        gone = wanted[r["doc_id"], r["text"] or ""]
        assert set(r["removed_lines"]) == gone
        left = None if r["text"] is None else "\n".join(x for i, x in enumerate(r["text"].split("\n")) if i not in gone)
        assert r["cleaned"] == left
    assert sum(map(len, wanted.values())) > 20
    assert line_dedup.without_repeated_lines(empty).count() == 0


def F_text():
    from pyspark.sql import functions as F
    return F.col("text").alias("cleaned")
