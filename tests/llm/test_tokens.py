"""Encoding, decoding and counting against the tokenizer libraries."""

import os
import random

import pytest

from carelens.llm import bpe, token_counts

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BYTE_BPE, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts(rows):
    rng = random.Random(1)
    parts = ["a", "aa", " ", "  ", "\n", "\t", "\r\n", "\x1c", "\x85", "\xa0", " ", "the", " the", "ing", "-", "--", "=",
             "é", "日本", "😀", "▁", "\x00", "<s>", "<|endoftext|>", "<0x0A>", "23", "'s", "...", "ß", "İ", "_", "<"]
    mixed = ["".join(rng.choices(parts, k=rng.randint(0, 50))) for _ in range(2000)]
    runs = [c * n + end for c in " -a=" for n in range(1, 50) for end in ("", "the")]
    return [r[1] or "" for r in rows] + mixed + runs


def test_ids_and_texts_match_the_library(texts):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(BYTE_BPE)
    own = bpe.ByteBPE(BYTE_BPE)
    for text, ids in zip(texts, own.encode_batch(texts, budget=20_000), strict=True):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert own.decode(ids) == text


def test_counts_match_the_library(texts):
    library = pytest.importorskip("sentencepiece").SentencePieceProcessor(model_file=PIECES)
    own = token_counts.TokenCounter(PIECES)
    assert own.count_batch(texts, budget=20_000) == [len(library.encode(t)) for t in texts]


def test_documents_come_back_from_their_ids(docs, rows, empty):
    encoded = bpe.encode(docs, BYTE_BPE)
    for df in (encoded, bpe.decode(encoded.drop("decoded"), BYTE_BPE)):
        decoded = df.select("doc.text", "decoded").collect()
        assert len(decoded) == len(rows) and all((r["text"] or "") == r["decoded"] for r in decoded)
    assert bpe.round_trip(empty, BYTE_BPE).count() == token_counts.count_tokens(empty, PIECES).count() == 0
