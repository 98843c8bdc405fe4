"""Made-up documents that the operator tests share."""

import random

import pytest

# Texts are invented for the tests; the credentials in them are not real.
SECRET = 'password = "hunter2hunter2" and AKIA' + "ABCDEFGH12345678" + " or 0123456789abcdef0123456789abcdef"


def made_up_rows() -> list[tuple]:
    """(doc_id, text, source, extra) with copies, near copies, odd white space and nulls."""
    rng = random.Random(7)
    words = [a + b for a in ("the", "ing", "Éou", "st", "an", "ß") for b in ("re", "ti", "on,", "wh", "", ".")]

    def prose(n):
        return "".join(w + rng.choice([" "] * 12 + ["\n", "  ", "\t"]) for w in rng.choices(words, k=n))

    passage = " ".join(rng.choices(words, k=60))
    texts = [prose(rng.randint(1, 400)) for _ in range(60)]
    texts += [texts[0], texts[0], texts[1] + " more", prose(90) + "\n" + passage + "\n" + prose(30),
              prose(80) + "\n" + passage, passage, "one two three four five " * 40, "a b c", "", None, " \n\t ", SECRET,
              prose(20) + SECRET + " 😀 " + SECRET, "| # | # |\n" * 50, "x" * 5000, prose(9000), "<|endoftext|> <s>\x00"]
    rows = [(i, t, f"s{i % 5}" if i % 7 else None, "kept") for i, t in enumerate(texts)]
    return rows + [rows[3], (None, "no id here", "s1", "kept"), (5, "a second text of this id", "s0", None)]


@pytest.fixture(scope="session")
def rows():
    return made_up_rows()


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The rows, with extra columns named like the operators' own working columns."""
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, doc string")
    return df.selectExpr("*", "doc_id as size", "text as words", "1 as copies", "2 as fingerprint").repartition(5).cache()


@pytest.fixture(scope="session")
def empty(docs):
    return docs.limit(0)
