"""Quality rules kept in a bitmask ledger.

Every rule is evaluated once per document.  Its outcome is one bit of
``failures``, next to the measurements it was taken from.  Policies are named
sets of rules: which documents a policy keeps, and how many each rule rejects
alone, follow from the stored bits without reading a text again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.llm.text import WORD, packed, settled

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 3


@dataclass(frozen=True)
class Rule:
    """A named test on the measurements; true means that the document fails."""
    name: str
    fails: Column


def default_rules() -> tuple[Rule, ...]:
    """The rules in bit order.  Append new ones: stored ledgers keep their meaning."""
    n = F.col("n_words")
    return (
        Rule("few_words", n < 50),
        Rule("repeated_words", 100 * F.col("n_repeat_words") > 50 * n),
        Rule("repeated_lines", 100 * F.col("n_dup_lines") > 50 * F.col("n_lines")),
        Rule("symbols", 100 * F.col("n_symbols") > 10 * n),
        Rule("word_length", (F.col("word_chars") < 2 * n) | (F.col("word_chars") > 20 * n)),
    )


# Policy versions: the names of the rules that reject a document.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "repeated_lines", "symbols", "word_length"),
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def measured(docs: DataFrame) -> DataFrame:
    """``doc`` with the measurements of its text; a null or empty text has all 0.

    ``n_repeat_words`` counts the words inside 3-word windows that occur twice
    or more.  The windows' hashes carry their position in the low bits and are
    sorted as plain longs, so equal windows become neighbours; neighbours are
    then compared word by word.  The work per text is that of one sort, however
    long or repetitive the text is, and no row leaves its task.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    worded = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    df = packed(docs, words=F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lines=worded,
                word_chars=F.length(F.translate(text, BLANKS, "")).cast("long"),
                n_symbols=(F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"))
    places = F.expr("shiftleft(1L, length(bin(size(words)))) - 1")  # ones in the bits a position needs
    df = df.select("doc", "word_chars", "n_symbols", "words", F.size("words").cast("long").alias("n_words"),
                   F.size("lines").cast("long").alias("n_lines"),
                   (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                   F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
                   F.coalesce(places, F.lit(0)).alias("places"))
    kept = ["doc", "word_chars", "n_symbols", "n_words", "n_lines", "n_dup_lines"]

    def window(h: Column, i: Column) -> Column:
        whole = F.xxhash64(h, F.get("hashes", i + 1), F.get("hashes", i + 2))
        return whole.bitwiseAND(F.bitwise_not("places")).bitwiseOR(i.cast("long"))

    df = df.select(*kept, "words", "places", F.sort_array(F.slice(
        F.transform("hashes", window), 1, F.greatest(F.size("hashes") - (WINDOW - 1), F.lit(0)))).alias("windows"))

    def beside(array: str, same) -> Column:
        return F.filter(array, lambda x, i: same(x, F.get(array, i - 1)) | same(x, F.get(array, i + 1)))

    def like(x: Column, y: Column) -> Column:
        return F.coalesce(x.bitwiseOR(F.col("places")) == y.bitwiseOR(F.col("places")), F.lit(False))

    def equal(x: Column, y: Column) -> Column:
        at = [v.bitwiseAND(F.col("places")).cast("int") for v in (x, y)]
        return F.coalesce(F.slice("words", at[0] + 1, WINDOW) == F.slice("words", at[1] + 1, WINDOW), F.lit(False))

    df = df.select(*kept, "words", "places", beside("windows", like).alias("windows"))
    df = df.select(*kept, F.sort_array(F.transform(
        beside("windows", equal), lambda x: x.bitwiseAND(F.col("places")))).alias("starts"))
    new = F.transform("starts", lambda p, i: F.least(
        F.lit(WINDOW).cast("long"), p - F.coalesce(F.get("starts", i - 1), F.lit(-WINDOW).cast("long"))))
    return df.select(*kept, F.aggregate(new, F.lit(0).cast("long"), lambda a, x: a + x).alias("n_repeat_words"))


def quality_ledger(docs: DataFrame, rules: tuple[Rule, ...] | None = None) -> DataFrame:
    """``doc``, its measurements, and ``failures`` with bit i set if rule i fails."""
    bits = [F.when(rule.fails, F.lit(1 << i)).otherwise(0).cast("long")
            for i, rule in enumerate(rules or default_rules())]
    mask = bits[0]
    for bit in bits[1:]:
        mask = mask.bitwiseOR(bit)
    return measured(docs).withColumn("failures", settled(mask))


def policy_mask(policy: str, rules: tuple[Rule, ...] | None = None) -> int:
    names = [rule.name for rule in rules or default_rules()]
    return sum(1 << names.index(name) for name in POLICIES[policy])


def rejected(policy: str, failures: Column | str = "failures") -> Column:
    """Whether a stored bitmask fails any rule of the policy."""
    failures = F.col(failures) if isinstance(failures, str) else failures
    return failures.bitwiseAND(F.lit(policy_mask(policy)).cast("long")) != 0


def ablation(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it rejects.

    The second number is what the policy would keep if the rule were dropped.
    Distinct bitmasks are counted first, so the rest works on a few rows.
    """
    mask = policy_mask(policy)
    masks = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask).cast("long")).alias("bits")).count()
    rules = F.array(*(F.struct(F.lit(rule.name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                      for i, rule in enumerate(default_rules()) if rule.name in POLICIES[policy]))
    each = masks.select("bits", "count", F.inline(rules))
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count")).otherwise(0)).alias("rejected_alone"))


def keep_good(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The documents that a policy keeps, with their own columns."""
    return quality_ledger(docs).where(~rejected(policy)).select("doc.*")
