"""Secret scans over whole texts, in SQL functions only.

Known formats are found by pattern.  Secrets without a known format are found
by how random they look: a window slides over each candidate string, and a
candidate is reported when some window's Shannon entropy reaches the threshold
of its character class.  The allow-list takes path segments out of a candidate;
what is left must look random by itself.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.llm.text import packed


@dataclass(frozen=True)
class Kind:
    """A known format: matches whose ``group`` is shorter than ``least`` are dropped."""
    name: str
    pattern: str
    group: int
    least: int


@dataclass(frozen=True)
class CharClass:
    """Candidates are runs of ``chars`` of ``window`` or more that match every one of ``needs``."""
    chars: str
    needs: tuple[str, ...]
    window: int
    bits: float


KINDS = (
    Kind("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Kind("access", r"AKIA[A-Z0-9]+", 0, 20),
    # The bound stands in the pattern too: runs of a few letters are in every word.
    Kind("hex", r"[0-9a-f]{24,}", 0, 24),
)
ENTROPY = "entropy"
CLASSES = (
    CharClass("0-9A-F", ("[0-9]", "[A-F]"), 24, 3.0),
    CharClass("A-Za-z0-9+/_=-", ("[0-9]", "[a-z]", "[A-Z]"), 20, 3.6),
    # Base 36; a long word with a number behind it has its digits in one place.
    CharClass("0-9a-z", ("[0-9][a-z]+[0-9]", "[g-z]"), 20, 3.5),
    # Base 32, such as the seeds of one-time passwords, which often have 16 characters.
    CharClass("0-9A-Z", ("[0-9]", "[G-Z]"), 16, 3.2),
)
# Strings that look random but are no secrets: documentation placeholders,
# alphabets, and sub-resource integrity digests (to their end, as they may have slashes).
ALLOWED = (r"(?i)example|placeholder|changeme|your[_-]", r"(?i)abcdefgh|01234567", r"^sha(256|384|512)-.*")


def _matches(text: Column, pattern: str, group: int) -> Column:
    """Matches as (start, end, value, part), code points, end exclusive.

    Spark returns matches without positions.  The pieces between them, which
    ``split`` gives for the same pattern, hold the missing lengths.
    """
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"))
    none = F.array().cast("array<struct<start:int,end:int,value:string,part:string>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("out"))

    def step(state: Column, m: Column) -> Column:
        begin = state["at"] + F.length(m["gap"])
        end = begin + F.coalesce(F.length(m["value"]), F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("end"), m["value"].alias("value"), m["part"].alias("part"))
        return F.struct(end.alias("at"), F.when(m["value"].isNull(), state["out"]).otherwise(
            F.concat(state["out"], F.array(span))).alias("out"))

    return F.when(text.rlike(pattern), F.aggregate(found, start, step, lambda s: s["out"])).otherwise(none)


def window_entropy(value: Column, window: int) -> Column:
    """The largest Shannon entropy, in bits, of any ``window`` characters of a string.

    With counts c of the characters in the window, the entropy is
    log2(window) - sum(c * log2(c)) / window.  Moving on by one character
    changes two counts, so only their two terms are replaced.  The string is cut
    into characters once and only the window is carried along, so the time grows
    with the string's length.  A string shorter than the window has none.
    """
    term = [c * log2(c) if c else 0.0 for c in range(window + 1)]
    gained = F.array(*(F.lit(b - a) for a, b in zip(term, term[1:])))

    def change(part: Column, char: Column) -> Column:
        """What one more ``char`` adds to the sum; ``part`` has fewer than ``window`` characters."""
        return F.get(gained, F.length(part) - F.length(F.replace(part, char, F.lit(""))))

    def step(state: Column, char: Column) -> Column:
        held = state["held"]
        full = F.length(held) == window
        kept = F.when(full, F.substring(held, 2, window)).otherwise(held)
        lost = F.when(full, change(F.substring(held, 2, window), F.left(held, F.lit(1)))).otherwise(0.0)
        return F.struct(F.concat(kept, char).alias("held"), (state["total"] - lost + change(kept, char)).alias("total"),
                        F.when(full, F.least(state["least"], state["total"])).otherwise(state["least"]).alias("least"))

    start = F.struct(F.lit("").alias("held"), F.lit(0.0).alias("total"), F.lit(float("inf")).alias("least"))
    best = F.aggregate(F.split(value, ""), start, step, lambda s: F.least(s["least"], s["total"]))
    return F.when(F.length(value) >= window, log2(window) - best / window)


def scan_secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Every document with its secrets: ``doc``, ``known`` and ``spans``.

    Both arrays hold (start, rank, end, kind) in order of start and kind;
    positions count code points and ``end`` is exclusive.  ``known`` has the
    matches of known formats, leftmost first and without overlap per kind.
    ``spans`` adds the high-entropy strings that overlap none of them.  A null
    or empty text has two empty arrays.  All work stays within a row, so the
    scan needs no shuffle and skew between documents does not matter.
    """
    text = F.coalesce(docs["text"], F.lit(""))

    def labelled(spans: Column, rank: int, name: str) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(name).alias("kind")))

    def matching(k: Kind) -> Column:
        return F.filter(_matches(text, k.pattern, k.group), lambda s: F.length(s["part"]) >= k.least)

    known = F.sort_array(F.concat(*(labelled(matching(k), rank, k.name) for rank, k in enumerate(KINDS))))

    # From the start of a path segment only, or a long one would be searched from each of its characters.
    listed = f"(?<![^/])[^/]*(?:{'|'.join(f'(?:{a})' for a in allowed)})[^/]*"

    def random(c: CharClass) -> Column:
        def looks_random(s: Column) -> Column:
            def fits(part: Column) -> Column:
                wanted = reduce(Column.__and__, (part.rlike(need) for need in c.needs))
                return F.when(wanted & (F.length(part) >= c.window), window_entropy(part, c.window) >= c.bits).otherwise(False)

            return F.exists(F.split(s["value"], listed, -1) if allowed else F.array(s["value"]), fits)

        # Runs that lack a needed character are dropped before their positions
        # are worked out; almost every text has only such runs.
        ahead = "".join(f"(?=[{c.chars}]*{need})" for need in c.needs)
        edge = f"(?<![{c.chars}])"
        return F.filter(_matches(text, f"{edge}{ahead}[{c.chars}]{{{c.window},}}", 0), looks_random)

    df = packed(docs, known=known, random=F.sort_array(F.array_distinct(F.concat(
        *(labelled(random(c), len(KINDS), ENTROPY) for c in CLASSES)))))
    # Of candidates within each other, the longest is reported.
    fresh = F.filter("random", lambda r: ~F.exists("known", lambda s: (s["start"] < r["end"]) & (r["start"] < s["end"]))
                     & ~F.exists("random", lambda o: (o["start"] <= r["start"]) & (r["end"] <= o["end"]) & (o != r)))
    return df.select("doc", "known", F.sort_array(F.concat("known", fresh)).alias("spans"))


def count_of(kind: str, spans: str = "known") -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def joined(spans: str) -> Column:
    """Spans as text: ``kind:start:end``, comma-separated."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
