"""Quality rules kept as a ledger: every rule is judged once, policies choose later.

``measure`` counts what the rules look at, ``judge`` stores the rules that a document
fails as bits of one number, and ``apply_policy`` decides by a mask of those bits. A
changed policy, or a count of what each rule does, needs no second look at the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rules by name, each a SQL condition on the measurements that a failing document meets. A rule's bit is its place here; add new ones at the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "shouting": "10 * n_capitals > 3 * word_chars",
    "repeated_lines": "n_lines >= 4 AND 100 * n_dup_lines > 50 * n_lines",
}

#: Policies by version: the rules that reject a document.
POLICIES = {
    "base": ("few_words", "repeated_phrases"),
    "2": ("few_words", "repeated_phrases", "many_symbols", "shouting", "repeated_lines"),
}

MEASURES = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words")

#: The characters that part words: space, and tab to carriage return.
BLANK = r"[\\x20\\x09-\\x0D]"


def bit(rule: str) -> int:
    return 1 << list(RULES).index(rule)


def mask(policy: str) -> int:
    return sum(map(bit, POLICIES[policy]))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """The given rows with counts of their whole text.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters of
    ``#*$%&|<>``; ``n_capitals``; ``n_lines``, lines that hold a word; ``n_dup_lines``,
    such lines equal to an earlier one; ``n_repeat_words``, words in windows of three
    words that occur twice or more. A null text has no words. Columns of the same names
    are replaced.
    """
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    names = [c for c in docs.columns if c not in MEASURES]
    row = F.struct(*(F.col(f"`{c}`") for c in names)).alias("_row")
    split = docs.select(row, whole.alias("_text")).select("_row", "_text", F.expr(f"filter(split(_text, '{BLANK}+'), w -> w <> '')").alias("_words"), F.expr(f"filter(split(_text, '\\n'), l -> l rlike '[^\\\\x20\\\\x09-\\\\x0D]')").alias("_lines"))
    counted = split.select(
        "_row",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("_text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        # The hash of the window that begins at each word.
        F.expr("CASE WHEN size(_words) > 2 THEN transform(slice(arrays_zip(_words, slice(_words, 2, size(_words)), slice(_words, 3, size(_words))), 1, size(_words) - 2), w -> xxhash64(w)) ELSE array() END").alias("_windows"),
    )
    # Sort the hashes with the place of each window in their lowest bits: equal windows become neighbours.
    sized = counted.withColumn("_bits", F.length(F.bin(F.size("_windows"))))
    ordered = sized.withColumn("_sorted", F.expr("sort_array(transform(_windows, (h, i) -> shiftleft(shiftright(h, _bits), _bits) + i))")).withColumn("_last", F.expr("shiftleft(1L, _bits) - 1"))
    same = "get(_windows, CAST(x & _last AS INT)) = get(_windows, CAST(get(_sorted, j {}) & _last AS INT))"
    again = ordered.withColumn("_again", F.expr(f"transform(filter(_sorted, (x, j) -> coalesce({same.format('+ 1')}, false) OR coalesce({same.format('- 1')}, false)), x -> x & _last)"))
    repeats = F.expr("size(array_union(array_union(_again, transform(_again, x -> x + 1)), transform(_again, x -> x + 2)))").cast("long")
    # A generator keeps later filters from being rewritten in terms of the expressions above, which would repeat them many times over.
    counts = again.select("_row", F.inline(F.array(F.struct(*MEASURES[:-1], repeats.alias(MEASURES[-1])))))
    return counts.select(*(F.col("_row").getField(c).alias(c) for c in names), *MEASURES)


def judge(measured: DataFrame) -> DataFrame:
    """Measured rows with ``failed_rules``: one bit for each rule that the row fails."""
    bits = " + ".join(f"CASE WHEN {condition} THEN {bit(rule)}L ELSE 0L END" for rule, condition in RULES.items())
    return measured.withColumn("failed_rules", F.expr(bits))


def apply_policy(ledger: DataFrame, policy: str = "2") -> DataFrame:
    """Judged rows with ``kept``: whether they pass every rule of the policy."""
    return ledger.withColumn("kept", F.col("failed_rules").bitwiseAND(F.lit(mask(policy))) == 0)


def ablation(ledger: DataFrame, policy: str = "2") -> DataFrame:
    """For each rule of a policy, how many rows fail it and how many fail nothing else: those that dropping the rule would keep."""
    counts = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask(policy))).alias("failed")).count()
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(bit(r)).cast("long").alias("bit")) for r in POLICIES[policy]))).alias("r")
    return counts.select("failed", "count", rules).groupBy("r.rule").agg(
        F.sum(F.expr("CASE WHEN failed & r.bit <> 0 THEN count ELSE 0 END")).alias("failing"),
        F.sum(F.expr("CASE WHEN failed = r.bit THEN count ELSE 0 END")).alias("failing_only_this"),
    )
