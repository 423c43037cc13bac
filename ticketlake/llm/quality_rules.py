"""Quality rules kept as a bitmask ledger.

Every rule is evaluated once per document. The ledger stores what was
measured and one bit per failed rule, so a policy (a named choice of rules)
is a bit test on stored rows, and the effect of dropping a rule from it is a
count over bit patterns. New policies never read the texts again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.columns import spaced_words

# Per cent of the words that repeated 3-word windows may hold.
MOST_REPEATED = 50
LEAST_WORDS = 50


@dataclass(frozen=True)
class Rule:
    """``fails`` is an SQL condition on the measurements; ``bit`` never changes once rows are stored."""

    name: str
    bit: int
    fails: str


RULES = (
    Rule("few_words", 0, f"n_words < {LEAST_WORDS}"),
    Rule("repeated_words", 1, f"100 * n_repeat_words > {MOST_REPEATED} * n_words"),
    Rule("symbols", 2, "10 * n_symbols > n_words"),
    Rule("duplicate_lines", 3, "10 * n_dup_lines > 6 * n_lines"),
    Rule("word_length", 4, "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
    Rule("capitals", 5, "2 * n_capitals > word_chars"),
)


@dataclass(frozen=True)
class Policy:
    version: str
    rules: tuple[str, ...]

    def mask(self, rules: tuple[Rule, ...] = RULES) -> int:
        bits = {r.name: 1 << r.bit for r in rules}
        return sum(bits[name] for name in set(self.rules))


BASE = Policy("base", ("few_words", "repeated_words"))
STANDARD = Policy("standard-1", tuple(r.name for r in RULES))

# Word positions in 3-word windows that occur twice or more. A window's hash gives up its lowest bits to
# its position, so one sort brings equal windows together and still tells where they are.
_REPEATED = """
    aggregate(
      array_sort(transform(
        filter(
          transform(array(sort_array(transform(sequence(0, size(words) - 3),
              i -> shiftleft(shiftright(xxhash64(get(words, i), get(words, i + 1), get(words, i + 2)), bits), bits) | i))),
            s -> transform(s, (x, k) -> IF(
              shiftright(x, bits) <=> shiftright(get(s, k - 1), bits)
              OR shiftright(x, bits) <=> shiftright(get(s, k + 1), bits), x, NULL)))[0],
          x -> x IS NOT NULL),
        x -> x & (shiftleft(1L, bits) - 1))),
      struct(0L AS n, 0L AS upto),
      (a, p) -> struct(a.n + p + 3 - greatest(a.upto, p) AS n, p + 3 AS upto),
      a -> a.n)
"""


def measure(docs: DataFrame) -> DataFrame:
    """doc_id and the measurements of every row of ``docs`` (doc_id, text); a null text counts as empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    split = docs.select(F.col("doc_id"), text.alias("text")).select(
        "doc_id", "text", spaced_words("text").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    return split.withColumn("bits", F.length(F.bin(F.size("words")))).select(
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]+", ""))).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.expr(f"IF(size(words) < 3, 0L, {_REPEATED})").alias("n_repeat_words"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.length("text") - F.length(F.regexp_replace("text", "[A-Z]+", ""))).cast("bigint").alias("n_capitals"))


def ledger(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The measurements and ``failed bigint``: bit ``b`` is set when the rule with that bit fails.

    One row per row of ``docs``; repeated rows and null doc_ids are kept.
    """
    failed = " | ".join(f"IF({r.fails}, {1 << r.bit}L, 0L)" for r in rules)
    return measure(docs).withColumn("failed", F.expr(failed))


def passes(policy: Policy, rules: tuple[Rule, ...] = RULES):
    """Whether a ledger row meets every rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask(rules))) == 0


def ablation(stored: DataFrame, policy: Policy, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that only it rejects.

    ``only_here`` is how many documents the policy would win by dropping the
    rule. Rows are combined by bit pattern before anything else is counted.
    """
    spark = stored.sparkSession
    chosen = spark.createDataFrame(
        [(r.name, 1 << r.bit) for r in rules if r.name in policy.rules], "rule string, bit bigint")
    patterns = stored.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask(rules))).alias("failed")).agg(
        F.count("*").alias("n"))
    return (chosen.join(F.broadcast(patterns), F.expr("failed & bit <> 0"), "left").groupBy("rule").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("failing"),
        F.coalesce(F.sum(F.expr("IF(failed = bit, n, 0)")), F.lit(0)).alias("only_here")))
