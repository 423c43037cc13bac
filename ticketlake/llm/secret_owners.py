"""Secrets in documents, told apart by who else holds them.

A key that many owners carry is an example copied from a manual; one that
occurs with a single owner looks live. Patterns find candidates with exact
positions, and their hashes are counted over the whole corpus by distinct
repository and owner.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.session import settle


@dataclass(frozen=True)
class Kind:
    """``pattern`` finds candidates; group ``group`` holds the secret, of at least ``least`` characters.

    ``needle`` is a text without which nothing can match.
    """

    name: str
    pattern: str
    group: int = 0
    least: int = 1
    needle: str = ""


BASE_KINDS = (
    Kind("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Kind("access", r"AKIA[A-Z0-9]+", least=20, needle="AKIA"),
    Kind("hex", r"[0-9a-f]{24,}+", least=24),
)
MORE_KINDS = (
    Kind("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+", needle="PRIVATE KEY-----"),
    Kind("web_token", r"eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]*+", needle="eyJ"),
    Kind("url_login", r"://[^\s:/@]++:([^\s:/@]++)@", 1, 4, needle="://"),
)
KINDS = BASE_KINDS + MORE_KINDS


def _spans(no: int, kind: Kind) -> str:
    """SQL for the kind's matches in ``text``: what lies between matches gives their positions."""
    literal = kind.pattern.replace("\\", "\\\\").replace("'", "\\'")
    there = f"contains(text, '{kind.needle}')" if kind.needle else f"text RLIKE '{literal}'"
    return f"""IF({there}, filter(
        transform(array(struct(split(text, '{literal}') AS rest, regexp_extract_all(text, '{literal}', 0) AS found,
                               regexp_extract_all(text, '{literal}', {kind.group}) AS secret)), m ->
          transform(m.found, (f, i) -> struct(
            aggregate(slice(m.rest, 1, i + 1), 0L, (a, x) -> a + length(x))
              + aggregate(slice(m.found, 1, i), 0L, (a, x) -> a + length(x)) AS start,
            {no} AS no, length(f) AS size, get(m.secret, i) AS secret)))[0],
        s -> length(s.secret) >= {kind.least}), array())"""


def candidates(kinds: tuple[Kind, ...] = KINDS) -> Column:
    """Matches of all kinds in ``text`` as array<struct<start, no, size, secret>>, by start and kind; none for null."""
    return F.expr(f"array_sort(concat({', '.join(_spans(no, kind) for no, kind in enumerate(kinds))}))")


def ownership(found: DataFrame) -> DataFrame:
    """secret_hash with the numbers of distinct repositories and owners that hold it.

    ``found`` has secret_hash, repository and owner. Copies are combined
    before each shuffle, so an example in a third of all documents is cheap.
    """
    held = found.groupBy("secret_hash", "owner", "repository").agg(F.count("*").alias("copies"))
    owned = held.groupBy("secret_hash", "owner").agg(F.count("*").alias("repositories"))
    return owned.groupBy("secret_hash").agg(
        F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))


def scan(docs: DataFrame, owner: str = "source", repository: str = "doc_id", kinds: tuple[Kind, ...] = KINDS,
         example_owners: int = 3) -> DataFrame:
    """doc_id and ``spans``: array<struct<start, no, size, secret_hash, example>> of every row of ``docs``.

    ``no`` is the kind's place in ``kinds``. A secret that at least
    ``example_owners`` owners hold is an ``example``; all others count as live.
    Null texts have no spans. Rows that repeat a doc_id are all kept; those
    with a null doc_id too, and their secrets count as live.
    """
    rows = docs.select("doc_id", F.col(repository).cast("string").alias("repository"),
                       F.col(owner).cast("string").alias("owner"), candidates(kinds).alias("found"))
    rows = settle(rows.withColumn("found", F.expr(
        "transform(found, s -> struct(s.start, s.no, s.size, xxhash64(s.secret) AS secret_hash))")), "secret_candidates")
    single = rows.select("doc_id", "repository", "owner", F.explode("found.secret_hash").alias("secret_hash"))
    shared = ownership(single).where(F.col("owners") >= example_owners).select("secret_hash")
    examples = (single.join(shared, "secret_hash").groupBy("doc_id")
                      .agg(F.collect_set("secret_hash").alias("examples")))
    return rows.join(examples, "doc_id", "left").select("doc_id", F.expr("""transform(found, s -> struct(
        s.start, s.no, s.size, s.secret_hash,
        coalesce(array_contains(examples, s.secret_hash), false) AS example))""").alias("spans"))


def _unused(name: str, columns: list[str]) -> str:
    """``name``, longer by underscores if ``columns`` has it in any case."""
    while name in {c.lower() for c in columns}:
        name += "_"
    return name


def redact(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS, mark: str = "[SECRET]", **parameters) -> DataFrame:
    """``docs`` with every live secret's span replaced by ``mark``; copied examples and all other text stay."""
    hashes, found = _unused("live", docs.columns), _unused("found", docs.columns)
    live = (scan(docs, kinds=kinds, **parameters)
            .select("doc_id", F.expr("filter(spans, s -> NOT s.example)").alias("spans")).where("size(spans) > 0")
            .groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("spans.secret_hash"))).alias(hashes)))
    cuts = docs.join(live, "doc_id", "left").withColumn(
        found, F.when(F.col(hashes).isNotNull() | F.col("doc_id").isNull(), candidates(kinds))).withColumn(
        found, F.expr(f"filter({found}, s -> doc_id IS NULL OR array_contains({hashes}, xxhash64(s.secret)))"))
    text = F.expr(f"""aggregate({found}, struct('' AS done, 0L AS upto),
        (a, s) -> struct(
          IF(s.start < a.upto, a.done,
             concat(a.done, substring(text, CAST(a.upto AS INT) + 1, CAST(s.start - a.upto AS INT)), '{mark}')) AS done,
          greatest(a.upto, s.start + s.size) AS upto),
        a -> concat(a.done, substring(text, CAST(a.upto AS INT) + 1)))""")
    return cuts.withColumn("text", F.when(F.size(found) > 0, text).otherwise(F.col("text"))).select(*docs.columns)
