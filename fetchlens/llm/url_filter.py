"""Allow or block web addresses by pattern rules.

Each rule is a regular expression together with the literal tokens that every
matching address contains.  A rule is filed under its rarest token, counted over
all addresses.  An address then looks up only the rules filed under its own
tokens, and only those run their expression.  The whole judgement is one
projection of built-in functions: no shuffle, no join, no Python on executors.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fetchlens.config import table_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TOKEN = r"[a-z0-9]+"


@dataclass(frozen=True)
class Rule:
    """``pattern`` is searched in host + path; ``tokens`` are literals every match contains as whole tokens.

    Among the rules that match an address, the one of the highest ``rank`` decides,
    then the one with the greater name.
    """

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int


def host_rule(name: str, verdict: str) -> Rule:
    """A rule ``host/path``: it fits the host and its subdomains where the path starts with the rule's path."""
    host, _, path = name.partition("/")
    pattern = r"^(?:[^/]*\.)?" + re.escape(host) + re.escape("/" + path)
    return Rule(name, verdict, pattern, tuple(re.findall(TOKEN, host)), 1000 + len(name))


def word_rule(name: str, words: tuple[str, ...], verdict: str = "block") -> Rule:
    """A rule that fits hosts having all of ``words`` as whole tokens, in this order."""
    pattern = r"^[^/]*" + r"[^/]*".join(rf"(?<![a-z0-9]){re.escape(w)}(?![a-z0-9])" for w in words)
    return Rule(name, verdict, pattern, words, len(words))


#: Hosts that say themselves what they are; any longer host/path rule overrides these.
DEFAULT_HOST_WORDS = [word_rule(f"*{w}*", (w,)) for w in ("spam", "casino", "porn", "xxx", "viagra", "malware")]


def host_of(url: Column) -> Column:
    """The text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """The text after the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(address: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.translate(address, UPPER, LOWER), F.lit(f"({TOKEN})"), 1))


def filter_urls(pages: DataFrame, rules: list[Rule], url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages``, replacing columns of these names.

    ``rules`` is configuration and becomes part of the query plan.  Without a
    matching rule, ``rule`` is null and the verdict is ``default``.  Null, empty and
    malformed addresses have an empty host and path and get the default.
    """
    judged = pages.withColumn("host", host_of(F.col(url))).withColumn("path", path_of(F.col(url)))
    address = F.concat("host", "path")
    if not rules:
        return judged.withColumn("rule", F.lit(None).cast("string")).withColumn("verdict", F.lit(default))

    literals = sorted({t for r in rules for t in r.tokens})
    counts = dict(
        judged.select(F.explode(_tokens(address)).alias("token"))
        .where(F.col("token").isin(literals))
        .groupBy("token")
        .count()
        .collect()  # one row per literal of the rules at most
    )
    filed = [(min(r.tokens, key=lambda t: (counts.get(t, 0), t)), r) for r in rules]
    # A hash table as an array literal, slot -> rules: a lookup costs the same for any number of rules.
    slots = 1 << len(rules).bit_length()
    table = [[] for _ in range(slots)]
    for token, r in filed:
        entry = F.struct(*(F.lit(v).alias(k) for k, v in
                           {"rank": r.rank, "name": r.name, "verdict": r.verdict, "pattern": r.pattern,
                            "token": token}.items()))
        table[zlib.crc32(token.encode()) % slots].append(entry)
    nothing = F.filter(F.array(table_entry(table)), lambda r: F.lit(False))
    index = F.array(*(F.array(*entries) if entries else nothing for entries in table))

    def candidates(token: Column) -> Column:
        slot = F.pmod(F.crc32(token.cast("binary")), F.lit(slots)).cast("int")
        return F.filter(F.element_at(index, slot + 1),
                        lambda r: (r["token"] == token) & F.rlike(address, r["pattern"]))

    best = F.array_max(F.flatten(F.transform(_tokens(address), candidates)))
    best = F.struct(best["name"].alias("rule"), best["verdict"].alias("verdict"))
    return (
        judged.withColumn("rule", best)
        .withColumn("verdict", F.coalesce(F.col("rule.verdict"), F.lit(default)))
        .withColumn("rule", F.col("rule.rule"))
    )


def table_entry(table: list[list[Column]]) -> Column:
    """Any entry of the rule table; gives an empty slot its type."""
    return next(entries[0] for entries in table if entries)


#: Language sections of the example domains that a crawl keeps or leaves out.
SECTION_RULES = [
    host_rule("org/", "allow"),
    host_rule("example.org/es/", "block"),
    host_rule("example.org/en/1", "block"),
    host_rule("com/fr/", "allow"),
    host_rule("com/de/", "block"),
]


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the address of every page; only host/path rules are named in ``rule``."""
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url")
    judged = filter_urls(pages, SECTION_RULES + DEFAULT_HOST_WORDS)
    named = F.col("rule").isin([r.name for r in SECTION_RULES])
    return judged.select("page_id", "host", "path", F.when(named, F.col("rule")).alias("rule"), "verdict")
