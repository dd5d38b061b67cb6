"""Allow and block rules for web addresses, looked up by token.

A rule such as ``example.net/en/`` names a host and the start of a path; ``*`` in
the path stands for any characters.  It fits that host and all its subdomains, and
the longest fitting rule decides.  Every rule is filed under the rarest of its
literal tokens, counted over the addresses to be judged; an address fetches the
rules filed under its own tokens, and only those run their regular expression.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TOKEN = "[^A-Za-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    rule: str
    verdict: str

    @property
    def pattern(self) -> str:
        """Regular expression over host and path, joined as they are."""
        host, slash, path = self.rule.partition("/")
        tail = ".*".join(re.escape(x) for x in (slash + path).split("*"))
        return rf"(?s)^(?:[^/]*\.)?{re.escape(host.lower())}{tail}"

    @property
    def tokens(self) -> list[str]:
        """Literal tokens that an address must hold whole: those that a border in the
        rule ends on both sides.  The empty token, which every address has, stands in
        where there is none."""
        host, slash, path = self.rule.partition("/")
        text = host.lower() + slash + path
        return [m.group() for m in re.finditer(r"(?<![A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])", text)] or [""]


LANGUAGE_EDITIONS = (
    UrlRule("net/", "block"),
    UrlRule("example.net/en/", "allow"),
    UrlRule("example.com/de/", "block"),
    UrlRule("org/fr/", "allow"),
)


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case;
    empty without ``://`` and for null."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _tokens(host: Column, path: Column) -> Column:
    return F.array_distinct(F.concat(F.array(F.lit("")), F.split(F.concat(host, path), _TOKEN)))


def judge_urls(
    pages: DataFrame, rules: Sequence[UrlRule] = LANGUAGE_EDITIONS, url: str = "url", otherwise: str = "allow"
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``
    (the rule's, else ``otherwise``).  Of two fitting rules of one length, block comes
    before allow, then the smaller text wins.

    Each address is judged once, however many pages have it; null, empty and
    relative addresses have an empty host and fit no rule.  Columns of ``pages``
    that have the names of the results are replaced."""
    spark = pages.sparkSession
    own = ["host", "path", "rule", "verdict"]
    pages = pages.select(*[F.col(f"`{c}`") for c in pages.columns if c not in own])
    addresses = pages.select(F.col(url).alias("_url")).where(F.col("_url").isNotNull()).distinct()
    split = addresses.select("_url", host_of(F.col("_url")).alias("_host"), path_of(F.col("_url")).alias("_path"))
    split = split.where(F.col("_host") != "")

    # The rule list is configuration: it comes from the caller's memory, so it can be sent to every task.
    filed = spark.createDataFrame(
        [(r.rule, r.verdict, r.pattern, t) for r in rules for t in r.tokens], "rule string, verdict string, pattern string, token string"
    )
    tokens = split.select("_url", "_host", "_path", F.explode(_tokens(F.col("_host"), F.col("_path"))).alias("token"))
    seen = tokens.join(F.broadcast(filed.select("token").distinct()), "token").groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    rarest = (
        filed.join(seen, "token", "left")
        .groupBy("rule", "verdict", "pattern")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token"))["token"].alias("token"))
    )
    fits = tokens.join(F.broadcast(rarest), "token").where(F.rlike(F.concat("_host", "_path"), F.col("pattern")))
    best = fits.groupBy("_url").agg(
        F.min(F.struct((-F.length("rule")).alias("l"), (F.col("verdict") != "block").alias("a"), "rule", "verdict")).alias("_best")
    )
    return pages.join(best, pages[url] == best["_url"], "left").select(
        *[pages[f"`{c}`"] for c in pages.columns],
        host_of(pages[url]).alias("host"),
        path_of(pages[url]).alias("path"),
        F.col("_best.rule").alias("rule"),
        F.coalesce("_best.verdict", F.lit(otherwise)).alias("verdict"),
    )
