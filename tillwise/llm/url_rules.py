"""Allow and block rules for urls, looked up by their rarest token.

A rule names a host and the start of a path; it fits that host and its subdomains. Each
rule is indexed under the one of its host labels and path segments that fewest urls
have. The tokens of a url fetch candidate rules, and only for those the rule's
regular expression runs. All of it is joins and expressions.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.common import stored

MAX_RULES = 100_000  # the index is broadcast; a rule takes some 200 bytes


@dataclass(frozen=True)
class UrlRule:
    host: str
    path: str
    verdict: str  # "allow" or "block"

    @property
    def name(self) -> str:
        return self.host + self.path

    def pattern(self) -> str:
        return r"^(?:[^/]*\.)?" + re.sub(r"([^A-Za-z0-9/])", r"\\\1", self.name)

    def tokens(self) -> list[str]:
        """Tokens that every fitting url has; a last path segment may go on, so it is none."""
        return ["." + label for label in self.host.split(".")] + ["/" + part for part in self.path.split("/")[1:-1]]


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/ ? #``, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: list[UrlRule], default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows that have a ``url``.

    The longest fitting rule decides, of equally long ones the first in the list; where none
    fits, ``rule`` is null and ``verdict`` is ``default``. Null urls and urls without ``://`` have an empty
    host and path. Columns named like the four results are replaced.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} are broadcast")
    spark = pages.sparkSession
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    if not rules:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    # Each distinct address is judged once, however many rows repeat it.
    address = stored(pages.groupBy("host", "path").agg(F.count("*").alias("n")))
    labels = F.transform(F.split("host", r"\."), lambda t: F.concat(F.lit("."), t))
    segments = F.transform(F.slice(F.split("path", "/"), 2, 1_000_000), lambda t: F.concat(F.lit("/"), t))
    tokens = address.select("host", "path", "n", F.explode(F.array_distinct(F.concat(labels, segments))).alias("token"))

    # Passed as one JSON literal, so that building the index needs no Python on the executors.
    listed = json.dumps([{"place": i, "rule": r.name, "verdict": r.verdict, "pattern": r.pattern(), "tokens": sorted(set(r.tokens()))}
                         for i, r in enumerate(rules)])
    kind = "array<struct<place: int, rule: string, verdict: string, pattern: string, tokens: array<string>>>"
    listed = spark.range(1).select(F.inline(F.from_json(F.lit(listed), kind)))
    wanted = listed.select("place", F.explode("tokens").alias("token"))
    seen = tokens.join(F.broadcast(wanted.select("token").distinct()), "token").groupBy("token").agg(F.sum("n").alias("urls"))
    rarest = wanted.join(seen, "token", "left").groupBy("place").agg(F.min_by("token", F.struct(
        F.coalesce("urls", F.lit(0)), F.col("token"))).alias("token"))
    index = listed.drop("tokens").join(rarest, "place")

    fits = F.expr("concat(host, path) rlike pattern")
    best = F.struct(F.length("rule").alias("length"), (-F.col("place")).alias("place"), "rule", "verdict")
    found = stored(tokens.join(F.broadcast(index), "token").where(fits).groupBy("host", "path").agg(F.max(best).alias("best")))
    return pages.join(found, ["host", "path"], "left").select(
        *[c for c in pages.columns], F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
