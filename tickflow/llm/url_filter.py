"""Allow or block URLs by pattern rules, each indexed under its rarest literal token.

A rule names a host (with all its subdomains) and a path prefix, in which ``*``
stands for any characters. Testing every rule's regular expression against every
URL does not scale with long rule lists, so each rule is filed under the one of
its literal tokens (host labels and whole path segments) that the fewest URLs
contain. A URL's own tokens then fetch the few rules that could fit, and only
those run their regular expressions.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"

# Which site sections to crawl: the most specific rule decides.
SITE_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


@dataclass(frozen=True)
class UrlRule:
    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def pattern(self) -> re.Pattern:
        """Matches host and path written together; a host holds no slash, so the two stay apart."""
        path = ".*".join(re.escape(part) for part in self.path.split("*"))
        return re.compile(rf"(?:[^/]*\.)?{re.escape(self.host)}{path}", re.DOTALL)

    def tokens(self) -> list[str]:
        """Literals that every URL the rule fits must contain as a whole token."""
        return url_tokens(self.host, "") + [s for s in self.path.split("/")[1:-1] if s and "*" not in s]


def url_tokens(host: str, path: str) -> list[str]:
    return [t for t in host.split(".") if t] + [t for t in path.split("/") if t]


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next slash, ``?`` or ``#``; A-Z in lower case."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def token_counts(urls: DataFrame, tokens: Sequence[str]) -> dict[str, int]:
    """In how many URLs each of the rules' tokens occurs, over all rows."""
    found = F.array_distinct(F.concat(F.split("host", r"\."), F.split("path", "/")))
    rows = (
        urls.select(F.explode(F.array_intersect(found, F.lit(list(tokens)))).alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    return {r["token"]: r["count"] for r in rows}


def index_rules(rules: Iterable[UrlRule], counts: dict[str, int]) -> dict[str, list[UrlRule]]:
    """File each rule under its rarest token; rules without a literal token go under ''."""
    index: dict[str, list[UrlRule]] = {}
    for rule in rules:
        key = min(rule.tokens(), key=lambda t: (counts.get(t, 0), t), default="")
        index.setdefault(key, []).append(rule)
    return index


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], url_column: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    The longest fitting rule decides, of equally long ones the one with the longer
    host, then the earlier one. Without a fitting rule, ``rule`` is null and the
    verdict is ``default``. A null URL or one without ``://`` has an empty host and
    path. Columns of those four names in the input are replaced. The rule list is
    sent to every task, so it has to fit in memory, as lists written by people do.
    """
    taken = {"host", "path", "rule", "verdict"} - {url_column}
    pages = pages.drop(*taken)
    parts = pages.select(host_of(F.col(url_column)).alias("host"), path_of(F.col(url_column)).alias("path"))
    vocabulary = sorted({t for rule in rules for t in rule.tokens()})
    index = index_rules(rules, token_counts(parts, vocabulary) if vocabulary else {})
    ranked = {r: (-len(r.name), -len(r.host), i) for i, r in reversed(list(enumerate(rules)))}
    filed = {
        token: [(ranked[r], r.pattern(), r.name, r.verdict) for r in group] for token, group in index.items()
    }

    @F.pandas_udf("rule string, verdict string")
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        out = []
        for host, path in zip(hosts, paths):
            candidates = list(filed.get("", ()))
            for token in set(url_tokens(host, path)):
                candidates += filed.get(token, ())
            fits = [c for c in candidates if c[1].match(host + path)]
            best = min(fits, key=lambda c: c[0], default=None)
            out.append((None, default) if best is None else best[2:])
        return pd.DataFrame(out, columns=["rule", "verdict"])

    return (
        pages.withColumns({"host": host_of(F.col(url_column)), "path": path_of(F.col(url_column))})
        .withColumn("_judged", judge("host", "path"))
        .withColumns({"rule": F.col("_judged.rule"), "verdict": F.col("_judged.verdict")})
        .drop("_judged")
    )


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which crawled pages the site rules allow, with the rule that decided."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rules = [UrlRule(*r) for r in SITE_RULES]
    return filter_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
