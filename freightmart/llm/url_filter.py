"""Allow and block rules for the pages of whole hosts, subdomains and paths, applied by a sorted sweep."""

from __future__ import annotations

import string

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows looked at to place the limits between ranges; they only balance the work.
SAMPLED_PER_RANGE = 64
LAST = chr(0x10FFFF)


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Adds `host` (ASCII letters in lower case) and `path` of `url`; both are empty without `://`."""
    host = F.regexp_extract("url", "://([^/?#]*)", 1)
    path = F.regexp_extract("url", "://[^/?#]*([^?#]*)", 1)
    return pages.withColumn("host", F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))).withColumn(
        "path", F.coalesce(path, F.lit("")))


def _key(host: str) -> Column:
    """`com.example.www.` for `www.example.com`: a host and all its subdomains share a prefix."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def judged(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """`(page_id, host, path, rule, verdict)` for every page.

    `rules(host, path, verdict)`: a rule fits its host and all subdomains where the page's path starts with
    the rule's. The longest host and path together win; of equally long ones the longer host, then `block`.
    Without a fitting rule, `rule` is null and the verdict is `otherwise`.

    Hosts are sorted by their reversed names, in which a rule covers an interval. The order is divided into
    ranges, also within a host that has very many pages, and a rule goes to every range that it overlaps.
    """
    spark = pages.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = with_host_and_path(pages.select("page_id", "url")).withColumn("key", _key("host")).withColumn(
        "place", F.concat("key", F.lit("\0"), F.lpad(F.hex(F.xxhash64("page_id")), 16, "0")))
    sample = placed.select("place", "page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLED_PER_RANGE * ranges)
    places = sorted(row["place"] for row in sample.collect())
    limits = F.lit(places[:: SAMPLED_PER_RANGE][1:] if len(places) > SAMPLED_PER_RANGE * ranges // 2 else places[:: max(1, len(places) // ranges)][1:]).cast("array<string>")

    def range_of(place: Column) -> Column:
        return F.size(F.filter(limits, lambda limit: limit <= place))

    spans = rules.select("host", "path", "verdict").withColumn("key", _key("host"))
    spans = spans.withColumn("range", F.explode(F.sequence(range_of(F.col("key")), range_of(F.concat("key", F.lit(LAST))))))
    by_range = placed.select("page_id", "host", "path", "key", range_of(F.col("place")).alias("range")).groupBy("range")
    return by_range.cogroup(spans.groupBy("range")).applyInPandas(
        lambda pages, rules: _swept(pages, rules, otherwise), f"page_id {pages.schema['page_id'].dataType.simpleString()}, host string, path string, rule string, verdict string")


def _swept(pages: pd.DataFrame, rules: pd.DataFrame, otherwise: str) -> pd.DataFrame:
    """Goes through pages and rules in order of their keys; the stack holds the rules whose interval is open."""
    nested: dict[str, dict[str, str]] = {}
    for key, path, verdict in zip(rules["key"], rules["path"], rules["verdict"]):
        paths = nested.setdefault(key, {})
        paths[path] = min(verdict, paths.get(path, verdict), key=lambda v: v != "block")
    waiting = sorted(nested, reverse=True)
    pages = pages.sort_values("key", kind="stable")
    stack: list[tuple[str, dict[str, str], list[int]]] = []
    found = []
    for key, path in zip(pages["key"], pages["path"]):
        while waiting and waiting[-1] <= key:
            opened = waiting.pop()
            while stack and not opened.startswith(stack[-1][0]):
                stack.pop()
            stack.append((opened, nested[opened], sorted({len(p) for p in nested[opened]}, reverse=True)))
        while stack and not key.startswith(stack[-1][0]):
            stack.pop()
        best = (0, 0, None, otherwise)
        for host, paths, lengths in stack:
            fits = next((n for n in lengths if n <= len(path) and path[:n] in paths), None)
            if fits is not None and (len(host) + fits, len(host)) > best[:2]:
                best = (len(host) + fits, len(host), ".".join(host[:-1].split(".")[::-1]) + path[:fits], paths[path[:fits]])
        found.append(best[2:])
    out = pages[["page_id", "host", "path"]].copy()
    out["rule"] = pd.Series([rule for rule, _ in found], index=out.index, dtype=object)
    out["verdict"] = pd.Series([verdict for _, verdict in found], index=out.index, dtype=object)
    return out
