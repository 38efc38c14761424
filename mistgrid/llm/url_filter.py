"""URL verdicts from host rules and a list of blocked URLs, in DataFrame operations only.

A listed URL is found in two steps. A blocked Bloom filter, a table of 64-bit
words each covering a few listed URLs, answers "surely not listed" for almost
all pages from one small lookup. Only possible hits go on to an exact hash
join with the list, which removes the false positives.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mistgrid.llm.links import broadcast_if_few
from mistgrid.session import Stages

#: Bits set for a URL in its 64-bit word, and URLs a word holds on average.
BITS_PER_URL = 4
URLS_PER_WORD = 4
REST = r"[^?#]*"


class Rule(NamedTuple):
    """Allow or block a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, rf"(?s)^.*?://[^/?#]*({REST})", 1), F.lit(""))


def canonical_url(host: Column, path: Column) -> Column:
    """Host without a leading ``www.`` and path without closing slashes: one name for a page."""
    return F.concat(F.regexp_replace(host, r"^www\.", ""), F.rtrim(path, F.lit("/")))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as ``struct<rule, verdict>``; null if none does."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found.cast("struct<rule:string,verdict:string>")


def bloom_word(url: Column, n_words: int) -> Column:
    """The number of the filter word that covers a URL."""
    return F.pmod(F.xxhash64(url), F.lit(n_words))


def bloom_mask(url: Column) -> Column:
    """The bits of a URL within its word."""
    spread = F.xxhash64(url, F.lit("bits"))
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(spread, 6 * k).bitwiseAND(F.lit(63)).cast("int"))
            for k in range(BITS_PER_URL)]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def judge_urls(pages: DataFrame, rules: list[Rule], listed: DataFrame, url_col: str = "url",
               stages: Stages | None = None) -> DataFrame:
    """``pages`` with ``host, path, rule, verdict`` (``allow`` or ``block``).

    The longest fitting rule decides. Without one, a page is blocked if its
    canonical URL is in ``listed`` (one column ``canonical``; repeats and
    nulls do no harm). A null URL or one without ``://`` has an empty host and
    path and is allowed unless the empty URL is listed. All rows and columns
    are kept; the four new columns replace any of the same name.
    """
    stages = stages or Stages(pages.sparkSession)
    names = stages.keep(listed.select("canonical").where(F.col("canonical").isNotNull()).distinct(), "listed_urls")
    n_words = max(1, names.count() // URLS_PER_WORD)
    words = stages.keep(names.groupBy(bloom_word(F.col("canonical"), n_words).alias("_word"))
                        .agg(F.bit_or(bloom_mask(F.col("canonical"))).alias("_bits")), "bloom_words")

    new = ("host", "path", "rule", "verdict")
    parsed = pages.withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))})
    judged = parsed.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules)).withColumns({
        "rule": F.col("_rule.rule"), "verdict": F.col("_rule.verdict"), "_url": canonical_url(F.col("host"), F.col("path"))})
    probed = (judged.withColumn("_word", bloom_word(F.col("_url"), n_words)).join(broadcast_if_few(words), "_word", "left")
              .withColumn("_hit", F.col("verdict").isNull() & F.coalesce(
                  F.col("_bits").bitwiseAND(bloom_mask(F.col("_url"))) == bloom_mask(F.col("_url")), F.lit(False))))
    columns = [c for c in pages.columns if c not in new]
    clear = probed.where(~F.col("_hit")).withColumn("verdict", F.coalesce("verdict", F.lit("allow")))
    hits = probed.where("_hit").join(broadcast_if_few(names.select(F.col("canonical").alias("_url"), F.lit(True).alias("_listed"))), "_url", "left")
    hits = hits.withColumn("verdict", F.when(F.col("_listed"), "block").otherwise("allow"))
    return clear.select(*columns, *new).unionByName(hits.select(*columns, *new))
