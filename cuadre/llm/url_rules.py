"""Which pages to take by their URL: given rules first, then token combinations mined from labels.

Tokens that mark unwanted pages by themselves become rules; frequent-pattern growth over the unwanted
pages combines the others. Rules need enough support, and enough confidence over all labelled pages. An inverted index files each rule under its rarest token,
so a URL meets only the rules that one of its tokens leads to.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.llm.shared import once, written

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class SiteRule:
    """Allow or block a host with its subdomains, for paths that begin with ``path``."""

    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> Column:
    """Host (A-Z as a-z) and path as a struct; both are empty for a null URL or one without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://((?s).*)$", 1)
    return F.struct(F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), _CAPITALS, _SMALL).alias("host"),
                    F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1).alias("path"))


def longest_rule(host: Column, path: Column, rules: list[SiteRule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(url: Column) -> Column:
    """A URL's distinct words: names within the host, and path and query words without digits."""
    return once(host_and_path(url), lambda u: F.array_distinct(F.concat(
        F.transform(F.filter(F.split(u["host"], r"\."), lambda t: t != ""), lambda t: F.concat(F.lit("host:"), t)),
        F.regexp_extract_all(F.lower(F.regexp_replace(url, r"^(?s:.*?)://[^/?#]*", "")), F.lit(r"[\p{L}_-]{2,}"), F.lit(0)))))


def _rarest(sets: DataFrame, tokens: DataFrame) -> DataFrame:
    """The token sets with ``key``, the token that the fewest pages hold."""
    return (sets.select("tokens", F.explode("tokens").alias("token")).join(tokens.select("token", "pages"), "token").groupBy("tokens")
            .agg(F.min_by("token", F.struct("pages", "token")).alias("key")))


def _combinations(pages: DataFrame, tokens: DataFrame, least_pages: int, least_confidence: float) -> DataFrame:
    """(key, tokens): sets of two of the given tokens or more that mark unwanted pages, none within another."""
    baskets = written(pages.where("unwanted").select("page", F.explode("tokens").alias("token")).join(tokens.select("token"), "token")
                      .groupBy("page").agg(F.collect_list("token").alias("items")).where(F.size("items") > 1), "url-baskets")
    support = min(1.0, (least_pages - 0.5) / max(baskets.count(), 1))  # FP-growth rounds the number of pages up
    frequent = FPGrowth(itemsCol="items", minSupport=support).fit(baskets).freqItemsets.where(F.size("items") > 1)
    frequent = written(frequent.select(F.array_sort("items").alias("tokens"), F.col("freq").alias("unwanted")), "url-token-sets")
    sets = written(_rarest(frequent, tokens), "url-token-set-index")
    held = (pages.select(F.col("tokens").alias("own"), F.explode("tokens").alias("key")).join(sets, "key")
            .where(F.size(F.array_except("tokens", "own")) == 0).groupBy("key", "tokens").agg(F.count("*").alias("pages")))
    rules = written(held.join(frequent, "tokens").where(F.col("unwanted") >= least_confidence * F.col("pages")).select("key", "tokens"), "url-rules")
    narrow = rules.select(F.col("tokens").alias("part"), F.col("key").alias("token"))
    wider = (rules.select("tokens", F.explode("tokens").alias("token")).join(narrow, "token")
             .where((F.size("part") < F.size("tokens")) & (F.size(F.array_except("part", "tokens")) == 0)))
    return rules.join(wider.select("tokens").distinct(), "tokens", "left_anti").select("key", "tokens")


def mine_rules(labelled: DataFrame, least_pages: int = 20, least_confidence: float = 0.6) -> DataFrame:
    """(key, tokens): token sets that mark unwanted pages, from (url, unwanted) rows.

    ``least_pages`` is the least number of unwanted pages that hold the tokens, however many pages are labelled,
    and ``least_confidence`` the share of unwanted pages among those that hold the tokens. A rule that
    contains a smaller rule is dropped. ``key`` is the rarest token. Rows with a null URL or label
    teach nothing; repeated rows count each time.

    Tokens that are rules by themselves come from one count. FP-growth then combines only the frequent tokens of
    unwanted pages that are not, so bad hosts, however many, never reach its driver-side list of tokens.
    """
    pages = written(labelled.where("url is not null and unwanted is not null").select(
        F.monotonically_increasing_id().alias("page"), "unwanted", url_tokens(F.col("url")).alias("tokens")), "url-tokens")
    tokens = written(pages.select("unwanted", F.explode("tokens").alias("token")).groupBy("token")
                     .agg(F.count_if("unwanted").alias("bad"), F.count("*").alias("pages")).where(F.col("bad") >= least_pages), "url-token-counts")
    alone = F.col("bad") >= least_confidence * F.col("pages")
    single = tokens.where(alone).select(F.col("token").alias("key"), F.array("token").alias("tokens"))
    return written(single.unionByName(_combinations(pages, tokens.where(~alone), least_pages, least_confidence)), "url-rule-index")


def judge_urls(pages: DataFrame, site_rules: list[SiteRule], mined: DataFrame, id: str = "page_id", url: str = "url") -> DataFrame:
    """(page_id, host, path, rule, verdict) of each page: the longest site rule decides, else a mined rule blocks.

    A URL that is null or has no ``://`` fits no rule and is allowed.
    """
    pages = pages.select(F.col(id).alias("page_id"), F.col(url).alias("url"))
    urls = pages.where("url is not null").select("url").distinct().select("url", url_tokens(F.col("url")).alias("own"))
    caught = (urls.select("url", "own", F.explode("own").alias("key")).join(mined, "key")
              .where(F.size(F.array_except("tokens", "own")) == 0).select("url", F.lit(True).alias("caught")).distinct())
    parts = pages.select("page_id", "url", host_and_path(F.col("url")).alias("u")).select("page_id", "url", "u.*")
    ruled = parts.withColumn("site", longest_rule(F.col("host"), F.col("path"), site_rules)).join(caught, "url", "left")
    return ruled.select("page_id", "host", "path", F.col("site.rule").alias("rule"),
                        F.coalesce("site.verdict", F.when(F.col("caught"), "block"), F.lit("allow")).alias("verdict"))
