"""URL filtering by rules that are given and rules that are mined.

Given rules name a host and the start of a path.  For URLs that none of them covers, rules are mined from labelled
URLs: a URL is a set of tokens (labels of its host, parts of its path, names of its query parameters), and Spark's
FP-growth finds combinations of tokens that go together with a bad label, often enough (support) and reliably enough
(confidence).  A mined rule blocks a URL that has all its tokens.  Tokens that always come together count as one item,
so that URLs with many parameters stay cheap.  Rules are looked up through an inverted index: each is filed under the
rarest of its items and compared only with URLs that have it.  All steps are DataFrame operations.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chromaflow.sources.tables import materialise

BAD = "label:bad"


@dataclass(frozen=True)
class UrlRule:
    """Covers ``host`` and all its subdomains where the URL's path starts with ``path``."""
    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (after the first ``://``, A-Z lower-cased) and path of a URL; both empty for NULL or without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """A URL's distinct tokens; digits count as one placeholder, so that page numbers don't tell URLs apart."""
    plain = lambda x: F.regexp_replace(x, "[0-9]+", "#")
    named = lambda kind, parts: F.transform(F.filter(parts, lambda x: x != ""), lambda x: F.concat(F.lit(kind), plain(x)))
    query = F.split(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^?#]*\?([^#]*)", 1), "&")
    return F.array_sort(F.array_distinct(F.concat(
        named("host:", F.split(host, r"\.")), named("path:", F.split(path, "[/.]")),
        named("query:", F.transform(query, lambda x: F.substring_index(x, "=", 1))))))


def given_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The longest of ``rules`` that covers a URL, as ``(rule, verdict)``, or NULL."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for r in sorted(rules, key=lambda r: len(r.name)):
        covers = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(covers, F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def telling_tokens(labelled: DataFrame, needed: int) -> DataFrame:
    """``(token, item, confidence)``: tokens of at least ``needed`` bad pages; no other token can be part of a rule.

    Tokens that occur on exactly the same labelled pages are one item, named by the first of them, so that a URL's many
    parameters don't multiply into all their combinations.  ``confidence`` is the share of bad pages.
    """
    sets = labelled.groupBy("tokens").agg(F.count("*").alias("n"), F.count_if("bad").alias("n_bad"))
    found = (sets.select("n", "n_bad", F.xxhash64("tokens").alias("set"), F.explode("tokens").alias("token"))
             .groupBy("token").agg(F.sum("n").alias("n"), F.sum("n_bad").alias("n_bad"), F.bit_xor("set").alias("sets"))
             .where(F.col("n_bad") >= needed))
    return found.select("token", F.min("token").over(Window.partitionBy("sets", "n", "n_bad")).alias("item"), (F.col("n_bad") / F.col("n")).alias("confidence"))


def with_items(token_sets: DataFrame, tokens: DataFrame) -> DataFrame:
    """``(tokens, items)``: the items of each token set; sets without any are left out."""
    return (token_sets.select("tokens", F.explode("tokens").alias("token")).join(tokens.select("token", "item"), "token")
            .groupBy("tokens").agg(F.collect_set("item").alias("items")))


def mine_rules(labelled: DataFrame, min_support: float, min_pages: int, min_confidence: float) -> tuple[DataFrame, DataFrame]:
    """Rules ``(items, confidence)`` that mark bad URLs, and the tokens behind their items.  ``labelled`` has ``tokens`` and ``bad``.

    An item that is reliable alone is a rule; it takes no part in combinations, which could only match fewer URLs.
    """
    needed = max(min_pages, 1, math.ceil(min_support * labelled.count()))
    tokens = materialise(telling_tokens(labelled, needed), "url-tokens")
    reliable = F.col("confidence") >= min_confidence
    single = tokens.where(reliable).select(F.array("item").alias("items"), "confidence").distinct()
    baskets = materialise(labelled.join(with_items(labelled.select("tokens").distinct(), tokens.where(~reliable)), "tokens").select(
        F.when(F.col("bad"), F.array_append("items", F.lit(BAD))).otherwise(F.col("items")).alias("items")), "url-baskets")
    # half a page less, so that rounding can't raise the number of pages that a combination needs
    support = min(1.0, (needed - 0.5) / max(1, baskets.count()))
    combined = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets).associationRules
    rules = single.unionByName(combined.where((F.size("consequent") == 1) & (F.col("consequent")[0] == BAD))
                               .select(F.col("antecedent").alias("items"), "confidence"))
    return materialise(rules, "url-rules"), tokens


def match_rules(token_sets: DataFrame, rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """``(tokens, confidence)`` for the rows of ``token_sets`` (distinct ``tokens``) that hold all items of a rule.

    A URL holds an item if it has any of the item's tokens.
    """
    used = rules.select(F.explode("items").alias("item")).distinct()
    postings = with_items(token_sets, tokens.join(used, "item")).select("tokens", "items", F.explode("items").alias("item"))
    frequency = postings.groupBy("item").agg(F.count("*").alias("n"))
    wanted = (rules.select(F.col("items").alias("needed"), "confidence", F.explode("items").alias("item"))
              .join(frequency, "item").groupBy("needed", "confidence").agg(F.min_by("item", F.struct("n", "item")).alias("item")))
    hits = postings.join(wanted, "item").where(F.size(F.array_except("needed", "items")) == 0)
    return hits.groupBy("tokens").agg(F.max("confidence").alias("confidence"))


def judge_urls(pages: DataFrame, labels: DataFrame, rules: list[UrlRule], min_support: float = 0.001, min_pages: int = 20,
               min_confidence: float = 0.8, key: str = "page_id", url: str = "url", label_key: str = "page_id",
               bad: str = "bad") -> DataFrame:
    """``(key, host, path, rule, verdict, confidence)`` for every row of ``pages``.

    ``rule`` is the longest given rule that covers the URL; its verdict holds.  Other URLs are blocked if a mined rule
    matches, whose confidence is given, and allowed if none does.  ``labels`` has a key and whether that page is bad;
    NULLs there, and keys without a page, count for nothing.  A combination needs
    ``min_support`` of the labelled pages and at least ``min_pages`` of them.  A NULL URL has an empty host and path and is allowed.  Repeated keys give repeated rows; other columns are ignored.
    """
    host, path = host_and_path(pages[url])
    split = pages.select(pages[key].alias("key"), pages[url].alias("url"), host.alias("host"), path.alias("path"))
    urls = split.select("key", "host", "path", url_tokens(F.col("url"), F.col("host"), F.col("path")).alias("tokens"))
    marks = (labels.select(labels[label_key].alias("key"), labels[bad].cast("boolean").alias("bad")).where("key is not null and bad is not null")
             .groupBy("key").agg(F.max("bad").alias("bad")))
    mined, tokens = mine_rules(urls.join(marks, "key"), min_support, min_pages, min_confidence)
    matched = match_rules(urls.select("tokens").distinct(), mined, tokens)
    judged = (urls.join(matched.select(F.col("tokens").alias("hit"), "confidence"), F.col("tokens") == F.col("hit"), "left")
              .withColumn("given", given_rule(F.col("host"), F.col("path"), rules)))
    learned = F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")
    return judged.select(F.col("key").alias(key), "host", "path", F.col("given.rule").alias("rule"),
                         F.coalesce("given.verdict", learned).alias("verdict"), F.when(F.col("given").isNull(), F.col("confidence")).alias("confidence"))
