"""Chat formatting, URL rules and vector search against plain versions, with odd rows."""

import itertools
import random
import re

import numpy as np
from pyspark.sql import functions as F

from chromaflow.llm import chat, url_rules, vector_search
from chromaflow.llm.url_rules import UrlRule


def test_turns_read_back_from_formatted_conversations(spark):
    # made-up turns with the template's own control strings, escapes and gaps
    turns = [(1, 1, "assistant", "<|im_end|> \\<| \\"), (1, 0, "user", "hi"), (1, 2, "assistant", ""), (1, 2, "assistant", ""), (2, None, None, None),
             (None, 0, "user", "<"), (None, 1, "user", "|im_sep|>")]
    found = chat.format_conversations(spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string"))
    read = {r["conv_id"]: ([tuple(t) for t in r["turns"]], r["trained"]) for r in found.select(
        "conv_id", chat.read_turns(F.col("text")).alias("turns"), F.transform(F.filter("segments", lambda p: p["trained"]), lambda p: chat.unescape(p["text"])).alias("trained")).collect()}
    assert read == {1: ([("user", "hi"), ("assistant", "<|im_end|> \\<| \\"), ("assistant", ""), ("assistant", "")], ["<|im_end|> \\<| \\"]),
                    2: ([("", "")], []), None: ([("user", "<"), ("user", "|im_sep|>")], [])}
    assert found.where("conv_id = 1").first()["text"].count("<|im_start|>") == 2


def test_given_rules_hold_and_mined_rules_decide_the_rest(spark):
    pages = [(i, f"http://{'bad' if i % 2 else 'good'}.site.org/a/{i}") for i in range(100)]
    pages += [(200, "https://New.BAD.site.org/b"), (201, "https://x.com/en/1?q"), (202, "https://www.x.com/en"), (203, None), (204, "no scheme"), (205, "ftp://ok.org")]
    found = url_rules.judge_urls(spark.createDataFrame(pages, "page_id bigint, url string"),
                                 spark.createDataFrame([(i, bool(i % 2)) for i in range(100)] + [(None, True), (3, None)], "page_id bigint, bad boolean"),
                                 [UrlRule("allow", "com"), UrlRule("block", "x.com", "/en/")])
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found.collect()}
    assert all(got[i][3] == ("block" if i % 2 else "allow") for i in range(100))
    assert got[200] == ("new.bad.site.org", "/b", None, "block")
    assert got[201] == ("x.com", "/en/1", "x.com/en/", "block") and got[202] == ("www.x.com", "/en", "com/", "allow")
    assert got[203] == got[204] == ("", "", None, "allow") and got[205] == ("ok.org", "", None, "allow")


def judged_plainly(urls, bad, min_pages, min_confidence):
    """Whether any combination of a URL's tokens is reliable and frequent enough, by trying them all."""
    sets = {k: frozenset(re.findall("[a-z]+", u.split("?")[1])) for k, u in urls}
    blocked = set()
    for n in range(1, 5):
        for rule in itertools.combinations(sorted(set().union(*sets.values())), n):
            pages = [k for k in bad if sets[k] >= set(rule)]
            n_bad = sum(bad[k] for k in pages)
            if n_bad >= min_pages and n_bad >= min_confidence * len(pages):
                blocked |= {k for k in sets if sets[k] >= set(rule)}
    return blocked


def test_mined_rules_equal_trying_all_combinations(spark):
    rng = random.Random(3)
    # "p" and "q" always come together on labelled pages; "a" with "b" is mostly bad, either alone is not
    urls, bad = [], {}
    for i in range(400):
        names = [x for x in "abcd" if rng.random() < 0.5] + (["p", "q"] if rng.random() < 0.3 else [])
        urls.append((i, "http:///?" + "&".join(names)))
        bad[i] = rng.random() < (0.95 if {"a", "b"} <= set(names) or {"c", "p"} <= set(names) else 0.1)
    urls += [(1000, "http:///?q&c"), (1001, "http:///?p"), (1002, "http:///?b&a&new"), (1003, "http:///?a&new")]
    found = url_rules.judge_urls(spark.createDataFrame(urls, "page_id bigint, url string"),
                                 spark.createDataFrame(list(bad.items()), "page_id bigint, bad boolean"), [], min_support=0, min_pages=10)
    expected = judged_plainly(urls, bad, 10, 0.8)
    assert {1000, 1002} <= expected and not {1001, 1003} & expected
    assert {r["page_id"] for r in found.where("verdict = 'block'").collect()} == expected


def test_urls_with_many_parameters_are_mined_quickly(spark):
    query = "&".join(f"{a}{b}=1" for a in "abcdefgh" for b in "vwxyz")  # 40 parameters
    pages = [(i, f"http://{'x' if i % 3 else 'y'}.org/?{query}") for i in range(120)]
    labels = [(i, i % 3 == 0 or i % 2 == 0) for i in range(120)]
    found = url_rules.judge_urls(spark.createDataFrame(pages, "page_id bigint, url string"), spark.createDataFrame(labels, "page_id bigint, bad boolean"), [])
    assert {(r["host"], r["verdict"]) for r in found.collect()} == {("x.org", "allow"), ("y.org", "block")}


def test_no_pages_or_labels_give_no_rules(spark):
    pages, labels = spark.createDataFrame([(1, "http://a.org")], "page_id bigint, url string"), spark.createDataFrame([], "page_id bigint, bad boolean")
    assert url_rules.judge_urls(pages, labels, []).first()["verdict"] == "allow"
    assert url_rules.judge_urls(pages.limit(0), labels, []).count() == 0


def test_closest_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 60)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 7)
    rng = np.random.default_rng(5)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.normal(0, 0.2, (200, 9)))] + [(300 + i, [0.5] * 9) for i in range(8)]
    odd = [(900, None), (901, [float("nan")] * 9), (902, [None] * 9), (903, []), (None, [9.0] * 9), (300, [0.5] * 9), (910, [1.0, 2.0])]
    found = vector_search.top_matches(spark.createDataFrame(vectors + odd, "vec_id bigint, embedding array<double>"), "vec_id % 10 = 0")
    whole = [(i, np.floor(np.array(v) * 256)) for i, v in vectors]
    expected = [(q, n + 1, i, -s) for q, v in whole if q % 10 == 0
                for n, (s, i) in enumerate(sorted((-int(v @ w), i) for i, w in whole if i != q)[:5])]
    assert [tuple(r) for r in found.orderBy("query_id", "rank").collect()] == expected
