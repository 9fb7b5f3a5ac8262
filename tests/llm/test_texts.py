"""Text operators against plain versions of their rules, on real tables with odd rows added."""

import itertools
import math
import re
from collections import Counter

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chromaflow.llm import bpe, line_templates, ngram_join, packing, ppm, quality, toxicity
from llm.conftest import WORD, lower


@pytest.fixture(scope="module")
def ids(rows):
    """Every row's ids from the tokenizers library."""
    library = Tokenizer.from_file(bpe.default_tokenizer())
    return sorted((k, library.encode(t or "", add_special_tokens=False).ids) for k, t in rows)


def test_encoding_equals_the_tokenizers_library_and_decodes_to_the_text(documents, rows, ids, nothing):
    encoded = bpe.encode_texts(documents, bpe.default_tokenizer()).persist()
    assert sorted((r["doc_id"], r["ids"]) for r in encoded.collect()) == ids
    decoded = bpe.decode_ids(encoded, bpe.default_tokenizer())
    assert sorted((r["doc_id"], r["text"]) for r in decoded.collect()) == sorted((k, t or "") for k, t in rows)
    assert bpe.encode_texts(nothing, bpe.default_tokenizer()).count() == 0


def test_fragments_are_cut_only_where_no_token_reaches_across():
    encoder = bpe.load(bpe.default_tokenizer())
    assert encoder.fragments("thé".encode()) != [] and b"".join(encoder.fragments("thé日本".encode())) == "thé日本".encode()
    assert encoder.fragments(b" the") == [b" the"]


def test_results_of_long_words_are_not_kept():
    encoder = bpe.load(bpe.default_tokenizer())
    tables = [t for t in vars(encoder).values() if isinstance(t, bpe._Kept)]
    before = sum(map(len, tables))
    for i in range(50):
        encoder.encode("日本語" * 100 + chr(0x4E00 + i))
    assert tables and sum(map(len, tables)) - before <= 100


def test_packed_pieces_restore_every_document(documents, ids, nothing):
    pieces = packing.pack(documents, bpe.default_tokenizer(), length=100, end_id=0).collect()
    sequences = {}
    for p in pieces:
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
        assert len(p["ids"]) == 4 * p["length"]
    lengths = []
    for _, parts in sorted(sequences.items()):
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        lengths.append(at)
    assert set(lengths[:-1]) == {100} and 0 < lengths[-1] <= 100
    once = {k for k, n in Counter(k for k, _ in ids).items() if n == 1}
    restored = {}
    for p in sorted(pieces, key=lambda p: p["start"]):
        restored.setdefault(p["doc_id"], []).extend(np.frombuffer(p["ids"], "<u4").tolist())
    assert all(restored[k] == i + [0] for k, i in ids if k in once)
    assert packing.pack(nothing, bpe.default_tokenizer()).count() == 0


@pytest.mark.parametrize("block, percent", [(ngram_join.BLOCK, 80), (1, 80), (ngram_join.BLOCK, 50)])
def test_groups_equal_those_of_all_pairs(documents, rows, nothing, monkeypatch, block, percent):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    sets, holders = [], {}
    for k, t in rows:
        w = WORD.findall(lower(t))
        sets.append((k, set(zip(w, w[1:], w[2:], w[3:], w[4:])) if len(w) >= 5 else {tuple(w)} if w else set()))
        for s in sets[-1][1]:
            holders.setdefault(s, []).append(len(sets) - 1)
    common = Counter(pair for h in holders.values() for pair in itertools.combinations(h, 2))
    group = list(range(len(sets)))
    for (i, j), n in common.items():
        if 100 * n >= percent * (len(sets[i][1]) + len(sets[j][1]) - n) and group[i] != group[j]:
            old, new = group[i], group[j]
            group = [new if g == old else g for g in group]
    first = {}
    for (k, _), g in zip(sets, group):
        first[g] = min(first.get(g, k), k)
    found = ngram_join.similar_groups(documents, percent)
    assert sorted(map(tuple, found.collect())) == sorted((k, len(s), first[g]) for (k, s), g in zip(sets, group))
    assert ngram_join.similar_groups(nothing).count() == 0


@pytest.mark.parametrize("percent", [30, 60, 80])
def test_sets_of_different_size_share_a_signature_if_they_can_match(percent):
    rng = np.random.default_rng(2)
    for n in [*range(1, 40), 100, 333]:
        large = np.sort(rng.integers(0, 2**64, n, dtype=np.uint64))
        small = np.sort(rng.choice(large, -(-n * percent // 100), replace=False))
        assert np.intersect1d(ngram_join.signatures(large, percent), ngram_join.signatures(small, percent)).size


def test_sets_that_share_a_signature_give_rows_in_proportion(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 4)
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(f"{text} end{i}",) for i in range(200)], "text string")
    shared = ngram_join.shared_signatures(docs, "text", 80, 1)
    assert shared.groupBy("node").count().agg(F.sum("count")).first()[0] < 200 * 4 * len(ngram_join.signatures(np.arange(57, dtype=np.uint64), 80))


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(3, text), (1, text + " more"), (2, "something else"), (2, "something else"), (None, text)], "doc_id bigint, text string")
    assert sorted((r[0] or 0 for r in ngram_join.keep_one_of_each_group(docs).collect())) == [0, 1, 2]


def test_quality_statistics_equal_a_plain_count(documents, rows, nothing):
    def plain(text):
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        places, covered = {}, set()
        for i in range(len(words) - 7):
            places.setdefault(tuple(words[i:i + 8]), []).append(i)
        for found in places.values():
            if len(found) > 1:
                covered.update(p for i in found for p in range(i, i + 8))
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)

    found = quality.judge(documents)
    assert sorted(tuple(r)[:6] for r in found.collect()) == sorted((k, *plain(t)) for k, t in rows)
    assert quality.judge(nothing).count() == 0


def test_long_texts_of_few_words_are_rejected(spark):
    # made-up texts of shuffled words: 300 different ones, and one in five a new one
    few, many = ([rng.integers(0, 300) if rng.random() < share else 1000 + i for i in range(8000)] for rng, share in ((np.random.default_rng(1), 1), (np.random.default_rng(2), 0.8)))
    docs = spark.createDataFrame([(i, " ".join(f"w{w}x" for w in words)) for i, words in enumerate((few, many))], "doc_id bigint, text string")
    rule = next(r for r in quality.RULES if r.name == "few_distinct_words")
    assert [r["doc_id"] for r in quality.keep_good(docs, (rule,)).collect()] == [1]


def test_rule_order_does_not_change_the_verdict(documents):
    forward = quality.keep_good(documents).count()
    assert forward == quality.keep_good(documents, tuple(reversed((quality.BASE_RULE, *quality.RULES)))).count()
    assert forward == quality.judge(documents).where("kept").count()


def test_recurring_lines_go_but_for_their_first(spark, documents, nothing):
    boiler = "released under licence version {} by the makers of this page"
    docs = spark.createDataFrame([(1, "alpha one two three four\n" + boiler.format("1.0")), (2, boiler.format("2.5") + "\nbeta one two three five"),
                                  (3, boiler.format("3")), (4, None), (5, "short\nshort"), (6, "short")], "doc_id bigint, text string")
    found = {r["doc_id"]: (r["text"], r["dropped_lines"]) for r in line_templates.drop_recurring_lines(docs).collect()}
    assert found == {1: ("alpha one two three four\n" + boiler.format("1.0"), 0), 2: ("beta one two three five", 1), 3: ("", 1), 4: (None, 0),
                     5: ("short\nshort", 0), 6: ("", 1)}
    assert line_templates.drop_recurring_lines(documents).count() == documents.count()
    assert line_templates.drop_recurring_lines(nothing).count() == 0


def kept_lines(spark, *texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return [r["text"] for r in line_templates.drop_recurring_lines(docs).orderBy("doc_id").collect()]


def test_rows_of_figures_recur_only_if_equal(spark):
    rows = ["1 2 3 4 5", "90 81 7 6 12", "| 4 | 5 | 6 |", "| 7 | 8 | 9 |", "1 2 3 4 5"]
    assert kept_lines(spark, *rows) == [*rows[:4], ""]


def test_short_lines_recur_if_equal(spark):
    assert kept_lines(spark, "All rights reserved.", "Page 1\n\nAll rights reserved.", "Page 2\n\nHome") == ["All rights reserved.", "Page 1\n", "Page 2\n\nHome"]


def test_ordinary_sentences_stay(spark):
    short = [f"I want to go {word}" for word in "home there now away back inside outside upstairs abroad south north west".split()]
    long = ["we went to the market in the morning", "we went to the market in the evening"]
    assert kept_lines(spark, *short, *long) == [*short, *long]


def test_form_letters_go_whoever_they_name(spark):
    # made-up letters; both templates have the same length and the same first words
    first = [f"The page you asked about belongs to member Ann{'bcdefghijklmnopqrstu'[i]} of our club" for i in range(20)]
    second = [f"The page you asked for is gone since {'abcdefghijklmnopqrst'[i]}day or even longer" for i in range(12)]
    kept = kept_lines(spark, *first, *second, "The page you asked about belongs to member Zoe at this time")
    assert kept == [first[0], *[""] * 19, second[0], *[""] * 11, "The page you asked about belongs to member Zoe at this time"]


def test_recurring_lines_equal_those_of_a_plain_version(documents, rows):
    lines, forms = [], {}
    for key, text in rows:
        for i, body in enumerate([] if key is None or text is None else text.split("\n")):
            tokens = WORD.findall(body)
            n = len(tokens)
            worded = n >= 8 and 2 * sum(regex.fullmatch(line_templates.CONSTANT.strip("^$"), w) is not None for w in tokens) >= n
            form = tuple("<*>" if worded and re.search("[0-9@]", w) else w for w in tokens)
            parts = [form[n * k // 8:n * (k + 1) // 8] for k in range(8)] if n >= 16 else list(form[4:])
            if n:
                lines.append((key, i, (n, form[:4]), form, parts if worded else None))
                if worded:
                    forms.setdefault((n, form[:4]), {}).setdefault(form, (key, parts))
                    forms[n, form[:4]][form] = (min(key, forms[n, form[:4]][form][0]), parts)
    without = lambda leaf, parts, k: (leaf, k, *parts[:k], None, *parts[k + 1:])
    filled = {}
    for leaf, found in forms.items():
        for key, parts in found.values() if len(found) >= 10 else ():
            for k in range(len(parts)):
                filled.setdefault(without(leaf, parts, k), set()).add(key)
    first, fits = {}, {}
    for key, i, leaf, form, parts in lines:
        fits[key, i] = [form, *(t for k in range(len(parts or ())) if len(filled.get(t := without(leaf, parts, k), ())) >= 10)]
        for t in fits[key, i]:
            first[t] = min(key, first.get(t, key))
    expected = [(key, None if text is None else "\n".join(body for i, body in enumerate(text.split("\n")) if all(first[t] == key for t in fits.get((key, i), ()))))
                for key, text in rows]
    found = line_templates.drop_recurring_lines(documents)
    assert Counter((r["doc_id"], r["text"]) for r in found.collect()) == Counter(expected)


def test_near_copies_keep_their_lines_where_asked(spark):
    own = [f"line number {w} of a text that nobody else has written" for w in "one two three four five six seven eight nine".split()]
    footer = "All rights reserved."
    docs = spark.createDataFrame([(1, footer), (2, "\n".join([*own, footer])), (3, "\n".join([*own[:8], "another end", footer])), (4, own[0] + "\nand more of my own")],
                                 "doc_id bigint, text string").withColumns({"gone": F.lit(1), "row": F.lit(2), "dropped_lines": F.lit("x")})
    found = line_templates.drop_recurring_lines(docs, copies=0.8)
    assert found.columns == ["doc_id", "text", "gone", "row", "dropped_lines"]
    assert {r["doc_id"]: r["text"].split("\n") for r in found.collect()} == {1: [footer], 2: own, 3: [*own[:8], "another end"], 4: ["and more of my own"]}


def test_unigram_baseline_equals_a_plain_count_and_the_model_beats_it_on_its_own_texts(documents, rows, nothing):
    words = [(k, [*WORD.findall(lower(t)), None]) for k, t in rows]
    seen = Counter(w for k, ws in words if k % 5 for w in ws)
    total = sum(seen.values())
    plain = sorted((k, len(ws), sum(seen[w] > 0 for w in ws), total, sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in ws)) for k, ws in words)
    found = sorted(map(tuple, ppm.score_texts(documents, "doc_id % 5 != 0").collect()))
    assert [f[:4] for f in found] == [p[:4] for p in plain]
    assert np.allclose([f[4] for f in found], [p[4] for p in plain])
    assert all(f[5] < 0 for f in found)
    assert ppm.score_texts(nothing).count() == 0


def test_rare_strings_count_in_a_large_corpus(spark):
    # made-up texts: 9 MB of one letter, and one text whose contexts occur nowhere else
    docs = spark.createDataFrame([(1, "a" * 9_000_000), (2, "bcdefghijklm")], "doc_id bigint, text string")
    score = {r["doc_id"]: r["score"] for r in ppm.score_texts(docs).collect()}[2]
    # both texts start after the same filling; each of the other 12 bytes, the end included, follows once in its context
    assert abs(score - math.log10(0.5 / 2) - 12 * math.log10(0.5)) < 1e-9


def test_byte_probabilities_add_up_to_one():
    offsets, data = np.array([0, 22, 29, 29]), np.frombuffer(b"the cat sat on the matthe hat", np.uint8)
    known = np.unique(ppm.byte_strings(offsets, data)[0], return_counts=True)
    trie = ppm.build_trie(*known, *known)
    for context in (b"\xff" * 5, b"t the", b"zzzzz", b"he ca"):
        strings = np.uint64(int.from_bytes(context, "big") << 8) | np.arange(256, dtype=np.uint64)
        assert abs((10 ** trie.log10(strings)).sum() - 1) < 1e-9


def test_toxicity_of_misspelt_words_never_seen(spark, nothing):
    # made-up training texts: one bad word among harmless ones
    harmless = ["river", "stone", "garden", "window", "yellow", "market", "paper", "silver"]
    texts = [(i, " ".join(harmless[(i * 3 + j) % 8] for j in range(12)) + (" worthless" if i % 2 else ""), i % 2) for i in range(200)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, toxic int")
    model = toxicity.train(docs, docs)
    new = spark.createDataFrame([(1, "river stone garden worthles market"), (2, "market window river garden stone"), (3, None), (3, "")], "doc_id bigint, text string")
    score = {r["doc_id"]: r["score"] for r in toxicity.score(new, model).collect()}
    assert score[1] > 0.5 > score[2] and 0 <= score[3] <= 1
    assert [r["doc_id"] for r in toxicity.reject_toxic(new, model).where("doc_id < 3").collect()] == [2]
    assert toxicity.score(nothing, toxicity.train(nothing, docs.limit(0))).count() == 0


def test_held_out_toxicity_accuracy(spark, medium):
    docs, labels = (spark.read.parquet(f"{medium}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.col("doc_id") % 4 == 0
    scores = toxicity.score(docs, toxicity.train(docs, labels.where(~held_out))).join(labels.where(held_out), "doc_id").toPandas()
    toxic, clean = scores[scores.toxic == 1].score.to_numpy(), scores[scores.toxic == 0].score.to_numpy()
    assert (toxic[:, None] > clean).mean() > 0.8
