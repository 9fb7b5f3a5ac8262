"""Removal of lines that recur across documents, by a tree of line templates.

Every line goes down a tree of fixed depth: first by its number of tokens, then by its leading tokens.  Tokens
that hold a digit or an ``@`` (dates, versions, amounts, addresses) count as variable fields on the way, if at least
half of the line's tokens are words beside them.  Rows of figures have no such words and match only equal rows, as do
short lines: too many ordinary sentences differ in a word.

Within a leaf, lines that agree everywhere but in one place are a template with a variable field there, if many
documents fill it differently.  A leaf can hold any number of templates, and each line can fit several.

A line is boilerplate if an earlier document, by key, holds the same line or one of the same template: the first
occurrence stays and all others are dropped.  Only hashes of lines are shuffled.  Groupings are partial aggregations,
and the few lines that make up a noticeable share of the corpus are looked up from a small table, so a line that fills a
third of all documents does not gather in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chromaflow.session import new_work_dir

FIELD = "[0-9@]"
CONSTANT = r"^[^0-9@]*\p{L}[^0-9@]*$"
PARTS = 8
# A template with at least one in so many of all lines is frequent; there are at most so many of them.
FREQUENT = 1000


def parse_lines(df: DataFrame, depth: int, min_tokens: int, key: str, text: str) -> DataFrame:
    """``(key, line, chars, leaf, form, parts)`` of every line that is not blank.

    ``leaf`` is the line's place in the tree, ``form`` stands for all its tokens, ``parts`` for the tokens of each
    of ``PARTS`` equal stretches, or for each token after the first ``depth`` if a stretch would hold fewer than two.
    Lines with too few tokens or words have no parts.
    """
    n, tokens, worded = F.col("n"), F.col("tokens"), F.col("worded")
    masked = F.transform(tokens, lambda w: F.when(w.rlike(FIELD), "<*>").otherwise(w))
    single = F.transform(F.slice(tokens, depth + 1, 2 * PARTS), lambda w: F.hash(w))

    def part(k: int) -> Column:
        first, end = F.floor(n * k / PARTS).cast("int"), F.floor(n * (k + 1) / PARTS).cast("int")
        return F.hash(F.slice(tokens, first + 1, end - first))

    return (df.select(df[key].alias("key"), F.posexplode(F.split(df[text], "\n")).alias("line", "body"))
            .select("key", "line", F.length("body").alias("chars"), F.col("body").rlike(FIELD).alias("fields"),
                    F.filter(F.split("body", r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("tokens"))
            .select("key", "line", "chars", "fields", "tokens", F.size("tokens").alias("n"))
            .where(n > 0)
            .select("key", "line", "chars", "fields", "tokens", "n",
                    ((n >= min_tokens) & (2 * F.size(F.filter(tokens, lambda w: w.rlike(CONSTANT))) >= n)).alias("worded"))
            .select("key", "line", "chars", "n", "worded", F.when(F.col("fields") & worded, masked).otherwise(tokens).alias("tokens"))
            .select("key", "line", "chars", F.xxhash64(n, F.slice(tokens, 1, depth)).alias("leaf"), F.xxhash64(tokens).alias("form"),
                    F.when(worded, F.when(n >= 2 * PARTS, F.array(*map(part, range(PARTS)))).otherwise(single)).alias("parts")))


def templates(lines: DataFrame, fillings: int) -> DataFrame:
    """``(form, template)``: the templates with a variable field that each form fits, if at least ``fillings`` documents fill it differently."""
    forms = lines.where("parts is not null").groupBy("leaf", "form").agg(F.first("parts").alias("parts"), F.min("key").alias("key"))
    crowded = forms.groupBy("leaf").agg(F.count("*").alias("forms")).where(F.col("forms") >= fillings).select("leaf")
    # without one part, the others and its place stand for the template
    others = F.transform("parts", lambda _, k: F.xxhash64("leaf", k, F.slice("parts", 1, k), F.slice("parts", k + 2, 2 * PARTS)))
    fitting = forms.join(crowded, "leaf").select("form", "key", F.explode(others).alias("template"))
    filled = fitting.select("template", "key").distinct().groupBy("template").count().where(F.col("count") >= fillings)
    return fitting.join(filled.select("template"), "template").select("form", "template")


def recurring_lines(lines: DataFrame, fillings: int) -> DataFrame:
    """``(key, line, chars, first)`` of the lines that an earlier document, ``first``, holds too; once for each template that tells so."""
    spark, path = lines.sparkSession, new_work_dir(lines.sparkSession, "line-templates")
    # both tables are small beside the lines, and read more than once
    templates(lines, fillings).write.parquet(f"{path}/fitting")
    placed = lines.select("key", "line", "chars", F.col("form").alias("template"))
    placed = placed.unionByName(lines.select("key", "line", "chars", "form").join(spark.read.parquet(f"{path}/fitting"), "form").drop("form"))
    recurring = (placed.groupBy("template").agg(F.min("key").alias("first"), F.max("key").alias("last"), F.count("*").alias("n"))
                 .where("first != last").select("template", "first", "n"))
    recurring.write.option("compression", "zstd").parquet(f"{path}/recurring")
    recurring, least = spark.read.parquet(f"{path}/recurring"), max(lines.count() // FREQUENT, 1)
    frequent = F.broadcast(recurring.where(F.col("n") > least).select("template", F.col("first").alias("known")))
    looked_up = placed.join(frequent, "template", "left")
    rest = looked_up.where("known is null").drop("known").join(recurring.where(F.col("n") <= least).select("template", "first"), "template")
    return looked_up.where("known is not null").select("key", "line", "chars", F.col("known").alias("first")).unionByName(rest.drop("template")).where("key != first")


def drop_recurring_lines(df: DataFrame, depth: int = 4, min_tokens: int = 8, fillings: int = 10, copies: float | None = None,
                         key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of ``df`` with recurring lines removed from ``text``, and ``dropped_lines``, their number.

    Lines recur if they are equal.  Lines of at least ``min_tokens`` tokens also recur if they have the same number of
    tokens and the same first ``depth``, and differ in one of eight parts, or one single token if there are fewer than 16,
    in which at least ``fillings`` documents differ.  Repetition inside one document is left alone.

    With ``copies``, a document that has at least this share of its text from one other document counts as its copy and
    keeps those lines, so that a search for near copies can still find and judge it as a whole.

    ``key`` tells documents apart: rows that repeat a key are one document and rows with a NULL key are left as they
    are. A NULL text stays NULL; a text whose lines all recur becomes empty. Other columns are kept; one named
    ``dropped_lines`` is replaced.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "lines")
    parse_lines(df.where(df[key].isNotNull()), depth, min_tokens, key, text).write.option("compression", "zstd").parquet(path)
    lines = recurring_lines(spark.read.parquet(path), fillings)
    sources = (lines.groupBy("key", "first").agg(F.sum("chars").alias("chars"), F.collect_list("line").alias("lines"))
               .groupBy("key").agg(F.collect_list(F.struct("chars", "lines")).alias("sources")))
    rows = df.select(F.struct("*").alias("row"))
    body = F.col("row")[text]
    taken = F.col("sources") if copies is None else F.filter("sources", lambda s: s["chars"] < copies * F.length(body))
    gone = F.array_distinct(F.flatten(F.transform(taken, lambda s: s["lines"])))
    found = rows.join(sources, F.col("row")[key] == F.col("key"), "left").select("row", F.coalesce(gone, F.array().cast("array<int>")).alias("gone"))
    pieces = F.split(body, "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(pieces) - 1), "gone")
    kept = F.element_at(F.transform(F.array(pieces), lambda all: F.array_join(F.transform(left, lambda i: F.get(all, i)), "\n")), 1)
    columns = {c: F.col("row")[c] for c in df.columns if c != "dropped_lines"}
    columns[text] = F.when(F.size("gone") == 0, body).otherwise(kept)
    return found.select(*(c.alias(name) for name, c in columns.items()), F.size("gone").alias("dropped_lines"))
