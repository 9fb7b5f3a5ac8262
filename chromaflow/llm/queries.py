"""The operators applied to the tables of a folder: every function takes ``(spark, folder)``.

Tables are Parquet files named ``documents``, ``labels``, ``pages``, ``conversations``, ``embeddings`` and
``benchmark``.
Results carry digests (CRC-32, SHA-256) in place of long token or text columns, so that two runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chromaflow.llm import (bpe, chat, lexical_search, line_templates, ngram_join, packing, ppm, quality, sharding, toxicity, url_rules, vector_search,
                            whitening)
from chromaflow.llm.url_rules import UrlRule

#: Hosts and paths decided by hand.
URL_RULES = [
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(key: Column) -> Column:
    """A document's fold, 0 to 4, by which some documents are held out of training."""
    return F.crc32(key.cast("string").cast("binary")) % 5


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str) -> toxicity.ToxicityModel:
    """Trained on the labelled documents outside fold 0."""
    labels = table(spark, folder, "labels")
    return toxicity.train(docs, labels.where(fold(labels["doc_id"]) != 0))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: held_out (never trained on), score from 0 to 1, and predicted, 1 from a score of 0.5."""
    docs = table(spark, folder, "documents")
    scores = toxicity.score(docs, toxicity_model(spark, docs, folder))
    return scores.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens: where each piece lies, and the CRC-32 of its ids."""
    pieces = packing.pack(table(spark, folder, "documents"), bpe.default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def shingle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: five-word shingles, Jaccard similarity of 80 % or more."""
    return ngram_join.similar_groups(table(spark, folder, "documents"))


def recurring_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that recur from other documents, and how many each lost."""
    return line_templates.drop_recurring_lines(table(spark, folder, "documents"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again: number of tokens, and SHA-256 of the ids and of the decoded text."""
    tokenizer = bpe.default_tokenizer()
    decoded = bpe.decode_ids(bpe.encode_texts(table(spark, folder, "documents"), tokenizer), tokenizer)
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics of every document and whether the rules keep it."""
    return quality.judge(table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL; pages labelled toxic or of low quality are the bad examples."""
    labels = table(spark, folder, "labels").selectExpr("doc_id as page_id", "toxic = 1 or quality = 0 as bad")
    return url_rules.judge_urls(table(spark, folder, "pages"), labels, URL_RULES)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Every conversation formatted and read back: turns, and length and SHA-256 of the turns and of the trained texts."""
    done = chat.format_conversations(conversations)
    trained = F.array_join(F.transform(F.filter("segments", lambda p: p["trained"]), lambda p: chat.unescape(p["text"])), "")
    read = done.select("conv_id", chat.read_turns(F.col("text")).alias("turns"), trained.alias("trained"), F.length("text").cast("bigint").alias("formatted_chars"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
                       F.length("trained").cast("bigint").alias("loss_chars"), F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")


def closest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the largest inner product for every vector whose id is divisible by 50."""
    return vector_search.top_matches(table(spark, folder, "embeddings"), "vec_id % 50 = 0")


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a PPM model and a word-unigram baseline, both trained outside fold 1."""
    docs = table(spark, folder, "documents")
    scores = ppm.score_texts(docs, "crc32(cast(cast(doc_id as string) as binary)) % 5 != 1")
    return scores.select("doc_id", (fold(F.col("doc_id")) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to eight shards of nearly equal bytes; copies of a text share a shard unless a cut falls among them."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, folder, "documents").select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
                                                    F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64("text").alias("copies"))
    shards = sharding.assign_shards(docs, 8, key="copies", size="size")
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that share most with the words of each benchmark item."""
    return lexical_search.rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector along the four directions of largest variance, at unit variance."""
    return whitening.whiten(table(spark, folder, "embeddings"))
