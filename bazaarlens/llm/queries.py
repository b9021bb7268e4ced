"""Jobs over a folder of tables: each applies one operator to a whole table.

Each takes ``(spark, tables_dir)`` and returns one row per document or page (the
leak search: per document and benchmark item; the ranked search: per item and rank;
the whitening: per embedding and component). The vocabulary file is looked up
in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.llm import (bpe, decontamination, exact_dedup, html_text, language_id, lexical_search, ngram_join, quality,
                            quality_rules, sharding, token_counts, url_filter, whitening)
from bazaarlens.llm.byte_vocabulary import read_vocabulary
from bazaarlens.sources.tables import read_table

#: (verdict, host, path): the longest rule that fits a URL decides.
URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def byte_vocabulary() -> str:
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def quality_resampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents an importance sample towards good text keeps."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return quality.select(docs, labels).select("doc_id", "log_weight", "sample_key", "kept")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 90 percent or more."""
    return ngram_join.similar_groups(read_table(spark, tables_dir, "documents"), width=3, threshold=90)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens per document, and whether it is longer than 1024 tokens."""
    docs = token_counts.count_tokens(read_table(spark, tables_dir, "documents").select("doc_id", "text"), byte_vocabulary())
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
                       (F.col("n_tokens") > 1024).alias("over_limit"))


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", html_text.extract("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.duplicate_groups(read_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of equal row counts along a Hilbert curve through source, language and length."""
    docs = sharding.hilbert_shards(read_table(spark, tables_dir, "documents"), ["source", "lang", "n_chars"], shards=8)
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                       F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that repeat a benchmark item, whole or paraphrased."""
    return decontamination.find_leaks(*(read_table(spark, tables_dir, name) for name in ("documents", "benchmark")))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to keep, by rules and by the reputation of their host."""
    pages = read_table(spark, tables_dir, "pages")
    return url_filter.judge(pages, labelled_pages(spark, tables_dir), URL_RULES)


def labelled_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(page_id, bad) of pages whose article is a labelled document: bad if of low quality or toxic.

    Texts are compared by their letters and digits, so that markup, white space and
    character references make no difference. Texts without any, null ones
    included, and pages without an article have no label. Of repeated texts,
    one bad copy makes all bad.
    """
    docs, labels, pages = (read_table(spark, tables_dir, name) for name in ("documents", "labels", "pages"))
    bare = lambda text: F.regexp_replace(text, r"[^\p{L}\p{N}]+", "")
    body = F.regexp_extract("html", r"(?is)<article\b[^>]*>(?:.*?</h1\s*>)?(.*)</article\s*>", 1)
    body = bare(F.regexp_replace(body, r"<[^>]*>|&#?\w+;", " "))
    digest = lambda df, key, text: df.select(key, text.alias("body")).filter("body != ''").withColumn("body", F.sha2("body", 256))
    known = (digest(docs, "doc_id", bare(F.col("text"))).join(labels, "doc_id")
             .groupBy("body").agg(F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad")))
    return digest(pages, "page_id", body).join(known, "body").select("page_id", "bad")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from those outside the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language_id.train(docs.filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_id.predict(model).alias("p")).select("doc_id", "held_out", "p.*")


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as digests of the ids and of the text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(docs, byte_vocabulary()).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def white_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings' eight leading components, each scaled to variance 1."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return whitening.whiten(vectors.select("vec_id", whitening.quantised(F.col("embedding"), 1024, 100_000).alias("x")), "vec_id", "x")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search(*(read_table(spark, tables_dir, name) for name in ("documents", "benchmark")))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the quality rules keep, voting together."""
    docs = quality_rules.judge(read_table(spark, tables_dir, "documents"))
    return docs.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "good")
