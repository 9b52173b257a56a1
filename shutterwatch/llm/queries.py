"""Jobs that run each corpus operator on a directory of tables, using production settings.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``), ``pages`` (``page_id``, ``url``), ``benchmark``
(``item_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``). When an operator's output is as large as the
corpus, its job returns a digest instead, which can be used to compare runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterwatch.functions.text import null_to_empty
from shutterwatch.llm import (
    decontamination,
    jaccard,
    language_model,
    licenses,
    packing,
    quality,
    substrings,
    token_files,
    toxicity,
    url_filter,
)
from shutterwatch.llm.frames import in_first_fold
from shutterwatch.llm.tokenizing import resolve_tokenizer_path
from shutterwatch.session import new_scratch_dir, create_local_dataframe
from shutterwatch.sources.tables import get_table_path

# URL filter rules for the crawl, as (host, path, verdict).
URL_RULES = (
    ("net", "/", url_filter.BLOCK),
    ("example.net", "/en/", url_filter.ALLOW),
    ("example.com", "/de/", url_filter.BLOCK),
    ("org", "/fr/", url_filter.ALLOW),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with all its columns."""
    return spark.read.parquet(get_table_path(data_dir, name))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licenses that each document quotes or names."""
    return licenses.scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path and verdict from the longest matching rule. Unmatched pages are allowed."""
    rules = create_local_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return url_filter.filter_urls(read_corpus_table(spark, data_dir, "pages"), rules)


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.9 on three-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return jaccard.JaccardJoin(docs, shingle_words=3, threshold=0.9).groups()


def token_id_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as bit-packed token ids, then read back each one's offset, length and checksum."""
    path = out_dir or new_scratch_dir(spark)
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    token_files.write_token_files(
        read_corpus_table(spark, data_dir, "documents"), path, tokenizer_path, end_id=2
    )
    return token_files.read_token_files(spark, path).select(
        "doc_id",
        "start",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's verbatim benchmark overlap: matched words, matched items and longest match."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        F.coalesce(F.array_max("matches.length"), F.lit(0)).alias("longest_match"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon fitted with 20% of the labels held out."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_first_fold(5)
    scores = toxicity.score_toxicity(
        docs, toxicity.fit_lexicon(docs, labels.filter(~held_out))
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "n_matches",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token training sequences."""
    return packing_report(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def packing_report(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into training sequences, replacing each piece's token ids with a checksum."""
    pieces = packing.tokenize_and_split(
        docs, resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=0
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained with 10% of the documents held out."""
    _, scores = language_model.fit_and_score(
        read_corpus_table(spark, data_dir, "documents"), ~in_first_fold(10)
    )
    return scores


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and verdict, using language profiles fitted on the same table."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return quality.evaluate_quality(docs, quality.fit_language_profiles(docs))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier documents, and hash the remaining words."""
    result = substrings.deduplicate_substrings(
        read_corpus_table(spark, data_dir, "documents")
    )
    normalized_text = F.trim(
        F.regexp_replace(null_to_empty("text"), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return result.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
        F.size("spans").alias("n_spans"),
    )
