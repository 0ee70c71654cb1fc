"""Queries that run each corpus operator with production settings on the tables in a directory.

For operators that rewrite text, the query returns a digest in place of each rewritten text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    crc32,
    lower,
    lpad,
    sha2,
    size,
)

from bondrecon.llm.decontamination import find_contamination
from bondrecon.llm.html_extraction.templates import extract_main_text
from bondrecon.llm.language_model.ngrams import train_ngram_model
from bondrecon.llm.language_model.unigrams import score_unigrams
from bondrecon.llm.mixing import assign_cyclic_weights, mix_sources
from bondrecon.llm.quality_classifier.classifier import train_quality_classifier
from bondrecon.llm.quality_rules import LikelihoodRatio, evaluate_quality
from bondrecon.llm.simhash.groups import simhash_groups
from bondrecon.llm.substring_dedup import remove_repeated_windows
from bondrecon.llm.suffix_dedup.removal import remove_repeated_bytes
from bondrecon.llm.support.frames import stage, text_key
from bondrecon.llm.support.words import split_words
from bondrecon.llm.tables import read_corpus_table

# Maximum number of trusted document ids to broadcast. Larger sets use a shuffle join.
_MAX_BROADCAST_IDS = 2_000_000


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under models trained on a 90% split."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(10) == 0
    )
    # Compute the join key for the two scores up front to avoid shuffling the text.
    docs = docs.withColumns(text_key())
    join_keys = list(text_key())
    train_docs = docs.filter("NOT held_out")
    model = train_ngram_model(train_docs, held_out=docs.filter("held_out IS NOT FALSE"))
    ngram_scores = (
        model.score(docs).select(*join_keys, "score").dropDuplicates(join_keys)
    )
    scored = score_unigrams(docs, train_docs).join(ngram_scores, join_keys)
    count_cols = ("n_tokens", "n_known", "train_tokens")
    return stage(
        scored.select("doc_id", "held_out", *count_cols, "base_score", "score")
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document passes the rules and resembles those labelled high quality."""
    docs = read_corpus_table(spark, data_dir, "documents")
    trusted_ids = (
        read_corpus_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
    )
    trusted_ids = (
        broadcast(trusted_ids)
        if trusted_ids.count() <= _MAX_BROADCAST_IDS
        else trusted_ids
    )
    ratio = LikelihoodRatio.fit(
        trusted=docs.join(trusted_ids, "doc_id", "semi"), raw=docs
    )
    return evaluate_quality(docs, ratio).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", "log_ratio"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained on two thirds of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _assign_fold(3) == 1
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scored = train_quality_classifier(docs, labels).score(docs)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a mix with source weights 5, 2, 1, 5, ..."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mix_sources(docs, assign_cyclic_weights(docs)).allocation()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, with a count and digest of the matched items."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 100-byte substrings that occurred earlier."""
    deduped = remove_repeated_bytes(read_corpus_table(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 13-word windows found in earlier documents."""
    deduped = remove_repeated_windows(read_corpus_table(spark, data_dir, "documents"))
    digest = sha2(array_join(split_words(col("kept_text")), " "), 256)
    return deduped.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest document id in its group."""
    groups = simhash_groups(read_corpus_table(spark, data_dir, "documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    length = F.length("text").cast("long")
    return extracted.select("page_id", "url", "text", length.alias("n_chars"))


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
