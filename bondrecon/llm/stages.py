"""Pipeline stages that turn raw documents into a training mix.

Each stage takes a Spark session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last returns exactly its input
columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, explode, lit, struct, when

from bondrecon.llm.decontamination import find_contamination
from bondrecon.llm.mixing import assign_cyclic_weights, mix_sources
from bondrecon.llm.quality_classifier.classifier import (
    THRESHOLD,
    train_quality_classifier,
)
from bondrecon.llm.simhash.groups import drop_near_duplicates
from bondrecon.llm.substring_dedup import remove_repeated_windows
from bondrecon.llm.tables import read_corpus_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the rows that the quality classifier rejects.

    Rows are scored on text alone, with null treated as empty. Without labels, all rows are kept.
    """
    classifier = train_quality_classifier(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    return docs.filter(classifier.probability(col("text")) >= THRESHOLD)


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group, plus rows with a null id.

    Null and empty texts form one group, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id, and update ``n_chars``.

    Documents that lose all their words are dropped. Those with no words to begin with, or with a
    null id, pass through unchanged.
    """
    row = deduped_row = col("row").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        length = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        deduped_row = row.withField("n_chars", length)
    num_removed = col("n_removed")
    row = when(num_removed == 0, row).when(num_removed < col("n_words"), deduped_row)
    # A filter would make Spark deduplicate each text twice: in the predicate and the projection.
    row_if_kept = explode(array_compact(array(row))).alias("row")
    return remove_repeated_windows(_nest_row(docs)).select(row_if_kept).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows with at least 5% of their words in benchmark passages. Keep rows with no words."""
    flagged = find_contamination(
        _nest_row(docs), read_corpus_table(spark, data_dir, "benchmark")
    )
    row = col("row").withField("text", col("text")).alias("row")
    return flagged.filter("NOT contaminated").select(row).select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Build the training mix with source weights 5, 2, 1, 5, ... and up to three epochs.

    The word budget equals the input's total word count. Each row is emitted once per ``epoch``
    that selects it, with its ``word_offset`` in training order. A null source sorts last, texts
    with no words are excluded, and duplicate rows count once.
    """
    return mix_sources(docs, assign_cyclic_weights(docs)).documents()


def _nest_row(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting the rest in ``row`` to avoid column collisions."""
    passthrough = struct("*").withField("text", lit(None).cast("string"))
    return docs.select("doc_id", "text", passthrough.alias("row"))
