"""Build a filtered, deduplicated and decontaminated training mix from raw documents."""

from pyspark.sql import DataFrame, SparkSession

from bondrecon.llm import stages
from bondrecon.llm.support.frames import stage
from bondrecon.llm.tables import read_corpus_table

STAGES = [
    ("quality_classifier", stages.keep_good_quality),
    ("simhash_near_dedup", stages.keep_one_per_group),
    ("substring_dedup", stages.cut_repeated_passages),
    ("benchmark_decontamination", stages.drop_contaminated),
    ("source_mixing", stages.mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table in ``sf_dir``.

    Each stage's output is written to shared cluster storage as Parquet and read by the next stage.
    """
    docs_df = read_corpus_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs_df = stage(transform(spark, docs_df, sf_dir))
    return docs_df
