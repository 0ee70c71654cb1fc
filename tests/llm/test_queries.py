"""Test the built-in corpus queries on the sample tables against SQL or brute-force references."""

from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from bondrecon.llm import queries
from bondrecon.llm.__main__ import main
from bondrecon.llm.tables import read_corpus_table
from tests.llm.test_simhash import (
    brute_force_connected_components,
    compute_reference_simhash,
)
from tests.llm.test_suffix_dedup import brute_force_dedup as removed_bytes
from tests.support import assert_tables_equal, expected_table


@pytest.fixture(scope="module")
def documents(tiny_dir):
    table = pq.read_table(f"{tiny_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.mark.parametrize(
    "query", [queries.substring_dedup, queries.benchmark_contamination]
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_tables_equal(
        query(spark, sample_dir), expected_table(sample_dir, query.__name__)
    )


def test_suffix_array_dedup_returns_digests_of_retained_bytes(
    spark, tiny_dir, documents
):
    assert sorted(queries.suffix_array_dedup(spark, tiny_dir).collect()) == [
        (doc_id, n_bytes, n_removed, len(spans), sha256(retained_bytes).hexdigest())
        for doc_id, n_bytes, n_removed, spans, retained_bytes in removed_bytes(
            documents, 100
        )
    ]


def test_near_duplicate_groups_returns_hex_fingerprints_and_component_ids(
    spark, tiny_dir, documents
):
    fingerprints = {
        doc_id: compute_reference_simhash(text) for doc_id, text in documents
    }
    assert sorted(queries.near_duplicate_groups(spark, tiny_dir).collect()) == sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in brute_force_connected_components(
            fingerprints
        ).items()
    )


def test_cli_writes_query_result(spark, tiny_dir, documents, tmp_path):
    main(
        [
            "quality_rule_verdicts",
            f"--input={tiny_dir}",
            f"--output={tmp_path}/verdicts",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/verdicts").count() == len(documents)


def test_missing_column_error_includes_column_name(spark, tmp_path):
    spark.range(1).toDF("doc_id").write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(ValueError, match="documents lacks required columns: text"):
        read_corpus_table(spark, str(tmp_path), "documents")
