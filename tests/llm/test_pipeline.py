"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage."""

import random

import pytest

import corpus_pipeline
from bondrecon.llm.support.frames import stage
from tests.llm import corpora
from tests.llm.corpora import prose

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, data_dir, documents, labels, benchmark):
    rows = [(doc_id, text, "en", "web", len(text or "")) for doc_id, text in documents]
    docs = corpora.with_colliding_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), "n_words", "row"
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    benchmark_df = spark.createDataFrame(benchmark, "item_id long, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return docs


def test_each_stage_removes_only_its_injected_case(spark, tmp_path):
    rng = random.Random(1)

    def make_text(length):
        return prose(rng, length, vocabulary=10**5)

    clean = {doc_id: f"{make_text(100)}\n{make_text(100)}" for doc_id in range(30)}
    low_quality = {
        doc_id: make_text(200).upper().replace(" ", "!! ") for doc_id in range(30, 42)
    }
    question = make_text(30)
    unique_prefix = make_text(150)
    injected = {
        50: clean[0],
        51: clean[1].replace("\n", "  "),
        52: f"{unique_prefix}\n{clean[2].splitlines()[0]}",
        53: f"{make_text(150)} {question}",
    }
    labels = [(doc_id, int(doc_id in clean)) for doc_id in range(10, 40)]
    rows = [
        *clean.items(),
        *low_quality.items(),
        *injected.items(),
        (3, clean[3]),
        (None, make_text(200)),
    ]
    docs = write_corpus(spark, tmp_path, rows, labels, [(1, question)])

    expected = dict(rows)
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for (name, transform), removed_ids in zip(
        filter_stages, [low_quality, (50, 51), (), (53,)], strict=True
    ):
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in removed_ids
        }
        expected |= {52: f"{unique_prefix}\n"} if name == "substring_dedup" else {}
        input_dtypes = docs.dtypes
        docs = stage(transform(spark, docs, str(tmp_path)))
        actual = docs.collect()
        assert docs.dtypes == input_dtypes
        assert {row.doc_id: row.text for row in actual} == expected, name
        assert all(
            (row.n_chars, row.n_words) == (len(row.text), "mine") for row in actual
        )

    mixed_rows = mix_stage(spark, docs, str(tmp_path)).collect()
    assert sorted(row.text for row in mixed_rows) == sorted(expected.values())
    corpora.assert_colliding_columns_preserved(mixed_rows)


@pytest.mark.parametrize(
    "texts",
    [[], [*corpora.EDGE_CASE_TEXTS, prose(random.Random(1), 100_000)]],
    ids=["empty", "odd"],
)
def test_handles_edge_case_and_empty_corpora_without_labels_or_benchmark(
    spark, tmp_path, texts
):
    write_corpus(spark, tmp_path, enumerate(texts * 2), [], [])
    mixed_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(row.text for row in mixed_rows) == sorted(
        filter(corpora.words, texts)
    )
