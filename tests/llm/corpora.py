"""Small test corpora and related helpers. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from bondrecon.llm.support.words import WORD_PATTERN

Rows = list[tuple[int | None, str | None]]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "É é ß 日本語 😀",
    "a\x00b \x1f c\x85d",
    "w" * 3000,
]

# Names that collide with the operators' intermediate columns.
COLLIDING_COLUMNS = [
    "bucket",
    "size",
    "spans",
    "version",
    "count",
    "key",
    "words",
    "_slice",
    "odd.name",
]


def make_corpus_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).repartition(
        partitions
    )


def with_colliding_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add string columns whose names collide with intermediate columns and ``output_columns``."""
    return df.withColumns(
        {name: lit("mine") for name in (*COLLIDING_COLUMNS, *output_columns)}
    )


def assert_colliding_columns_preserved(rows: list) -> None:
    """Assert that ``rows`` is non-empty and its ``COLLIDING_COLUMNS`` are unchanged."""
    assert rows
    assert all(row[name] == "mine" for row in rows for name in COLLIDING_COLUMNS)


def words(text: str | None) -> list[str]:
    """Tokenize ``text`` on ASCII whitespace."""
    return re.findall(WORD_PATTERN, text or "")


def lower(text: str | None) -> str:
    """Lowercase only the ASCII letters in ``text``."""
    return (text or "").encode().lower().decode()


def prose(rng: random.Random, length: int, vocabulary: int = 300) -> str:
    """Generate ``length`` random words with a skewed frequency distribution."""
    return " ".join(f"w{int(vocabulary ** rng.random())}é" for _ in range(length))


def generate_repetitive_rows(seed: int, num_docs: int = 60) -> Rows:
    """Generate exact and near duplicates, shared passages, periodic text and ``EDGE_CASE_TEXTS``."""
    rng = random.Random(seed)
    shared_passages = [prose(rng, rng.randint(8, 60)) for _ in range(6)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "la " * 400,
        "la " * 90,
        "ab cd " * 100,
    ]
    for _ in range(num_docs):
        parts = [
            prose(rng, rng.randint(0, 80)),
            rng.choice(shared_passages),
            prose(rng, 20),
        ]
        texts.append(rng.choice([" ", "\n", "  \t"]).join(parts))
        if rng.random() < 0.4:
            edited_words = words(rng.choice(texts[-5:]))
            for _ in range(rng.randint(0, 3)):
                edited_words.insert(rng.randint(0, len(edited_words)), prose(rng, 1))
            texts.append(" ".join(edited_words))
    return list(zip(rng.sample(range(-(2**62), 2**62, 2**50), len(texts)), texts))


def indexes_to_spans(indexes: set[int]) -> list[tuple[int, int]]:
    """Merge consecutive ``indexes`` into maximal half-open ``(start, end)`` spans."""
    starts = sorted(index for index in indexes if index - 1 not in indexes)
    ends = sorted(index + 1 for index in indexes if index + 1 not in indexes)
    return list(zip(starts, ends))
