"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fitledger.session import create_local_df

# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "key",
    "row",
    "id",
    "count",
    "score",
    "spans",
    "words",
    "fingerprint",
    "size",
    "start",
    "a.b",
)


def generate_text(seed: int, n_words: int, vocab_size: int = 2000) -> str:
    rng = random.Random(seed)
    numbers = " ".join(str(rng.randrange(vocab_size)) for _ in range(n_words))
    return numbers.translate(str.maketrans("0123456789", "bdfklmaeio"))


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "Ünï cødé 😀 İß \x00 ONE"),
    (904, generate_text(904, 40_000)),
    *[(905, "a row that is there twice")] * 2,
    (906, "one id"),
    (906, "with two texts that differ"),
    (None, "a text without any id"),
    (None, None),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    docs = create_local_df(
        spark,
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
        "doc_id long, text string",
    )
    return with_clashing_columns(docs.coalesce(2))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def collect_sorted(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_retains_documents(
    actual_df: DataFrame, expected_rows: Iterable[tuple[int | None, str | None]]
) -> None:
    """Assert that ``actual_df`` contains exactly ``expected_rows`` and preserves every column from ``documents``."""
    assert actual_df.columns == ["doc_id", "text", *CLASHING_COLUMNS]
    assert collect_sorted(actual_df.collect()) == collect_sorted(
        (*row, *CLASHING_COLUMNS) for row in expected_rows
    )
