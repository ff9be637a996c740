"""Small synthetic corpora and shared test helpers."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_physical_plan, get_sample_dir

Doc = tuple[int | None, str | None]

# Column names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "key value row count doc digest fingerprint leader _leads _matches _result _spans _salt"
    " _bucket _word odd.name"
).split()


def generate_text(seed: int, num_words: int, vocab_size: int = 3000) -> str:
    """Generate random text with skewed word frequencies, as in natural language."""
    rng = random.Random(seed)
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    digit_to_letter = str.maketrans("0123456789", "aeioustrnl")
    return " ".join(
        f"w{str(word_id).translate(digit_to_letter)}" for word_id in word_ids
    )


def make_edge_case_docs() -> list[Doc]:
    """Return documents with nulls, blanks, long text, special characters and duplicate rows/IDs."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\x0b\x0c\r "),
        (903, "One"),
        (904, "Two WORDS"),
        (905, "Élan ÉLAN ΟΔΟΣ 日本語 😀 a b \x00 c d  é <|endoftext|> end"),
        (906, generate_text(906, 30_000)),
        (907, "x" * 20_000),
        (908, generate_text(908, 70)),
        (908, generate_text(908, 70)),
        (908, generate_text(909, 70)),
        (None, generate_text(910, 70)),
        (None, None),
        (-(1 << 62), generate_text(911, 70)),
    ]


def make_docs_df(spark: SparkSession, docs: list[Doc], extra: bool = True) -> DataFrame:
    """Build a three-partition documents DataFrame, adding ``CONFLICTING_COLUMNS`` if ``extra``."""
    ids, texts = zip(*docs) if docs else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    df = spark.createDataFrame(table).repartition(3, "text")
    return df.select(
        "*", *(F.lit("kept").alias(name) for name in CONFLICTING_COLUMNS if extra)
    )


def records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries."""
    return df.toArrow().to_pylist()


def assert_extra_columns_preserved(rows: list[dict]) -> None:
    """Assert that the extra columns added by ``make_docs_df`` are unchanged."""
    assert rows and all(
        row[name] == "kept" for row in rows for name in CONFLICTING_COLUMNS
    )


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that the physical plan contains no Python UDFs."""
    assert not re.search("EvalPython|InPandas|InArrow", get_physical_plan(df))


def load_sample_table(name: str, scale: str = "sf0.01") -> list[dict]:
    """Load a sample table as a list of dictionaries."""
    return pq.read_table(f"{get_sample_dir(scale)}/{name}.parquet").to_pylist()


def tokenize_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").encode().lower().decode())
