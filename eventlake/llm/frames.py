"""Add results to a caller's documents, whatever other columns these have."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.columns import doc_id, replace_spans, valid_utf8_text
from eventlake.llm.presence import KeyFilter
from eventlake.operators.joins import join_lookup


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, appending underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, evaluating the struct only once."""
    temp_col = unique_column_name(df, "_result")
    df = df.withColumn(temp_col, struct_expr)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def with_lookup(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    output_col: str,
    sparse: bool = False,
) -> DataFrame:
    """Left join a key-value table on ``join_key``, adding the value (or null) as ``output_col``.

    The keys of ``lookup_df`` must be unique. Use ``sparse`` when rows are large and few match: at
    the cost of an extra scan, rows rejected by a ``KeyFilter`` bypass the join and its shuffle.
    """
    keyed_df = df.select(F.struct("*").alias("row"), join_key.alias("key"))
    lookup_df = lookup_df.toDF("key", "value")
    if sparse:
        key_filter = KeyFilter.of(lookup_df, "key")
        joined_df = join_lookup(
            key_filter.possible(keyed_df), lookup_df, ["key"], "left"
        )
        joined_df = joined_df.unionByName(
            key_filter.absent(keyed_df), allowMissingColumns=True
        )
    else:
        joined_df = join_lookup(keyed_df, lookup_df, ["key"], "left")
    temp_col = unique_column_name(df, f"_{output_col}")
    joined_df = joined_df.select("row.*", F.col("value").alias(temp_col))
    return joined_df.withColumn(output_col, F.col(temp_col)).drop(temp_col)


def with_spans_replaced(
    docs: DataFrame, spans: Column, marker: Callable[[Column], Column]
) -> DataFrame:
    """Replace ``spans`` in ``text`` with markers, updating ``n_chars`` (if present) to match."""
    has_spans = F.size(spans) > 0
    replaced_text = replace_spans(valid_utf8_text(), spans, marker)
    docs = docs.withColumn(
        "text", F.when(has_spans, replaced_text).otherwise(F.col("text"))
    )
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn(
        "n_chars", F.when(has_spans, length).otherwise(F.col("n_chars"))
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents, returning ``draw``, ``label`` and ``text``.

    ``draw`` is a hash of the id, used as a pseudorandom sort key, so the sample depends only on
    the ids. ``labels`` has ``doc_id`` and ``label`` columns. Labels other than 0 and 1 are ignored,
    as are ids with conflicting labels. Documents are deduplicated by id.
    """
    valid_labels = (
        labels.filter(
            F.col("label").cast("double").isin(0, 1) & F.col("doc_id").isNotNull()
        )
        .groupBy(doc_id())
        .agg(F.avg(F.col("label").cast("double")).alias("label"))
        .filter(F.col("label").isin(0, 1))
        .select(
            "doc_id", F.col("label").cast("int"), F.xxhash64("doc_id").alias("draw")
        )
    )
    sampled_labels = valid_labels.orderBy("draw", "doc_id").limit(max_rows)
    sampled_docs = docs.select(doc_id(), "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return sampled_docs.groupBy("draw", "label").agg(
        F.max(valid_utf8_text()).alias("text")
    )
