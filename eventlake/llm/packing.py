"""Pack tokenized documents into fixed-capacity sequences with little padding.

Best-fit decreasing (Ding et al., "Fewer Truncations Improve Language Modeling", 2024) needs only
the number of pieces of each length (Krell et al., "Efficient Sequence Packing", 2021). A single
packing plan is therefore built for the whole corpus from a length histogram, and its size depends
only on the capacity. Each piece is assigned a slot by its length and its rank within that length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.llm.columns import doc_id, valid_utf8_text
from eventlake.llm.tasks import iter_text_blocks
from eventlake.llm.tokenization import TokenizerFile
from eventlake.llm.words import split_bytes, sizes_to_offsets
from eventlake.session import materialize

MAX_SEQUENCE_LENGTH = 4096
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
# Limits each ranking group to roughly 1 / _GROUPS_PER_PARTITION of a shuffle partition.
_GROUPS_PER_PARTITION = 4


class SlotRange(NamedTuple):
    """Slots for ``pieces`` equal-length pieces with consecutive ranks starting at ``first_rank``.

    They fill consecutive sequences, with ``per_sequence`` contiguous pieces in each, starting at
    ``first_offset``.
    """

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
    id_bytes: int = 4,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split only those that exceed ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian unsigned integers of ``id_bytes`` bytes). A token ID that overflows
    this width fails the job. Null or empty text produces only ``end_id``. Each row is treated as a
    separate document, even if its ID is null or duplicated. Other columns are ignored.
    """
    if capacity < 1 or id_bytes not in (2, 4):
        raise ValueError("capacity must be positive, and id_bytes 2 or 4")
    get_encoder = TokenizerFile.read(tokenizer_path).on_workers(docs.sparkSession)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_text_blocks(batch["text"]):
                tokens = get_encoder().encode(batch["text"][block])
                yield _split_token_block(
                    batch["doc_id"][block], tokens, end_id, capacity, id_bytes
                )

    return docs.select(doc_id(), valid_utf8_text().alias("text")).mapInArrow(
        tokenize_partition, PIECE_SCHEMA
    )


def pack_pieces(pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled without gaps. Every row, including duplicates, gets its
    own slot. The result is independent of input order and partitioning, except that rows with equal
    values in all three columns may swap slots. Lengths must be between 1 and ``capacity``.
    """
    nested = pieces.drop("sequence_id", "offset").select(F.struct("*").alias("row"))
    materialized = materialize(nested, "pieces").withColumn(
        "length", F.col("row.length").cast("bigint")
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    plan = _small_table(
        pieces.sparkSession, plan_slots(histogram, capacity), SlotRange._fields
    )
    slot_idx = F.col("rank") - F.col("first_rank")
    joined = _create_broadcast_df(materialized, histogram).join(plan, "length")
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", slot_idx, F.col("per_sequence")
    )
    offset = F.col("first_offset") + slot_idx % F.col("per_sequence") * F.col("length")
    return joined.filter((slot_idx >= 0) & (slot_idx < F.col("pieces"))).select(
        "row.*", sequence_id.alias("sequence_id"), offset.alias("offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Build a best-fit decreasing bin packing plan from a length histogram.

    Sequences with the same layout are processed together as one run. Each length adds at most two
    runs, so neither the runtime nor the plan size grows with the counts.
    """
    runs: list[tuple[int, int, int]] = (
        []
    )  # (free space, first sequence, sequence count), sorted
    plan, next_sequence = [], 0
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while remaining := count - rank:
            if (best_fit_idx := bisect_left(runs, (length,))) < len(runs):
                free_space, first_sequence, sequence_count = runs.pop(best_fit_idx)
            else:
                free_space = capacity
                first_sequence = next_sequence
                sequence_count = -(-remaining // (capacity // length))
                next_sequence += sequence_count
            per_sequence = min(free_space // length, remaining)
            used = min(sequence_count, remaining // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += used * per_sequence
            if free_space > per_sequence * length:
                insort(runs, (free_space - per_sequence * length, first_sequence, used))
            if used < sequence_count:
                insort(runs, (free_space, first_sequence + used, sequence_count - used))
    return plan


def _create_broadcast_df(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add each piece's ``rank`` within its length.

    Frequent lengths are salted to avoid skew, and each salt group is ranked from its own offset.
    """
    spark = pieces.sparkSession
    total = sum(histogram.values())
    group_count = _GROUPS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    salt_counts = [
        (length, -(-count * group_count // total))
        for length, count in histogram.items()
    ]
    salted = pieces.join(
        _small_table(spark, salt_counts, ["length", "salts"]), "length"
    )
    salted = salted.withColumn(
        "salt", F.pmod(F.xxhash64("row.doc_id", "row.piece"), "salts")
    )

    # This collects at most ``group_count`` rows, plus one per distinct length.
    rank_offsets, next_rank = [], Counter()
    for length, salt, count in sorted(
        salted.groupBy("length", "salt").count().collect()
    ):
        rank_offsets.append((length, salt, next_rank[length]))
        next_rank[length] += count
    with_offsets = salted.join(
        _small_table(spark, rank_offsets, ["length", "salt", "base"]),
        ["length", "salt"],
    )
    window = Window.partitionBy("length", "salt").orderBy("row.doc_id", "row.piece")
    rank = F.col("base") + F.row_number().over(window) - 1
    return with_offsets.select("row", "length", rank.alias("rank"))


def _small_table(
    spark: SparkSession, rows: list[tuple], column_names: list[str]
) -> DataFrame:
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    return F.broadcast(
        spark.createDataFrame(pa.table(dict(zip(column_names, columns))))
    )


def _split_token_block(
    doc_ids: pa.Array,
    tokens: pa.LargeListArray,
    end_id: int,
    capacity: int,
    id_bytes: int,
) -> pa.RecordBatch:
    offsets = tokens.offsets.to_numpy()
    ids = np.insert(tokens.values.to_numpy(), offsets[1:], end_id)
    if int(ids.max()) >> 8 * id_bytes:
        raise ValueError(f"the id {ids.max()} does not fit in {id_bytes} bytes")
    ids = ids.astype(f"<u{id_bytes}", copy=False)
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_idx = np.arange(len(doc_idx)) - sizes_to_offsets(piece_counts)[doc_idx]
    start = piece_idx * capacity
    length = np.minimum(doc_lengths[doc_idx] - start, capacity)
    payload = split_bytes(ids, sizes_to_offsets(length) * ids.itemsize).cast(
        pa.binary()
    )
    columns = [
        doc_ids.take(doc_idx),
        piece_idx.astype(np.int32),
        start,
        length,
        payload,
    ]
    return pa.record_batch(columns, names=["doc_id", "piece", "start", "length", "ids"])
