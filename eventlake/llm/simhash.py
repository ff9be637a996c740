"""Near-duplicate detection with SimHash, using a covering code to generate candidate pairs.

Anchors are the 64-bit codewords of a Hamming code: values whose set bit positions XOR to zero.
Every fingerprint is within one bit of an anchor, called its home anchor. If two fingerprints are
within Hamming distance ``d``, each is within ``1 + d`` of the other's home anchor. Each fingerprint
therefore probes the anchors in that radius and is compared with the fingerprints assigned to them
(Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using MapReduce", 2014).

Only distinct fingerprints enter the join, and at most 64 are assigned to any anchor, so even very
large groups of exact or near duplicates cannot create a hot key.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import combinations
from operator import add, xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.columns import doc_id, row_key
from eventlake.llm.frames import unique_column_name, with_lookup
from eventlake.llm.presence import KeyFilter
from eventlake.llm.tasks import map_texts
from eventlake.llm.words import WordBatch, hash_strings, join_with_spaces
from eventlake.operators.components import connected_components
from eventlake.operators.joins import join_lookup
from eventlake.session import get_parallelism, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
COVERING_RADIUS = 1
# The search radius covers about 33, 684 and 10,600 anchors for distances 1, 2 and 3.
_MAX_SUPPORTED_DISTANCE = 3

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of ``text``: the bitwise strict majority of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return map_texts(partial(_fingerprint_block, shingle_words=shingle_words), "bigint")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest id in the connected component, or null if all its ids are null.
    Null and empty texts have fingerprint zero and are grouped like any other text. Other columns
    are ignored.
    """
    fingerprints = docs.select(
        doc_id(), fingerprint(shingle_words).alias("fingerprint")
    )
    grouped = _with_component_leaders(
        materialize(fingerprints, "fingerprints"), F.col("doc_id"), max_distance
    )
    return grouped.select(
        "doc_id", "fingerprint", F.col("leader").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group of ``near_duplicate_groups``.

    The row with the smallest id is kept. Null ids sort last, and a hash of the text breaks ties.
    Among rows with the same id and text, an arbitrary one is kept.
    """
    fingerprints = docs.select(
        row_key().alias("key"), fingerprint(shingle_words).alias("fingerprint")
    )
    fingerprints = materialize(
        fingerprints.groupBy("key", "fingerprint").count(), "fingerprints"
    )
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("nameless"), "key")
    is_leader = F.col("key") == F.col("leader.key")
    # Most documents are leaders with a unique key, so their texts do not need to be shuffled.
    duplicates = _with_component_leaders(fingerprints, sort_key, max_distance).filter(
        ~is_leader | (F.col("count") > 1)
    )
    duplicates = materialize(
        duplicates.select("key", is_leader.alias("leads")), "duplicates"
    )

    marker_col = unique_column_name(docs, "_leads")
    marked_docs = with_lookup(docs, row_key(), duplicates, marker_col, sparse=True)
    unique_leaders = marked_docs.filter(F.col(marker_col).isNull()).drop(marker_col)
    if duplicates.filter("leads").isEmpty():
        return unique_leaders
    duplicated_leaders = marked_docs.filter(F.col(marker_col)).withColumn(
        marker_col, row_key()
    )
    return unique_leaders.union(
        duplicated_leaders.dropDuplicates([marker_col]).drop(marker_col)
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Given distinct ``fingerprint`` values, return each pair within ``max_distance`` bits once."""
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"max_distance must be between 0 and {_MAX_SUPPORTED_DISTANCE}"
        )
    spark = fingerprints.sparkSession
    fingerprint_col = F.col("fingerprint")
    error_mask = F.call_function(
        "shiftleft", F.sign("syndrome").cast("bigint"), F.col("syndrome")
    )
    assignments = fingerprints.select(
        fingerprint_col, _syndrome(fingerprint_col).alias("syndrome")
    )
    assignments = assignments.withColumn("home", fingerprint_col.bitwiseXOR(error_mask))
    build_side = assignments.select(
        F.col("home").alias("anchor"), fingerprint_col.alias("resident")
    )

    # Fingerprints are small but fan out, so use more partitions than their size suggests.
    num_partitions = max(
        get_parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    masks = F.broadcast(_build_bit_masks(spark, COVERING_RADIUS + max_distance))
    probe_side = assignments.repartition(num_partitions, fingerprint_col).join(
        masks, "syndrome"
    )
    probe_side = probe_side.select(
        fingerprint_col.bitwiseXOR(F.col("mask")).alias("anchor"),
        fingerprint_col.alias("visitor"),
        "home",
    )
    # A pair would match at both home anchors, so keep only one. Prune empty anchors, which
    # cannot produce a match.
    probe_side = probe_side.filter(F.col("anchor") >= F.col("home"))
    probe_side = KeyFilter.of(build_side, "anchor").possible(probe_side)
    probe_side = probe_side.select(
        "anchor", "visitor", F.expr("anchor != home").alias("is_away")
    )

    candidates = probe_side.join(build_side.hint("shuffle_hash"), "anchor")
    within_distance = (
        F.bit_count(F.col("visitor").bitwiseXOR(F.col("resident"))) <= max_distance
    )
    is_canonical_pair = F.col("is_away") | (F.col("visitor") < F.col("resident"))
    return candidates.filter(within_distance & is_canonical_pair).select(
        "visitor", "resident"
    )


def _with_component_leaders(
    fingerprints: DataFrame, sort_key: Column, max_distance: int
) -> DataFrame:
    """Add ``leader``: the minimum ``sort_key`` in each row's connected component."""
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("rank")),
        "distinct",
    )
    components = connected_components(
        find_near_duplicate_pairs(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "group")
    members = join_lookup(distinct_fingerprints, components, ["fingerprint"], "left")
    members = materialize(
        members.withColumn("group", F.coalesce("group", "fingerprint")), "groups"
    )
    leaders = members.groupBy("group").agg(F.min("rank").alias("leader"))
    leader_lookup = join_lookup(members, leaders, ["group"]).select(
        "fingerprint", "leader"
    )
    return join_lookup(fingerprints, leader_lookup, ["fingerprint"])


def _syndrome(value: Column) -> Column:
    """Compute the Hamming syndrome: the XOR of the positions of the set bits."""
    parities = []
    for parity_bit in range(6):
        parity_mask = _to_signed_int64(
            sum(1 << bit for bit in range(64) if bit >> parity_bit & 1)
        )
        parities.append(
            F.bit_count(value.bitwiseAND(F.lit(parity_mask))) % 2 * (1 << parity_bit)
        )
    return reduce(add, parities)


def _build_bit_masks(spark: SparkSession, radius: int) -> DataFrame:
    """Build all masks with at most ``radius`` set bits, along with their syndromes.

    XORing a value with a mask of the same syndrome yields an anchor.
    """
    bit_combinations = [
        bits for size in range(radius + 1) for bits in combinations(range(64), size)
    ]
    syndromes = pa.array(
        [reduce(xor, bits, 0) for bits in bit_combinations], pa.int32()
    )
    masks = pa.array(
        [_to_signed_int64(sum(1 << bit for bit in bits)) for bits in bit_combinations],
        pa.int64(),
    )
    return spark.createDataFrame(pa.table({"syndrome": syndromes, "mask": masks}))


def _to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def _fingerprint_block(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = WordBatch.split(texts)
    text_indices = words.owners()
    word_counts = words.counts()
    num_shingles = max(len(text_indices) - shingle_words + 1, 0)
    shingles = join_with_spaces(
        *(words.lowered[i : i + num_shingles] for i in range(shingle_words))
    )
    within_text = text_indices[:num_shingles] == text_indices[shingle_words - 1 :]

    short_indices = np.flatnonzero((word_counts > 0) & (word_counts < shingle_words))
    short_text_words = pa.LargeListArray.from_arrays(words.bounds, words.lowered).take(
        short_indices
    )
    short_shingles = pc.binary_join(
        short_text_words, pa.scalar(b" ", pa.large_binary())
    )

    hashes = np.concatenate(
        [hash_strings(shingles)[within_text], hash_strings(short_shingles)]
    )
    shingle_text_indices = np.concatenate(
        [text_indices[:num_shingles][within_text], short_indices]
    )
    # Deriving bit counts from a histogram per byte position takes 8 passes instead of 64.
    bin_offsets = shingle_text_indices * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    majority = (
        2 * np.hstack(bit_counts)
        > np.bincount(shingle_text_indices, minlength=len(texts))[:, None]
    )
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )
