"""Test the built-in queries against reference implementations on the sample tables."""

from __future__ import annotations

import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from eventlake.llm import queries
from tests.llm.brute_force import (
    BYTES,
    PII_PATTERNS,
    WORDS,
    library,
    reference_simhash,
    reference_duplicate_groups,
    reference_overlap,
    reference_seed_spans,
    get_min_id_per_group,
)
from tests.llm.corpus import records, load_sample_table
from tests.support import assert_same_rows, get_sample_dir


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    return [(row["doc_id"], row["text"]) for row in load_sample_table("documents")]


def test_near_duplicate_groups(spark, docs):
    fingerprints = [reference_simhash(text) for _, text in docs]
    groups = reference_duplicate_groups(fingerprints)
    min_ids = get_min_id_per_group(docs, groups)
    expected = [
        (d[0], f"{f:016x}", min_ids[g]) for d, f, g in zip(docs, fingerprints, groups)
    ]
    assert_same_rows(
        queries.near_duplicate_groups(spark, get_sample_dir("sf0.01")), expected
    )


def test_token_counts(spark, docs):
    counts = ((i, len(text.encode()), len(library(BYTES)(text))) for i, text in docs)
    expected = [(*row, row[2] > 512) for row in counts]
    assert_same_rows(queries.token_counts(spark, get_sample_dir("sf0.01")), expected)


def test_benchmark_overlap(spark, docs):
    items = [tuple(row.values()) for row in load_sample_table("benchmark")]
    expected = []
    for doc_id, text in docs:
        word_count, overlap_count, item_ids = reference_overlap(text, items, 10)
        digest = sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                word_count,
                overlap_count,
                len(item_ids),
                digest,
                overlap_count > 0,
            )
        )
    assert any(row[-1] for row in expected)
    result = queries.benchmark_overlap(spark, get_sample_dir("sf0.01"))
    assert_same_rows(result.drop("longest_match"), expected)


def test_personal_data_spans(spark, docs):
    expected = []
    for doc_id, text in docs:
        seeds = reference_seed_spans(text)
        counts, serialized = Counter(s[0] for s in seeds), ",".join(
            "%s:%d:%d" % s for s in seeds
        )
        digest = sha256(serialized.encode()).hexdigest()
        expected.append((doc_id, *(counts[kind] for kind in PII_PATTERNS), digest))
    result = queries.personal_data_spans(spark, get_sample_dir("sf0.01"))
    assert_same_rows(result.drop("spans"), expected)


def test_packed_pieces(spark, docs):
    expected = []
    for doc_id, text in docs:
        ids = np.array([*library(WORDS)(text), 1], "<u4")
        for piece, piece_ids in enumerate(np.split(ids, range(4096, len(ids), 4096))):
            expected.append(
                (doc_id, piece, 4096 * piece, len(piece_ids), zlib.crc32(piece_ids))
            )
    rows = records(queries.packed_pieces(spark, get_sample_dir("sf0.01")))
    assert_same_rows([tuple(row.values())[:5] for row in rows], expected)
    min_sequences = -(-sum(row["length"] for row in rows) // 4096)
    assert len({row["sequence_id"] for row in rows}) <= min_sequences + 1
