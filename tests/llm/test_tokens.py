"""Test token counts and packing against the tokenizer libraries and a reference best-fit packer."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlake.llm import packing, tokenization
from eventlake.llm.token_counts import count_tokens
from eventlake.llm.tokenization import Encoder, TokenizerFile
from tests.llm.brute_force import BYTES, PIECES, WORDS, pack_best_fit, library
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_docs_df,
    make_edge_case_docs,
    generate_text,
    records,
)
from tests.support import assert_same_rows

FRAGMENTS = [
    *"aZé日😀1.,!?;:'s \n\t\r  　\u0085́\x00\x1cΣİ",
    *("  ", " the", "'ll", "word", "<|endoftext|>", "<|startoftext|>"),
]


@pytest.mark.parametrize("name", [BYTES, WORDS, PIECES])
def test_encoder_matches_library_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokenization, "_MEMO_BYTES", 100_000)
    monkeypatch.setattr(tokenization._ChunkCache, "_SLOTS", 512)
    tokenizer_file = TokenizerFile.read(name)
    rng = random.Random(1)
    encoder = Encoder(tokenizer_file.library, tokenizer_file.content)
    assert encoder.cuts_words == (name != PIECES)
    for size in (0, 1, 2, 30, 30, 30, 30, 30):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randint(0, size))) for _ in range(600)
        ]
        assert encoder.encode(pa.array(texts)[1:]).to_pylist() == [
            *map(library(name), texts[1:])
        ]


def test_cache_stores_each_distinct_text_once_per_tokenizer(spark, tmp_path):
    cache_path = str(tmp_path / "cache[1]{a}")

    def run_and_get_cache_size(docs, name):
        rows = records(count_tokens(make_docs_df(spark, docs), name, cache_path))
        assert_extra_columns_preserved(rows)
        expected = [
            (i, len((t or "").encode()), len(library(name)(t or ""))) for i, t in docs
        ]
        assert_same_rows(
            [(r["doc_id"], r["n_bytes"], r["n_tokens"]) for r in rows], expected
        )
        return pq.read_table(cache_path).num_rows

    docs = [*make_edge_case_docs(), *((i, generate_text(i % 5, 30)) for i in range(40))]
    distinct_count = len({text or "" for _, text in docs})
    assert run_and_get_cache_size(docs, BYTES) == distinct_count
    assert (
        run_and_get_cache_size([*docs, (1, "new"), (2, "new"), (3, "newer")], BYTES)
        == distinct_count + 2
    )
    assert run_and_get_cache_size(docs, PIECES) == 2 * distinct_count + 2


def test_cached_counts_are_not_recomputed(spark, tmp_path):
    entry = F.unhex(F.sha2(F.lit("known"), 256)).alias("digest"), F.lit(1 << 40).alias(
        "n_tokens"
    )
    partition_dir = tmp_path / f"tokenizer={TokenizerFile.read(BYTES).version_digest()}"
    spark.range(2).select(*entry).write.parquet(str(partition_dir))
    counts_df = count_tokens(
        make_docs_df(spark, [(1, " known ")]), BYTES, str(tmp_path), normalise=F.trim
    )
    assert counts_df.select("n_bytes", "n_tokens").collect() == [(5, 1 << 40)]
    assert (
        count_tokens(make_docs_df(spark, []), BYTES, str(tmp_path / "none")).collect()
        == []
    )


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 15)))
def test_plan_is_best_fit_decreasing(histogram):
    positions = defaultdict(list)
    ranks = defaultdict(list)
    for slots in packing.plan_slots(histogram, 24):
        for piece_index in range(slots.pieces):
            sequence, slot_index = divmod(piece_index, slots.per_sequence)
            offset = slots.first_offset + slot_index * slots.length
            positions[slots.first_sequence + sequence] += range(
                offset, offset + slots.length
            )
            ranks[slots.length].append(slots.first_rank + piece_index)
    assert ranks == {length: list(range(count)) for length, count in histogram.items()}
    assert sorted(positions) == list(range(len(positions)))
    assert all(
        occupied == list(range(len(occupied))) for occupied in positions.values()
    )
    assert sorted(map(len, positions.values())) == pack_best_fit(
        [*Counter(histogram).elements()], 24
    )


def test_plan_size_is_bounded_for_large_piece_counts():
    histogram = {length: 10**9 + length**2 for length in range(1, 4097)}
    assert len(packing.plan_slots(histogram, 4096)) < 5 * 4096


def test_packed_sequences_preserve_all_document_tokens(spark, many_tasks):
    docs = [
        *make_edge_case_docs(),
        *((i, generate_text(i, i)) for i in range(90)),
        *((7, "hot") for _ in range(80)),
    ]
    pieces_df = packing.tokenize_and_split(
        make_docs_df(spark, docs), WORDS, end_id=1, capacity=256
    )
    packed_df = packing.pack_pieces(
        pieces_df.withColumns({"rank": F.lit(5), "offset": F.lit(5)}), 256
    )
    sequences = {
        row["sequence_id"]: row
        for row in records(packing.assemble_sequences(packed_df))
    }
    actual = []
    for row in records(packed_df):
        ids = np.frombuffer(sequences[row["sequence_id"]]["ids"], "<u4")
        piece_ids = ids[row["offset"] : row["offset"] + row["length"]].tolist()
        actual.append(
            (row["doc_id"], row["piece"], row["start"], piece_ids, row["rank"])
        )
    expected = []
    for doc_id, text in docs:
        ids = [*library(WORDS)(text or ""), 1]
        expected += [
            (doc_id, s // 256, s, ids[s : s + 256], 5) for s in range(0, len(ids), 256)
        ]
    assert_same_rows(actual, expected)
    sequence_lengths = sorted(sum(row["lengths"]) for row in sequences.values())
    assert sequence_lengths == pack_best_fit([len(piece[3]) for piece in expected], 256)


def test_packing_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        packing.pack_pieces(
            packing.tokenize_and_split(make_docs_df(spark, []), WORDS, 1)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="2 pieces"):
        rows = [(1, 0, None), (2, 0, 9), (3, 0, 8)]
        packing.pack_pieces(
            spark.createDataFrame(rows, "doc_id int, piece int, length int"), 8
        )
