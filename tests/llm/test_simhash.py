"""Test SimHash grouping against pure-Python fingerprints and all-pairs Hamming distances."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from eventlake.llm import simhash
from tests.llm.brute_force import (
    reference_simhash,
    reference_duplicate_groups,
    get_min_id_per_group,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_docs_df,
    make_edge_case_docs,
    generate_text,
    records,
)
from tests.support import assert_same_rows


def signed(value: int) -> int:
    return int.from_bytes(value.to_bytes(8), signed=True)


@pytest.fixture(scope="module")
def corpus():
    """Return edge cases, duplicates and chained one-word edits, with expected hashes and groups."""
    words = generate_text(1, 400).split()
    edit_chain = [
        (100 - i, " ".join(words[i:] + [f"new{k}" for k in range(i)]))
        for i in range(30)
    ]
    docs = [
        *make_edge_case_docs(),
        *edit_chain,
        *((200 + i, generate_text(2, 50)) for i in range(40)),
    ]
    docs += [(None, generate_text(2, 50)), (200, generate_text(2, 50).upper())]
    fingerprints = [reference_simhash(text) for _, text in docs]
    return docs, fingerprints, reference_duplicate_groups(fingerprints)


def test_groups_match_all_pairs_reference(spark, corpus):
    docs, fingerprints, groups = corpus
    assert len(set(groups)) < len(set(fingerprints)) - 5
    min_ids = get_min_id_per_group(docs, groups)
    expected = [
        (d[0], signed(f), min_ids[g]) for d, f, g in zip(docs, fingerprints, groups)
    ]
    assert_same_rows(simhash.near_duplicate_groups(make_docs_df(spark, docs)), expected)


def test_deduplication_keeps_one_row_per_group(spark, corpus):
    docs, _, groups = corpus
    deduplicated = records(simhash.drop_near_duplicates(make_docs_df(spark, docs)))
    assert_extra_columns_preserved(deduplicated)
    actual = [
        (groups[docs.index((row["doc_id"], row["text"]))], row["doc_id"])
        for row in deduplicated
    ]
    assert_same_rows(actual, list(get_min_id_per_group(docs, groups).items()))


@pytest.mark.parametrize("distance", [1, 2])
def test_finds_each_near_duplicate_pair_exactly_once(spark, distance):
    rng = random.Random(5)
    values = {0, 1, 1 << 63, (1 << 64) - 1}
    for _ in range(150):
        value = rng.getrandbits(64)
        for _ in range(6):
            values.add(value := value ^ 1 << rng.randrange(64))
    pairs = [
        (a, b) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= distance
    ]
    df = spark.createDataFrame(
        [(signed(value),) for value in values], "fingerprint bigint"
    )
    actual = [
        sorted(row) for row in simhash.find_near_duplicate_pairs(df, distance).collect()
    ]
    assert assert_same_rows(actual, [sorted(map(signed, pair)) for pair in pairs]) > 500


def test_empty_input(spark):
    assert simhash.drop_near_duplicates(make_docs_df(spark, [])).collect() == []
