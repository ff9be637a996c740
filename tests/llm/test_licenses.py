"""Tests for license detection, checked against brute-force template matching."""

from __future__ import annotations

import math
import random

import pytest

from eventlake.llm import licenses, queries
from eventlake.llm.license_templates import TEMPLATES
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_docs_df,
    make_edge_case_docs,
    generate_text,
    records,
    load_sample_table,
)
from tests.support import get_physical_plan, get_sample_dir

# A BSD license with typical minor edits. The company name is fictional.
MODIFIED_BSD_TEXT = (
    "Redistribution and use in source and binary forms, with or without modification, are"
    " permitted provided that the following conditions are met: * Redistributions of source code"
    " must retain the above copyright notice, this list of conditions and the following"
    " disclaimer. * Redistributions in binary form must reproduce the above copyright notice, this"
    " list of conditions and the following disclaimer in the documentation and/or other materials"
    " provided with the distribution. {} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND"
    ' CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO,'
    " THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE"
    " DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT OWNER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,"
    " INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT"
    " LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR"
    " BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT,"
    " STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE"
    " USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
BSD_THIRD_CLAUSE = (
    "* Neither the name of Example Widgets Ltd nor the names of its contributors may be used to"
    " endorse or promote products derived from this software without specific prior written"
    " permission."
)


def compute_max_containment(template: str, text: str) -> float:
    template_shingles, text_shingles = (
        list(zip(w, w[1:], w[2:])) for w in (template.split(), text.split())
    )
    window_size = math.ceil(1.25 * len(template_shingles))
    template_set = set(template_shingles)
    overlaps = (
        len(template_set & set(text_shingles[i : i + window_size]))
        for i in range(len(text_shingles))
    )
    return max(overlaps, default=0) / len(template_set)


def test_banding_finds_all_matches_meeting_containment_threshold(spark):
    # Embed synthetic templates of varying length, with a few words replaced, inserted or deleted.
    rng, docs = random.Random(2), []
    sizes = (3, 4, 6, 9, 14, 25, 40, 70, 130)
    templates = [
        (f"L{n}", " ".join(f"t{rng.randrange(40)}" for _ in range(n))) for n in sizes
    ]
    for doc_id in range(270):
        words = templates[doc_id % len(templates)][1].split()
        for _ in range(rng.randrange(2 + len(words) // 10)):
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(2)] = ["edit"] * rng.randrange(2)
        padding = [
            generate_text(doc_id + offset, rng.randrange(30)) for offset in (0, 1000)
        ]
        docs.append((doc_id, " ".join([padding[0], *words, padding[1]])))

    num_fuzzy_matched_docs = 0
    for row in records(licenses.scan_licenses(make_docs_df(spark, docs), templates)):
        scores = {
            name: compute_max_containment(text, row["text"]) for name, text in templates
        }
        expected = {name: score for name, score in scores.items() if score >= 0.8}
        assert {
            m["license"]: m["containment"] for m in row["license_matches"]
        } == expected
        num_fuzzy_matched_docs += any(score < 1 for score in expected.values())
    assert num_fuzzy_matched_docs > 30


def test_each_template_matches_only_its_own_license(spark):
    docs = [
        (n, f"Préambule 😀 — {text.upper()}\nmore")
        for n, (_, text) in enumerate(TEMPLATES)
    ]
    for row in records(licenses.scan_licenses(make_docs_df(spark, docs))):
        name, text = TEMPLATES[row["doc_id"]]
        (match,) = row["license_matches"]
        assert (match["license"], match["containment"]) == (name, 1)
        assert row["text"][match["start"] : match["end"]] == text.upper().rstrip(".")


def test_full_bsd_text_yields_single_match_for_correct_variant(spark):
    texts = {
        2: MODIFIED_BSD_TEXT.format(""),
        3: MODIFIED_BSD_TEXT.format(BSD_THIRD_CLAUSE),
    }
    docs = [
        (n, f"{generate_text(n, 40)}\n{text}\n{generate_text(-n, 40)}")
        for n, text in texts.items()
    ]
    for row in records(licenses.scan_licenses(make_docs_df(spark, docs))):
        (match,) = row["license_matches"]
        assert match["license"] == f"BSD-{row['doc_id']}-Clause"
        assert row["text"][match["start"] : match["end"]] == texts[
            row["doc_id"]
        ].rstrip(".")


def test_handles_edge_cases(spark):
    text_with_two_notices = (
        f"All rights reserved. {generate_text(1, 50_000)} all\nrights reserved"
    )
    result_df = licenses.scan_licenses(
        make_docs_df(spark, [*make_edge_case_docs(), (1, text_with_two_notices)])
    )
    rows = records(result_df)
    assert_extra_columns_preserved(rows)
    assert sorted(len(row["license_matches"]) for row in rows) == [0] * len(
        make_edge_case_docs()
    ) + [2]
    assert licenses.scan_licenses(make_docs_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        licenses.scan_licenses(result_df, [("short", "two words")])


def test_sample_documents_are_scanned_without_a_shuffle(spark):
    result_df = queries.license_matches(spark, get_sample_dir("sf0.01"))
    assert "Exchange" not in get_physical_plan(result_df)
    keywords = ("License", "rights reserved")
    expected_ids = {
        d["doc_id"]
        for d in load_sample_table("documents")
        if any(k in d["text"] for k in keywords)
    }
    actual_ids = {row["doc_id"] for row in records(result_df) if row["n_matches"]}
    assert len(expected_ids) > 20 and len(actual_ids ^ expected_ids) <= 0.1 * len(
        expected_ids
    )
