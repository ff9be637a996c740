"""Tests for the text report CLI, using synthetic documents."""

from __future__ import annotations

import pyarrow.parquet as pq

from eventlake.llm.__main__ import main
from tests.llm.corpus import make_docs_df


def test_writes_report_to_parquet(spark, tmp_path):
    input_dir = tmp_path / "tables[1]"
    output_dir = tmp_path / "out"
    docs_df = make_docs_df(spark, [(1, "Released under the MIT License."), (2, None)])
    docs_df.write.parquet(str(input_dir / "documents.parquet"))
    main(["license_matches", str(input_dir), str(output_dir)])
    rows = pq.read_table(output_dir).to_pylist()
    assert {row["doc_id"]: row["licenses"] for row in rows} == {1: "MIT", 2: ""}
