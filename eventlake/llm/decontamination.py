"""Detect and remove benchmark contamination in training documents.

Each worker builds a suffix automaton from the benchmark items and streams the documents' words
through it, so matches are exact and no text is shuffled. Text is tokenized on non-alphanumeric
ASCII characters, and only A to Z are lowercased.

A benchmark too large for one automaton is split into shards. The corpus is still scanned a fixed
number of times: a Bloom filter selects candidate documents, and only those are matched against
every shard. In that case, tasks write the shards and the filter to the scratch directory and
workers read them through ``pyarrow.fs``, so no single process handles the whole benchmark.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.columns import doc_id, let, row_key, running_maxima, valid_utf8_text
from eventlake.llm.frames import unique_column_name, with_lookup, with_spans_replaced
from eventlake.llm.suffix_automaton import SuffixAutomaton
from eventlake.llm.tasks import map_texts, cache_per_worker, iter_text_blocks
from eventlake.llm.window_filter import PART_SCHEMA, WindowFilter
from eventlake.llm.words import NOT_ALPHANUMERIC, WordBatch
from eventlake.operators.frames import union_all
from eventlake.session import materialize, scratch_path
from eventlake.storage import files

WINDOW_WORDS = 10
# Bytes of item text per automaton. An automaton uses about 100x this much worker memory.
SHARD_BYTES = 2 << 20
# Replaces a removed span. It counts as a word, so the surrounding words cannot form a new match.
GAP = "[…]"

_SPAN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("start", "end", "first_word", "end_word")]
)
_MATCHES_SCHEMA = (
    "n_words bigint, longest_match bigint, item_ids array<string>,"
    " spans array<struct<start: bigint, end: bigint, first_word: bigint, end_word: bigint>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Annotate each document with its matches against ``benchmark`` (``item_id``, ``text``).

    A match counts if it is at least ``window_words`` long or covers a whole item. Added columns:

    - ``n_words`` and ``n_hit``: the total and matched word counts;
    - ``longest_match``: the length of the longest match in words, or 0;
    - ``item_ids``: the distinct ids of the matched items, as sorted strings;
    - ``spans``: sorted half-open ranges, in code points (``start``, ``end``) and in words.

    Null and empty texts have no words, so null and empty items match nothing. An item with a null
    id is matched but not listed. Each row is evaluated independently, regardless of its id. A
    benchmark larger than ``shard_bytes`` is matched in shards of that size, in which case spans
    may overlap.
    """
    matches_col = unique_column_name(docs, "_matches")
    matched_df = _with_matches(docs, matches_col, benchmark, window_words, shard_bytes)
    matches = F.col(matches_col)
    columns = {
        "n_words": matches["n_words"],
        "n_hit": _count_covered_words(matches["spans"]),
        "longest_match": matches["longest_match"],
        "item_ids": F.sort_array(matches["item_ids"]),
        "spans": matches["spans"],
    }
    return matched_df.withColumns(columns).drop(matches_col)


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_coverage: float = 0.5,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Replace the spans detected by ``find_contamination`` with ``GAP``.

    A document is dropped if the spans cover more than ``max_coverage`` of its words. ``n_chars``
    is updated to match the new text. Documents with no match, including null texts, are unchanged.
    """
    matches_col = unique_column_name(docs, "_matches")
    matched_df = _with_matches(docs, matches_col, benchmark, window_words, shard_bytes)
    matches = F.col(matches_col)
    filtered_df = matched_df.filter(
        _count_covered_words(matches["spans"]) <= max_coverage * matches["n_words"]
    )
    return with_spans_replaced(
        filtered_df, matches["spans"], lambda _: F.lit(GAP)
    ).drop(matches_col)


def _with_matches(
    docs: DataFrame,
    output_col: str,
    benchmark: DataFrame,
    window_words: int,
    shard_bytes: int,
) -> DataFrame:
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select(
        F.col("item_id").cast("string"), valid_utf8_text().alias("text")
    ).distinct()
    item_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    spark = docs.sparkSession
    n_shards = math.ceil((item_bytes or 1) / shard_bytes)

    if n_shards == 1:
        item_columns = items.toArrow().to_pydict().values()
        return docs.withColumn(
            output_col,
            _match_texts(
                cache_per_worker(spark, _Matcher, *item_columns, window_words)
            ),
        )

    sharded_items = items.withColumn(
        "shard", F.pmod(F.xxhash64("item_id", "text"), n_shards)
    )
    items_path = _write_temp_table(
        sharded_items.repartition(n_shards, "shard"), "items", "shard"
    )
    first_shard, *remaining_shards = files.partition_folders(
        spark, items_path, ["shard"]
    )

    def match_shard(shard: str) -> Column:
        shard_uri = files.qualified_uri(spark, f"{items_path}/{shard}")
        return _match_texts(
            cache_per_worker(spark, _load_matcher, shard_uri, window_words)
        )

    if not remaining_shards:
        return docs.withColumn(output_col, match_shard(first_shard))

    stored_items = spark.read.schema(sharded_items.schema).parquet(
        files.escape_glob(items_path)
    )
    remaining_items = stored_items.filter(
        F.col("shard") != int(first_shard.removeprefix("shard="))
    )
    candidate_docs = _write_candidate_docs(
        docs, remaining_items, item_bytes, window_words
    )

    # Run each remaining shard as a separate job that materializes only its hits, so a worker holds
    # one automaton at a time. Each key then has at most one distinct row per shard.
    shard_dfs = (
        candidate_docs.select(row_key(), match_shard(shard)).toDF("key", "found")
        for shard in remaining_shards
    )
    hits = union_all(
        materialize(df.filter("size(found.spans) > 0"), "hits") for df in shard_dfs
    )
    hits_by_key = materialize(
        hits.groupBy("key").agg(F.collect_set("found").alias("found")), "hits"
    )
    hits_col = unique_column_name(docs, "_further")
    docs = with_lookup(docs, row_key(), hits_by_key, hits_col, sparse=True)
    docs = docs.withColumn(output_col, match_shard(first_shard))
    return docs.withColumn(
        output_col,
        F.coalesce(F.aggregate(hits_col, output_col, _merge_matches), output_col),
    ).drop(hits_col)


def _match_texts(get_matcher: Callable[[], _Matcher]) -> Column:
    return map_texts(lambda texts: get_matcher().match(texts), _MATCHES_SCHEMA)


def _write_temp_table(df: DataFrame, label: str, *partition_columns: str) -> str:
    """Write ``df`` to a temporary directory kept until the application ends. Return its path."""
    spark = df.sparkSession
    path = f"{files.make_temporary_folder(spark, scratch_path(spark, label))}/rows"
    df.write.parquet(path, partitionBy=list(partition_columns) or None)
    return path


def _read_batches(uri: str) -> Iterator[pa.RecordBatch]:
    """Read a Spark-written Parquet directory as Arrow record batches on a worker."""
    filesystem, directory = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    for entry in filesystem.get_file_info(fs.FileSelector(directory)):
        if entry.extension == "parquet":
            with filesystem.open_input_file(entry.path) as file:
                yield from pq.ParquetFile(file).iter_batches(use_threads=False)


def _load_matcher(uri: str, window_words: int) -> _Matcher:
    return _Matcher(
        *pa.Table.from_batches(_read_batches(uri)).to_pydict().values(), window_words
    )


def _load_filter(uri: str, item_bytes: int, window_words: int) -> WindowFilter:
    bloom_filter = WindowFilter.sized_for(item_bytes, window_words)
    for batch in _read_batches(uri):
        bloom_filter.merge(batch)
    return bloom_filter


def _write_candidate_docs(
    docs: DataFrame, items: DataFrame, item_bytes: int, window_words: int
) -> DataFrame:
    """Materialize ``doc_id`` and ``text`` for documents that pass a Bloom filter of ``items``."""

    def build_partial_filter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bloom_filter = WindowFilter.sized_for(item_bytes, window_words)
        for batch in batches:
            for block in iter_text_blocks(batch["text"]):
                bloom_filter.add(batch["text"][block])
        yield from bloom_filter.parts()

    spark = docs.sparkSession
    partial_filters = items.select("text").mapInArrow(build_partial_filter, PART_SCHEMA)
    path = _write_temp_table(
        partial_filters.groupBy("slot").agg(F.bit_or("bits").alias("bits")), "windows"
    )
    uri = files.qualified_uri(spark, path)
    get_filter = cache_per_worker(spark, _load_filter, uri, item_bytes, window_words)
    may_match = map_texts(lambda texts: get_filter().may_match(texts), "boolean")
    return materialize(docs.select(doc_id(), "text").filter(may_match), "suspects")


def _merge_matches(one: Column, other: Column) -> Column:
    return F.struct(
        one["n_words"].alias("n_words"),
        F.greatest(one["longest_match"], other["longest_match"]).alias("longest_match"),
        F.array_union(one["item_ids"], other["item_ids"]).alias("item_ids"),
        F.sort_array(F.concat(one["spans"], other["spans"])).alias("spans"),
    )


def _count_covered_words(spans: Column) -> Column:
    def sum_coverage(max_ends: Column) -> Column:
        increments = F.transform(
            spans,
            lambda span, i: max_ends[i + 1]
            - F.greatest(span["first_word"], max_ends[i]),
        )
        return F.aggregate(increments, F.lit(0).cast("bigint"), lambda acc, x: acc + x)

    return F.when(
        F.size(spans) > 0, let(running_maxima(spans["end_word"]), sum_coverage)
    ).otherwise(0)


@dataclass
class _MatchAccumulator:
    """Accumulates the matches for one text. Spans are disjoint word ranges within the block."""

    longest: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)
    windows: set[tuple[int, int]] = field(default_factory=set)

    def add(self, end: int, length: int, windows: list[tuple[int, int]]) -> None:
        self.longest = max(self.longest, length)
        self.windows.update(windows)
        start = end - length
        while self.spans and self.spans[-1][1] >= start:
            start = min(start, self.spans.pop()[0])
        self.spans.append((start, end))


class _Matcher:
    """Matches texts against one benchmark shard using its suffix automaton and vocabulary."""

    def __init__(self, item_ids: list[str | None], texts: list[str], window_words: int):
        words = WordBatch.split(pa.array(texts, pa.string()), NOT_ALPHANUMERIC)
        encoded = words.lowered.dictionary_encode()
        items = pa.LargeListArray.from_arrays(words.bounds, encoded.indices).to_pylist()
        self._item_ids = item_ids
        self._vocabulary = encoded.dictionary
        self._window_words = window_words
        self._automaton = SuffixAutomaton(items, window_words)

    def match(self, texts: pa.Array) -> pa.StructArray:
        words = WordBatch.split(texts, NOT_ALPHANUMERIC)
        longest = [0] * len(texts)
        item_ids = [[]] * len(texts)
        spans = [[]] * len(texts)
        for text_idx, hits in self._stream(words).items():
            item_indices = (
                i for window in hits.windows for i in self._automaton.items_of[window]
            )
            word_spans = (np.array(hits.spans) - words.bounds[text_idx]).tolist()
            char_spans = words.code_points(text_idx, hits.spans)
            longest[text_idx] = hits.longest
            item_ids[text_idx] = list(
                {self._item_ids[item_idx] for item_idx in item_indices} - {None}
            )
            spans[text_idx] = [
                (*char_span, *word_span)
                for char_span, word_span in zip(char_spans, word_spans)
            ]
        columns = {
            "n_words": pa.array(words.counts()),
            "longest_match": pa.array(longest, pa.int64()),
            "item_ids": pa.array(item_ids, pa.list_(pa.string())),
            "spans": pa.array(spans, pa.list_(_SPAN_TYPE)),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def _stream(self, words: WordBatch) -> dict[int, _MatchAccumulator]:
        automaton = self._automaton
        hits = defaultdict(_MatchAccumulator)
        word_ids = pc.index_in(words.lowered, self._vocabulary).fill_null(-1).to_numpy()
        # An out-of-vocabulary word resets the automaton to its root, so the runs between such words
        # are independent, and runs shorter than the shortest window can be skipped.
        is_boundary = np.zeros(len(word_ids) + 1, bool)
        is_boundary[1:-1] = np.diff(word_ids < 0)
        is_boundary[words.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        should_scan = (np.diff(boundaries) >= automaton.shortest_window) & (
            word_ids[boundaries[:-1]] >= 0
        )
        run_starts = boundaries[:-1][should_scan]
        run_ends = boundaries[1:][should_scan]
        text_indices = np.searchsorted(words.bounds, run_starts, "right") - 1

        for text_idx, run_start, run_end in zip(
            text_indices.tolist(), run_starts.tolist(), run_ends.tolist()
        ):
            matches = automaton.longest_matches(word_ids[run_start:run_end].tolist())
            for end, (state, length) in enumerate(matches, run_start + 1):
                if length < automaton.shortest_window:
                    continue
                if windows := automaton.windows_ending(state, length):
                    match_length = (
                        length if length >= self._window_words else windows[0][1]
                    )
                    hits[text_idx].add(end, match_length, windows)
        return hits
