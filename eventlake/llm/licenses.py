"""Detect license notices using MinHash LSH candidate retrieval and containment verification.

A template of ``n`` shingles matches if a span of at most ``1.25 n`` shingles contains enough of its
distinct shingles. Texts are scanned with sliding windows three strides wide and one stride apart,
so any span of up to two strides is fully contained in some window. Templates are grouped by their
required stride, a power of two, which keeps a window from being much larger than its templates.

This gives a lower bound on the Jaccard similarity ``j`` of a matching template and its window. With
``b`` bands of ``r`` hashes, the false negative probability is at most ``(1 - j**r)**b``. Each group
uses enough bands to keep it below the configured limit. No shuffle is required.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventlake.llm.license_templates import TEMPLATES
from eventlake.llm.tasks import map_texts, cache_per_worker
from eventlake.llm.words import (
    NOT_ALPHANUMERIC,
    WordBatch,
    hash_ngrams,
    sizes_to_offsets,
    mix64,
)

SHINGLE_WORDS = 3
MIN_CONTAINMENT = 0.8
MISS_PROBABILITY = 1e-4
BAND_ROWS = 2
# Limits memory use: templates are broadcast, and each worker holds their band keys.
MAX_TEMPLATE_CHARS = 16 << 20

_MAX_SPAN_RATIO = 1.25
_WINDOW_STRIDES = 3
_FILTER_BITS = 24
# Maximum number of hash values computed per batch.
_HASH_BATCH_SIZE = 1 << 21
_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "containment": pa.float64(),
    }
)
_MATCHES_SCHEMA = (
    "array<struct<license: string, start: bigint, end: bigint, containment: double>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
    miss_probability: float = MISS_PROBABILITY,
) -> DataFrame:
    """Add ``license_matches`` (``license``, ``start``, ``end``, ``containment``), sorted by start.

    ``templates`` contains (license name, template text) pairs. Matching ignores case and ASCII
    punctuation. Spans are half-open code point ranges. When matches overlap, the one with the most
    shared shingles is kept, so a modified full license outranks an exact match of its opening.
    Ties are broken by highest containment, then template order. Null, empty and very short texts
    have no matches. Each row is scanned independently, regardless of its ID.
    """
    if not (0 < min_containment <= 1 and 0 < miss_probability < 1):
        raise ValueError(
            "min_containment and miss_probability must lie between 0 and 1"
        )
    if sum(len(name) + len(text) for name, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError("too much template text; scan with one part of it at a time")
    words = WordBatch.split(
        pa.array([text for _, text in templates], pa.string()), NOT_ALPHANUMERIC
    )
    if (words.counts() < shingle_words).any():
        raise ValueError(f"every template needs at least {shingle_words} words")
    scanner_args = (list(templates), shingle_words, min_containment, miss_probability)
    get_scanner = cache_per_worker(docs.sparkSession, _LicenseScanner, *scanner_args)
    matches = map_texts(lambda texts: get_scanner().scan(texts), _MATCHES_SCHEMA)
    return docs.withColumn("license_matches", matches)


def required_band_count(similarity: float, miss_probability: float) -> int:
    """Return the LSH band count needed to meet ``miss_probability`` at this Jaccard similarity."""
    collision_prob = similarity**BAND_ROWS
    return (
        1
        if collision_prob >= 1
        else math.ceil(math.log(miss_probability) / math.log1p(-collision_prob))
    )


class _Template(NamedTuple):
    license: str
    shingles: np.ndarray
    needed: int
    stretch: int
    closing: int


class _Match(NamedTuple):
    """A match of ``shared`` template shingles between shingle positions ``first`` and ``last``."""

    template: int
    shared: int
    # Matches that do not end on the template's final shingle sort last. Otherwise, a span would
    # end early when that shingle also occurs earlier in the template.
    is_unclosed: bool
    first: int
    last: int


class _BandIndex:
    """LSH index of the band keys for templates with the same stride."""

    def __init__(
        self, stride: int, templates: dict[int, _Template], miss_probability: float
    ):
        self.stride = stride
        self.width = _WINDOW_STRIDES * stride
        self.needed = min(template.needed for template in templates.values())
        min_similarity = min(
            template.needed / (self.width + len(template.shingles) - template.needed)
            for template in templates.values()
        )
        self._count = required_band_count(min_similarity, miss_probability)
        self._seeds = mix64(np.arange(1, self._count * BAND_ROWS + 1))
        keys = np.vstack(
            [self._keys(template.shingles[None]) for template in templates.values()]
        )
        order = np.argsort(keys, axis=None)
        self._sorted_keys = keys.ravel()[order]
        self._templates = np.array(list(templates))[order // self._count]

    def retrieve(
        self, shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (window index, template ID) candidate pairs that collide in at least one band."""
        batch_size = max(_HASH_BATCH_SIZE // (self.width * len(self._seeds)), 1)
        for batch_start in range(0, len(starts), batch_size):
            batch = slice(batch_start, batch_start + batch_size)
            # Pad short windows with their last shingle, which leaves the MinHash values unchanged.
            positions = np.minimum(
                starts[batch, None] + np.arange(self.width), ends[batch, None] - 1
            )
            keys = self._keys(shingles[positions]).ravel()
            low, high = (
                np.searchsorted(self._sorted_keys, keys, side)
                for side in ("left", "right")
            )
            query_idx = np.repeat(np.arange(len(keys)), high - low)
            entry_idx = (
                low[query_idx]
                + np.arange(len(query_idx))
                - sizes_to_offsets(high - low)[query_idx]
            )
            window_idx = batch_start + query_idx // self._count
            yield from set(
                zip(window_idx.tolist(), self._templates[entry_idx].tolist())
            )

    def _keys(self, windows: np.ndarray) -> np.ndarray:
        """Compute one key per window and band from that band's MinHash values."""
        signatures = np.full((len(windows), len(self._seeds)), np.iinfo(np.uint64).max)
        step = max(_HASH_BATCH_SIZE // signatures.size, 1)
        for start in range(0, windows.shape[1], step):
            hashes = mix64(mix64(windows[:, start : start + step, None] ^ self._seeds))
            np.minimum(signatures, hashes.min(axis=1), out=signatures)
        return signatures.reshape(len(windows), BAND_ROWS, self._count).sum(axis=1)


class _LicenseScanner:
    """Per-worker scanner that holds the templates and their LSH indexes."""

    def __init__(
        self,
        templates: list[tuple[str, str]],
        shingle_words: int,
        min_containment: float,
        miss_probability: float,
    ):
        self._shingle_words = shingle_words
        self._templates = []
        _, shingles, offsets = self._shingles(
            pa.array([text for _, text in templates], pa.string())
        )
        stride_groups = defaultdict(dict)
        for template_id, (name, _) in enumerate(templates):
            hashes = shingles[offsets[template_id] : offsets[template_id + 1]]
            distinct = np.unique(hashes)
            max_span = math.ceil(_MAX_SPAN_RATIO * len(hashes))
            min_shared = max(math.ceil(round(min_containment * len(distinct), 9)), 1)
            self._templates.append(
                _Template(name, distinct, min_shared, max_span, int(hashes[-1]))
            )
            stride = 1 << (math.ceil(max_span / (_WINDOW_STRIDES - 1)) - 1).bit_length()
            stride_groups[stride][template_id] = self._templates[-1]
        self._groups = [
            _BandIndex(*group, miss_probability) for group in stride_groups.items()
        ]
        self._in_some_template = np.zeros(1 << _FILTER_BITS, bool)
        self._in_some_template[_filter_slots(shingles)] = True

    def scan(self, texts: pa.Array) -> pa.Array:
        words, shingles, offsets = self._shingles(texts)
        filter_hits = np.flatnonzero(self._in_some_template[_filter_slots(shingles)])
        matches_by_doc = defaultdict(set)
        for band_index in self._groups:
            doc_indices, starts, ends = _find_candidate_windows(
                filter_hits, offsets, band_index
            )
            for window_idx, template_id in band_index.retrieve(shingles, starts, ends):
                doc_idx = int(doc_indices[window_idx])
                start = int(starts[window_idx])
                window = shingles[start : ends[window_idx]]
                matches_by_doc[doc_idx].update(
                    self._verify(template_id, window, start - int(offsets[doc_idx]))
                )
        results = [[]] * len(texts)
        for doc_idx, matches in matches_by_doc.items():
            results[doc_idx] = (
                self._describe(words, doc_idx, self._best(matches)) if matches else []
            )
        return pa.array(results, pa.list_(_MATCH_TYPE))

    def _shingles(self, texts: pa.Array) -> tuple[WordBatch, np.ndarray, np.ndarray]:
        words = WordBatch.split(texts, NOT_ALPHANUMERIC)
        shingles, _ = hash_ngrams(words.hashes(), words.owners(), self._shingle_words)
        return (
            words,
            shingles,
            sizes_to_offsets(np.maximum(words.counts() - self._shingle_words + 1, 0)),
        )

    def _verify(
        self, template_id: int, window: np.ndarray, window_offset: int
    ) -> Iterator[_Match]:
        """Yield the spans in the window that meet the template's containment threshold."""
        _, shingles, min_shared, max_span, last_shingle = self._templates[template_id]
        successors = shingles.take(np.searchsorted(shingles, window), mode="clip")
        positions = np.flatnonzero(successors == window)
        if len(positions) < min_shared:
            return
        values = window[positions].tolist()
        positions = (positions + window_offset).tolist()
        counts, left = Counter(), 0
        for value, position in zip(values, positions):
            counts[value] += 1
            while position - positions[left] >= max_span or counts[values[left]] > 1:
                counts[values[left]] -= 1
                if not counts[values[left]]:
                    del counts[values[left]]
                left += 1
            if len(counts) >= min_shared:
                yield _Match(
                    template_id,
                    len(counts),
                    value != last_shingle,
                    positions[left],
                    position,
                )

    def _best(self, matches: set[_Match]) -> list[_Match]:
        """Greedily select the best non-overlapping matches and return them in text order."""
        covered = np.zeros(max(match.last for match in matches) + 1, bool)
        selected = []
        for match in sorted(
            matches, key=lambda m: (-m.shared, -self._containment(m), m)
        ):
            if not covered[match.first : match.last + 1].any():
                covered[match.first : match.last + 1] = True
                selected.append(match)
        return sorted(selected, key=lambda match: match.first)

    def _containment(self, match: _Match) -> float:
        return match.shared / len(self._templates[match.template].shingles)

    def _describe(
        self, words: WordBatch, doc_idx: int, matches: list[_Match]
    ) -> list[tuple]:
        offset = words.bounds[doc_idx]
        word_ranges = [
            (offset + m.first, offset + m.last + self._shingle_words) for m in matches
        ]
        return [
            (
                self._templates[match.template].license,
                start,
                end,
                self._containment(match),
            )
            for match, (start, end) in zip(
                matches, words.code_points(doc_idx, word_ranges)
            )
        ]


def _find_candidate_windows(
    filter_hits: np.ndarray, offsets: np.ndarray, band_index: _BandIndex
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index and start and end shingle offsets of each candidate window.

    Windows with too few shingles from any template are skipped, as they cannot pass verification.
    """
    doc_indices = np.searchsorted(offsets, filter_hits, "right") - 1
    strides = (filter_hits - offsets[doc_indices]) // band_index.stride - np.arange(
        _WINDOW_STRIDES
    )[:, None]
    starts = np.unique(
        offsets[doc_indices] + np.maximum(strides, 0) * band_index.stride
    )
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(starts + band_index.width, offsets[doc_indices + 1])
    is_candidate = (
        np.searchsorted(filter_hits, ends) - np.searchsorted(filter_hits, starts)
        >= band_index.needed
    )
    return doc_indices[is_candidate], starts[is_candidate], ends[is_candidate]


def _filter_slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - _FILTER_BITS)).view(np.int64)
