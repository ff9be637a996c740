"""An n-gram trie compressed with Elias-Fano encoding.

See Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets" (2017). Nodes in
each level are sorted by parent and word. A level is stored as two monotone sequences: pointers hold
the offset of each parent's first child, and labels hold each child's word ID plus the previous
parent's last label. A child lookup is therefore one successor search, relative to the base label
of its context.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from eventlake.llm.elias_fano import EliasFano, PackedInts
from eventlake.llm.words import sizes_to_offsets


class Level(NamedTuple):
    """An unencoded level. ``words`` holds keys at the top level and top-level node IDs below it."""

    parents: np.ndarray
    words: np.ndarray
    counts: np.ndarray


def build_levels(paths: np.ndarray, counts: np.ndarray) -> list[Level]:
    """Build trie levels from ``paths`` (one row of word keys per level) and their counts.

    The top level contains the full vocabulary. Words that start no path have a count of zero.
    """
    keys, word_ids = _unique_with_inverse(paths.ravel())
    nodes, *suffix_word_ids = word_ids.reshape(paths.shape)
    levels = [Level(np.zeros_like(keys), keys, np.bincount(nodes, counts, len(keys)))]
    for level_word_ids in suffix_word_ids:
        children, nodes = _unique_with_inverse(nodes * len(keys) + level_word_ids)
        levels.append(
            Level(*np.divmod(children, len(keys)), np.bincount(nodes, counts))
        )
    return levels


class NgramTrie:
    """A zero-copy trie reader with an integer value per node and a count per top-level node."""

    def __init__(self, buffer: pa.Buffer | bytes):
        data = np.frombuffer(buffer, "<u8")
        section_count = int(data[0])
        offsets = sizes_to_offsets(data[1 : 1 + section_count].view(np.int64))
        keys, counts, values, *rest = np.split(data[1 + section_count :], offsets[1:-1])
        self._keys = EliasFano(keys)
        self._counts = PackedInts(counts)
        self._values = [PackedInts(section) for section in (values, *rest[2::3])]
        self._pointers = [EliasFano(section) for section in rest[0::3]]
        self._labels = [EliasFano(section) for section in rest[1::3]]

    @staticmethod
    def encode(levels: Sequence[Level], values: Sequence[np.ndarray]) -> bytes:
        """Serialize a trie as its section count, section lengths and section data."""
        sections = [
            EliasFano.encode(levels[0].words),
            PackedInts.encode(levels[0].counts.astype(np.int64)),
            PackedInts.encode(values[0]),
        ]
        for parent_level, level, level_values in zip(levels, levels[1:], values[1:]):
            pointers = sizes_to_offsets(
                np.bincount(level.parents, minlength=len(parent_level.words))
            )
            is_first_child = np.diff(level.parents, prepend=-1) != 0
            deltas = np.where(
                is_first_child, level.words + 1, np.diff(level.words, prepend=0)
            )
            labels = sizes_to_offsets(deltas)
            sections += [
                *map(EliasFano.encode, (pointers, labels)),
                PackedInts.encode(level_values),
            ]
        header = np.array([len(sections), *map(len, sections)], np.uint64)
        return np.concatenate([header, *sections]).astype("<u8").tobytes()

    def look_up(self, paths: np.ndarray, default: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each path's top-level node count and the value of its longest matching prefix."""
        counts = np.zeros(paths.shape[1], np.int64)
        values = np.full(paths.shape[1], default, np.int64)
        for depth, (path_idx, nodes, node_idx) in enumerate(self._descend(paths)):
            values[path_idx] = self._values[depth][nodes][node_idx]
            if depth == 0:
                counts[path_idx] = self._counts[nodes][node_idx]
        return counts, values

    def _descend(
        self, paths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (matching path indices, distinct nodes, node index per path) for each level."""
        keys, key_idx = _unique_with_inverse(paths.ravel())
        key_idx = key_idx.reshape(paths.shape)
        word_ids, in_vocab = self._keys.successor(keys)
        path_idx = np.flatnonzero(in_vocab[key_idx[0]])
        nodes, node_idx = word_ids, key_idx[0][path_idx]
        yield path_idx, nodes, node_idx

        for level_key_idx, pointers, labels in zip(
            key_idx[1:], self._pointers, self._labels
        ):
            next_in_vocab = in_vocab[level_key_idx[path_idx]]
            path_idx = path_idx[next_in_vocab]
            node_idx = node_idx[next_in_vocab]
            edges, node_idx = _unique_with_inverse(
                nodes[node_idx] * len(self._keys) + word_ids[level_key_idx[path_idx]]
            )
            parents, child_word_ids = np.divmod(edges, len(self._keys))
            is_first_child = np.diff(parents, prepend=-1) != 0
            contexts = parents[is_first_child]
            context_idx = np.cumsum(is_first_child) - 1
            # Labels have a leading zero, so the label for the child at index p is at p + 1.
            base = labels[pointers[contexts]]
            end = pointers[contexts + 1]
            label_idx, is_exact = labels.successor(
                base[context_idx] + child_word_ids + 1
            )
            found = (is_exact & (label_idx <= end[context_idx]))[node_idx]
            path_idx = path_idx[found]
            nodes = label_idx - 1
            node_idx = node_idx[found]
            yield path_idx, nodes, node_idx


def _unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``np.unique(values, return_inverse=True)``, but sorts only the distinct values."""
    encoded = pa.array(values).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    order = np.argsort(distinct)
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    return distinct[order], ranks[encoded.indices.to_numpy()]
