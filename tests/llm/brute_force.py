"""Brute-force reference implementations of the text operators, used as test oracles."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from functools import cache
from itertools import combinations

import sentencepiece
import tokenizers
import xxhash

from tests.llm.corpus import tokenize_words

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_simhash(text: str | None) -> int:
    words = tokenize_words(text)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_duplicate_groups(fingerprints: list[int]) -> list[int]:
    groups = list(range(len(fingerprints)))
    for i, j in combinations(range(len(fingerprints)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2:
            groups = [groups[i] if group == groups[j] else group for group in groups]
    return groups


def get_min_id_per_group(docs, groups) -> dict:
    ids_by_group = {
        group: [i for (i, _), g in zip(docs, groups) if g == group] for group in groups
    }
    return {
        group: min(set(ids) - {None}, default=None)
        for group, ids in ids_by_group.items()
    }


def reference_overlap(text, items, window_size):
    item_ids_by_ngram = defaultdict(set)
    for item_id, item_text in items:
        words = tokenize_words(item_text, WORD_PATTERN)
        for start in range(max(len(words) - window_size + 1, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + window_size])].add(item_id)
    words = tokenize_words(text, WORD_PATTERN)
    matched_positions = set()
    matched_ids = set()
    for size in {len(ngram) for ngram in item_ids_by_ngram}:
        for start in range(len(words) - size + 1):
            if (ngram := tuple(words[start : start + size])) in item_ids_by_ngram:
                matched_positions.update(range(start, start + size))
                matched_ids |= item_ids_by_ngram[ngram]
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


def is_valid(kind: str, match: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", match)]
    if kind == "ip":
        return all(float(octet) <= 255 for octet in match.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def reference_seed_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@cache
def library(name: str):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name == PIECES:
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def pack_best_fit(lengths: list[int], capacity: int) -> list[int]:
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            i for i, load in enumerate(bin_loads) if load + length <= capacity
        ]
        if candidate_bins:
            bin_loads[max(candidate_bins, key=bin_loads.__getitem__)] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)
