"""Column expressions on texts, arrays and spans, made of built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_CHUNK = 128


def valid_utf8_text() -> Column:
    """``text`` as valid UTF-8, and empty if it is null."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def doc_id() -> Column:
    """``doc_id`` as a 64-bit integer."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def row_key() -> Column:
    """A join key that tells documents apart even where their ids are null or repeat."""
    return F.struct(doc_id(), F.xxhash64(valid_utf8_text()).alias("text_hash"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, even if the body uses it inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def scan(
    numbers: Column, combine: Callable[[Column, Column], Column], first: int = 0
) -> Column:
    """``first``, then the running results of an associative ``combine`` over an array.

    Appending copies an array, so the work is done in chunks, which keeps long arrays cheap.
    """

    def running(values: Column, start: Column) -> Column:
        return F.aggregate(
            values,
            F.array(start).cast("array<bigint>"),
            lambda done, value: F.array_append(
                done, combine(F.element_at(done, -1), value)
            ),
        )

    def in_chunks(values: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_SCAN_CHUNK)
        )
        return F.transform(starts, lambda start: F.slice(values, start, _SCAN_CHUNK))

    def scan_chunks(chunks: Column) -> Column:
        totals = F.transform(chunks, lambda chunk: F.aggregate(chunk, neutral, combine))
        carried = F.slice(running(totals, neutral), 1, F.size(chunks))
        scanned = F.zip_with(
            chunks,
            carried,
            lambda chunk, start: F.slice(running(chunk, start), 2, _SCAN_CHUNK),
        )
        return F.array_prepend(F.flatten(scanned), neutral)

    neutral = F.lit(first).cast("bigint")
    return let(let(numbers, in_chunks), scan_chunks)


def running_totals(numbers: Column) -> Column:
    """Zero, then the running totals of an array."""
    return scan(numbers, lambda total, number: total + number)


def running_maxima(numbers: Column) -> Column:
    """Zero, then the running maxima of an array of numbers that are not negative."""
    return scan(numbers, lambda most, number: F.greatest(most, number))


def replace_spans(
    text: Column, spans: Column, marker: Callable[[Column], Column]
) -> Column:
    """Put ``marker(span)`` in place of each span; spans that overlap get the first one's marker.

    Spans are structs with ``start`` and ``end`` in code points, sorted by ``start``.
    """

    def rebuild(characters: Column, reached: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        pieces = F.transform(
            spans,
            lambda span, i: F.when(
                span["start"] >= reached[i],
                F.concat(between(reached[i], span["start"]), marker(span)),
            ),
        )
        rest = between(F.element_at(reached, -1), F.size(characters))
        return F.concat(F.array_join(pieces, ""), rest)

    # A substring costs as much as its offset, while a slice of an array costs only its length.
    ends = running_maxima(spans["end"])
    replaced = let(
        F.split(text, ""), lambda chars: let(ends, lambda ends: rebuild(chars, ends))
    )
    return F.when(F.size(spans) > 0, replaced).otherwise(text)
