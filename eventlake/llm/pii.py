"""Find and redact personal data, also in forms that no rule describes.

Rules with checksums find seeds: e-mail addresses, IP addresses, card numbers and phone numbers.
The words around a mention are its patterns, such as ``reach me at _``. A pattern is as reliable as
the values it occurs with, and a value as the best pattern it occurs in; the two are scored in turn
(Pantel and Pennacchiotti, "Espresso", 2006). Identifiers in reliable patterns are personal data
too, wherever else they occur, and they vouch for further patterns in the next iteration.

A reliable pattern extracts anything with a digit or @, however short. A bare number of under five
digits is reported there, but not wherever else it occurs: ``reach me at 5`` says nothing of other
fives.

Only built-in functions are used. The stored graph holds values as hashes, never as text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.columns import (
    let,
    row_key,
    running_maxima,
    running_totals,
    valid_utf8_text,
)
from eventlake.llm.frames import unique_column_name, with_lookup, with_spans_replaced
from eventlake.operators.joins import join_lookup
from eventlake.session import materialize

DISCOVERED_KIND = "identifier"


@dataclass(frozen=True)
class PiiKind:
    """Matches of ``pattern`` that pass ``is_valid``. Only texts with the ``clue`` are searched."""

    name: str
    clue: str
    pattern: str
    is_valid: Callable[[Column], Column]


@dataclass(frozen=True)
class BootstrapConfig:
    """How patterns are learned.

    A pattern's confidence is the summed trust in its distinct values over their number plus
    ``doubt``, so a few lucky mentions, or one mention copied many times, prove nothing. Seeds have
    a trust of one, and other values the confidence of their best reliable pattern.
    """

    iterations: int = 3
    min_confidence: float = 0.8
    doubt: float = 1.0


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    octets = F.transform(F.split(match, r"\."), lambda part: part.try_cast("double"))
    return F.forall(octets, lambda octet: octet <= 255)


def _is_card(match: Column) -> Column:
    def luhn_term(digit: Column, i: Column) -> Column:
        value = digit.cast("int") * (1 + i % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    terms = F.transform(F.split(F.reverse(_extract_digits(match)), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda total, term: total + term)
    return F.when(
        F.length(_extract_digits(match)).between(14, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(10, 15)


def _is_identifier(match: Column) -> Column:
    return match.rlike("[0-9@]")


def _is_small_number(match: Column) -> Column:
    return ~match.rlike("[A-Za-z@]") & (F.length(_extract_digits(match)) < 5)


# The look-behinds and possessive repeats change no match. They keep the search linear, and off the
# call stack, on very long runs of letters or digits.
SEED_KINDS = (
    PiiKind(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
    ),
    PiiKind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip),
    PiiKind("card", r"[0-9][ -]?[0-9]", r"[0-9](?:[ -]?[0-9])++", _is_card),
    PiiKind("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
)
# What a pattern may extract: letters and digits with a digit or @ among them, joined by
# punctuation, and digit groups also by spaces and brackets.
_CANDIDATE_KIND = PiiKind(
    DISCOVERED_KIND,
    "[0-9@]",
    r"(?<![\w.%@/-])(?=[A-Za-z_.%/-]*+[0-9@])@?\w++"
    r"(?:(?:[.%+@/-]|(?<=[0-9])\)? \(?(?=[0-9]))\w++)*+",
    _is_identifier,
)
_KINDS = (*SEED_KINDS, _CANDIDATE_KIND)
_CANDIDATE_RANK = len(SEED_KINDS)
# How far from a mention its context words are looked for.
_CONTEXT_CHARS = 80
_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"


def find_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Add ``pii_spans``: ``kind``, ``start`` and ``end``, half-open and in code points.

    Patterns are learned from all of ``docs``. Spans are sorted by start, then by the order of
    ``SEED_KINDS``. Seeds of different kinds may overlap; a span of the kind ``DISCOVERED`` overlaps
    nothing. Null and empty texts have no spans. Every row stays, whatever its id.
    """
    found = with_lookup(
        docs, row_key(), _spans_by_document(docs, bootstrap), "pii_spans"
    )
    return found.withColumn(
        "pii_spans", F.coalesce("pii_spans", F.array().cast(_SPANS_SCHEMA))
    )


def redact_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace what ``find_personal_data`` finds by its kind, such as ``[EMAIL]``.

    Spans that overlap become one placeholder, and ``n_chars`` follows the text. Every row stays,
    and those without a span, null texts included, stay exactly as they are.
    """
    name = unique_column_name(docs, "_spans")
    found = with_lookup(
        docs, row_key(), _spans_by_document(docs, bootstrap), name, sparse=True
    )
    return with_spans_replaced(found, F.col(name), _placeholder).drop(name)


def find_mentions(docs: DataFrame) -> DataFrame:
    """Each seed and candidate: ``doc``, ``start``, ``rank``, ``end``, ``value``, ``patterns``.

    ``rank`` is the kind's place in ``SEED_KINDS``, or one beyond them for a candidate.
    ``small_number`` marks a value that means something else in other places.
    """

    def mentions_in(text: Column) -> Column:
        found = F.concat(
            *(_find_valid_matches(text, rank) for rank in range(len(_KINDS)))
        )
        return let(F.sort_array(found), _drop_overlapping_candidates)

    promising = docs.filter(F.col("text").cast("string").rlike(_CANDIDATE_KIND.clue))
    mentions = F.inline(let(valid_utf8_text(), mentions_in))
    return promising.withColumn("doc", row_key()).select("doc", mentions)


def learn_patterns(
    mentions: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Each reliable ``pattern`` with its ``confidence``, from the rows of ``find_mentions``."""
    if bootstrap.iterations < 1:
        raise ValueError("at least one iteration is needed")
    edges = materialize(_pattern_value_pairs(mentions).distinct(), "edges")
    sizes = edges.groupBy("pattern").agg((F.count("*") + bootstrap.doubt).alias("size"))
    # Most patterns have too few values to become reliable, even if all of them were trusted.
    at_best = (F.col("size") - bootstrap.doubt) / F.col("size")
    sizes = materialize(sizes.filter(at_best >= bootstrap.min_confidence), "sizes")
    graph = materialize(join_lookup(edges, sizes, ["pattern"]), "graph")
    seeds = _seed_values(mentions).withColumn("trust", F.lit(1.0))

    vouched, known = seeds, 0
    for _ in range(bootstrap.iterations):
        trust = materialize(
            vouched.groupBy("value").agg(F.max("trust").alias("trust")), "trust"
        )
        # Decimals add up to the same sum in any order.
        total = F.sum(F.col("trust").cast("decimal(10, 9)")).cast("double")
        scored = join_lookup(graph, trust, ["value"]).groupBy("pattern")
        scored = scored.agg((total / F.max("size")).alias("confidence"))
        reliable = scored.filter(F.col("confidence") >= bootstrap.min_confidence)
        reliable = materialize(reliable, "patterns")
        earlier, known = known, reliable.count()
        if known == earlier:
            break
        extracted = join_lookup(graph, reliable, ["pattern"]).select(
            "value", "confidence"
        )
        vouched = seeds.union(extracted)
    return reliable


def _pattern_value_pairs(mentions: DataFrame) -> DataFrame:
    return mentions.select(F.explode("patterns").alias("pattern"), "value")


def _seed_values(mentions: DataFrame) -> DataFrame:
    return mentions.filter(F.col("rank") < _CANDIDATE_RANK).select("value")


def _spans_by_document(docs: DataFrame, bootstrap: BootstrapConfig) -> DataFrame:
    mentions = materialize(find_mentions(docs.select("doc_id", "text")), "mentions")
    worded = mentions.withColumn("pattern", F.explode("patterns"))
    extracted = join_lookup(
        worded, learn_patterns(mentions, bootstrap), ["pattern"], "left_semi"
    )
    extracted = materialize(extracted.drop("pattern", "patterns"), "extracted")
    values = _seed_values(mentions).union(
        extracted.filter("NOT small_number").select("value")
    )
    found = join_lookup(
        mentions, materialize(values.distinct(), "values"), ["value"], "left_semi"
    )
    found = found.drop("patterns").unionByName(extracted.filter("small_number"))

    # The key includes the text's hash, so a group is at most the distinct spans of one text.
    names = F.array(*(F.lit(kind.name) for kind in _KINDS))
    spans = F.transform(
        F.sort_array(F.collect_set(F.struct("start", "rank", "end"))),
        lambda span: F.struct(names[span["rank"]], span["start"], span["end"]),
    )
    return materialize(
        found.groupBy("doc").agg(spans.cast(_SPANS_SCHEMA).alias("spans")), "spans"
    )


def _find_valid_matches(text: Column, rank: int) -> Column:
    """The valid matches of one kind. Their places follow from the lengths of the gaps between."""
    kind = _KINDS[rank]

    def describe(matches: Column, gaps: Column, ends: Column) -> Column:
        def mention(match: Column, i: Column) -> Column:
            fields = F.struct(
                (ends[i + 1] - F.length(match)).alias("start"),
                F.lit(rank).alias("rank"),
                ends[i + 1].alias("end"),
                F.xxhash64(F.lower(F.regexp_replace(match, r"[ ()+-]", ""))).alias(
                    "value"
                ),
                _extract_context_patterns(gaps[i], gaps[i + 1]).alias("patterns"),
                _is_small_number(match).alias("small_number"),
            )
            return F.when(kind.is_valid(match), fields)

        return F.array_compact(F.transform(matches, mention))

    def locate(matches: Column, gaps: Column) -> Column:
        lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return let(running_totals(lengths), lambda ends: describe(matches, gaps, ends))

    found = F.regexp_extract_all(text, F.lit(kind.pattern), 0)
    between = F.split(text, kind.pattern)
    located = let(
        found, lambda matches: let(between, lambda gaps: locate(matches, gaps))
    )
    return F.when(text.rlike(kind.clue), located).otherwise(F.array())


def _extract_context_patterns(before: Column, after: Column) -> Column:
    """The two words before a mention, the two after it, and one of each, within its line."""

    def nearest_words(side: Column) -> Column:
        line = F.lower(F.substring_index(F.left(side, F.lit(_CONTEXT_CHARS)), "\n", 1))
        words = F.slice(F.regexp_extract_all(line, F.lit(r"\S+"), 0), 1, 2)
        # Another identifier next to this one is no part of a wording, and must not be stored.
        return F.transform(words, lambda w: F.when(~w.rlike(_CANDIDATE_KIND.clue), w))

    def wordings(left: Column, right: Column) -> Column:
        def spaced(*parts: Column) -> Column:
            return F.concat(parts[0], F.lit(" "), parts[1], F.lit(" "), parts[2])

        last, earlier = (F.reverse(F.get(left, i)) for i in (0, 1))
        slot = F.lit("_")
        following = F.get(right, 0)
        later = F.get(right, 1)
        triples = (
            (earlier, last, slot),
            (last, slot, following),
            (slot, following, later),
        )
        return F.array_compact(F.array(*(spaced(*triple) for triple in triples)))

    backwards = nearest_words(F.reverse(F.right(before, F.lit(_CONTEXT_CHARS))))
    return let(
        backwards, lambda left: let(nearest_words(after), lambda r: wordings(left, r))
    )


def _drop_overlapping_candidates(mentions: Column) -> Column:
    """Drop from sorted mentions the candidates that overlap a seed.

    Candidates do not overlap each other, so a later mention that reaches into one is a seed.
    """

    def keep(reached: Column) -> Column:
        def is_free(mention: Column, i: Column) -> Column:
            next_start = F.coalesce(F.get(mentions, i + 1)["start"], mention["end"])
            is_apart = (reached[i] <= mention["start"]) & (mention["end"] <= next_start)
            return (mention["rank"] < _CANDIDATE_RANK) | is_apart

        return F.filter(mentions, is_free)

    return let(running_maxima(mentions["end"]), keep)


def _placeholder(span: Column) -> Column:
    return F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
