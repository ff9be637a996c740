"""Column expressions for strings, numbers, hashes and repository names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters not allowed in flat file values: backslash, double quote, comma, semicolon,
# single quote, tab, NUL, CR and LF.
UNSAFE_CHARACTERS = r"""[\\",;'\t\x00\r\n]"""

HASH_BYTES = 20
OWNER_MODES = ("last", "first")


def sanitize_text(text: Column) -> Column:
    """Replace each unsafe character with a space and null with an empty string. Does not trim."""
    return F.coalesce(F.regexp_replace(text, UNSAFE_CHARACTERS, " "), F.lit(""))


def join_labels(names: Column) -> Column:
    """Join label names with ``;``, escaping any ``;`` inside a name as ``.,``."""
    escaped = F.transform(names, lambda name: F.replace(name, F.lit(";"), F.lit(".,")))
    return F.array_join(escaped, ";", null_replacement="")


def whole_number(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as a bigint, or return null if invalid."""
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))


def decode_hash(text: Column) -> Column:
    """Decode exactly 40 hex digits to 20 bytes, or return null if invalid."""
    return F.when(F.octet_length(text) == 2 * HASH_BYTES, F.unhex(text))


def hash_text(digest: Column | str) -> Column:
    """Encode a binary hash as lowercase hex."""
    return F.lower(F.hex(digest))


def repo_owner(name: Column, mode: str = "last") -> Column:
    """Extract the owner from ``owner/name``, splitting on the ``last`` or ``first`` slash.

    If there is no slash, mode ``last`` returns an empty string and ``first`` returns the full name.
    """
    if mode not in OWNER_MODES:
        raise ValueError(
            f"unknown owner mode {mode!r}; choose from {', '.join(OWNER_MODES)}"
        )
    if mode == "first":
        return F.substring_index(name, "/", 1)
    return F.left(name, F.length(name) - F.length(base_name(name)) - 1)


def base_name(path: Column | str) -> Column:
    """Return the substring after the last slash, or the full string if there is none."""
    return F.substring_index(path, "/", -1)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
