"""Naive pure-Python reference implementations of the library's logic, used as test oracles."""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterable
from datetime import datetime, timezone

from eventlake import schemas

_SCALAR_TYPES = {
    schemas.STRING: str,
    schemas.DIGITS: str,
    schemas.INTEGER: int,
    schemas.BOOLEAN: bool,
}
_INT64_RANGE = range(-(2**63), 2**63)
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?"


def get_reject_reason(line: str) -> str | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        document = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return "bad_json"
    if not isinstance(document, dict):
        return "bad_json"
    if not _matches_schema(document, schemas.ENVELOPE_SHAPE):
        return "bad_envelope"
    if not _matches_schema(
        document["payload"], schemas.PAYLOAD_SHAPES.get(document["type"], {})
    ):
        return "bad_payload"
    return None


def typed_push(line: str) -> tuple | str:
    """Parse a flat push record into its ten typed values, or return the reject reason."""
    fields = [
        f[1:-1] if len(f) > 1 and f[0] == f[-1] == '"' else f for f in line.split(",")
    ]
    if len(fields) != 10 or any('"' in field for field in fields):
        return "bad_fields"
    for index in (0, 1, 3, 8, 9):
        if (
            not re.fullmatch("-?[0-9]+", fields[index])
            or int(fields[index]) not in _INT64_RANGE
        ):
            return "bad_number"
        fields[index] = int(fields[index])
    try:
        timestamp = datetime.fromisoformat(
            re.fullmatch(_TIMESTAMP_PATTERN, fields[5], re.ASCII)[0]
        )
    except (TypeError, ValueError):
        return "bad_time"
    fields[5] = (
        timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
    )
    if not all(re.fullmatch("[0-9a-fA-F]{40}", field) for field in fields[6:8]):
        return "bad_hash"
    fields[6:8] = map(bytes.fromhex, fields[6:8])
    return tuple(fields)


def summarize_response(url: str, http_status: int | None, body: bytes | None) -> tuple:
    """Return a response's ``url``, status, and counts of lines, invalid lines and pushes."""
    if http_status != 200:
        return url, "http_error", 0, 0, 0
    try:
        text = (_gunzip(body) if url.lower().endswith(".gz") else bytes(body)).decode()
    except (TypeError, ValueError, zlib.error):
        return url, "bad_body", 0, 0, 0
    lines = text.removesuffix("\n").split("\n") if text else []
    valid_events = [
        json.loads(line) for line in lines if get_reject_reason(line) is None
    ]
    push_count = sum(event["type"] == "PushEvent" for event in valid_events)
    return url, "ok", len(lines), len(lines) - len(valid_events), push_count


def walk_to_root(node, parents: dict) -> tuple:
    """Return ``(node, root, depth)``; root and depth are ``None`` if the path has a cycle."""
    visited, current = set(), node
    while parents.get(current) is not None:
        if current in visited:
            return node, None, None
        visited.add(current)
        current = parents[current]
    return node, current, len(visited)


def find_connected_components(edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components: dict = {}
    for edge in edges:
        smaller, larger = sorted(
            (components.setdefault(node, {node}) for node in edge), key=len
        )
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    min_nodes = {
        id(component): min(component)
        for component in {id(c): c for c in components.values()}.values()
    }
    return {node: min_nodes[id(component)] for node, component in components.items()}


def _matches_schema(value, schema) -> bool:
    if isinstance(schema, list):
        return isinstance(value, list) and all(
            _matches_schema(item, schema[0]) for item in value
        )
    if isinstance(schema, dict):
        return isinstance(value, dict) and all(
            _has_valid_field(value, *field) for field in schema.items()
        )
    if schema == schemas.OPEN_OBJECT:
        return isinstance(value, dict)
    if type(value) is int and value not in _INT64_RANGE:
        return False
    return value is None or type(value) is _SCALAR_TYPES[schema]


def _has_valid_field(parent: dict, key: str, schema) -> bool:
    if key.endswith("?"):
        return parent.get(key[:-1]) is None or _matches_schema(parent[key[:-1]], schema)
    return key in parent and _matches_schema(parent[key], schema)


def _gunzip(body: bytes) -> bytes:
    decompressor = zlib.decompressobj(31)
    data = decompressor.decompress(body)
    if not decompressor.eof:
        raise ValueError("cut off")
    return data + (
        _gunzip(decompressor.unused_data) if decompressor.unused_data else b""
    )
