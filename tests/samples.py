"""Test data builders. All names, addresses and malformed lines here are synthetic."""

from __future__ import annotations

import copy
import gzip
import hashlib
import json
import random
from collections.abc import Iterable, Iterator
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from eventlake.schemas import PAYLOAD_SHAPES
from tests.support import utc

TIME = pa.timestamp("us", "UTC")
ARROW_SCHEMAS = {
    "push": {
        "id": pa.int64(),
        "actor_id": pa.int64(),
        "actor_login": pa.string(),
        "repo_id": pa.int64(),
        "repo_name": pa.string(),
        "created_at": TIME,
        "head": pa.binary(),
        "before": pa.binary(),
        "size": pa.int64(),
        "distinct_size": pa.int64(),
    },
    "archive_lines": {
        "line_id": pa.int64(),
        "file_name": pa.string(),
        "line": pa.string(),
    },
    "rough_lines": {
        "line_id": pa.int64(),
        "file_name": pa.string(),
        "line": pa.string(),
    },
    "archive_files": {"file_name": pa.string(), "modified_at": TIME},
    "archive_replies": {
        "reply_id": pa.int64(),
        "fetched_at": TIME,
        "url": pa.string(),
        "http_status": pa.int32(),
        "body": pa.binary(),
    },
    "flat_lines": {
        "line_id": pa.int64(),
        "file_path": pa.string(),
        "line": pa.string(),
    },
    "push_feed": {"line_id": pa.int64(), "received_at": TIME, "line": pa.string()},
}

MISSING = object()
SPECIAL_CHARS_TEXT = " a\\b\"c,d;e'f\tg\0h\ri\nj é\u2028😀 "
REPO_NAMES = [
    "zuvreliq/drakoth",
    "zuvreliq",
    "zuvreliq/a/b",
    "Zuvreliq/x",
    "/",
    "",
    " é/😀 ",
    "～/z",
]
TIMESTAMP_STRINGS = [
    "2018-09-19 10:00:00",
    "2018-10-01T03:00:00+05:30",
    "2018-09-30T23:59:59-18:00",
    "2018-09-19T10:00:00+18:01",
    "2018-03-11 02:30:00",
    "2018-02-30T10:00:00Z",
    "2018-09-19T24:00:00Z",
    "2018-09-19T10:00:60Z",
    "2018-09-19T10:00:00.5Z",
    "2018-09-19\t10:00:00",
    "2018/09/19 10:00:00",
    " 2018-09-19T10:00:00Z",
    "1969-12-31T23:59:59Z",
    "",
]


def digest(seed: object) -> bytes:
    return hashlib.sha1(str(seed).encode()).digest()


def make_event(event_type: str, **changes) -> dict:
    """Build a valid event. ``payload__size=3`` sets ``payload.size``; ``MISSING`` removes a key."""
    issue = {
        "id": 70,
        "number": 7,
        "html_url": "https://code.example/ann/tools/issues/7",
        "title": "Broken",
        "state": "open",
        "created_at": "2018-09-01T08:00:00Z",
        "updated_at": "2018-09-02T08:00:00Z",
        "user": {"login": "bob", "id": 2},
        "labels": [{"name": "a;b"}, {"name": "c"}],
    }
    repo = {
        "full_name": "ann/tools",
        "owner": {"login": "ann"},
        "license": {"key": "open"},
        "forks": 3,
    }
    comment = {"id": 9, "body": "Hi"}
    payloads = {
        "PushEvent": {
            "head": digest("head").hex(),
            "before": digest("before").hex(),
            "size": 2,
            "distinct_size": 1,
            "commits": [
                {
                    "sha": digest(n).hex(),
                    "author": {"name": "Ann", "email": "Ann@Mail.example"},
                }
                for n in range(2)
            ],
        },
        "IssuesEvent": {"action": "opened", "issue": issue},
        "IssueCommentEvent": {"action": "created", "issue": issue, "comment": comment},
        "PullRequestEvent": {
            "action": "closed",
            "pull_request": {
                "number": 8,
                "url": "https://api.code.example/ann/tools/pulls/8",
                "title": "Fix",
                "state": "closed",
                "body": "Please",
                "merged": True,
                "comments": 0,
                "commits": 1,
                "base": {"repo": repo},
                "head": {"repo": copy.deepcopy(repo)},
            },
        },
        "ForkEvent": {"forkee": {"name": "tools", "owner": {"login": "bob"}}},
        "CreateEvent": {
            "ref_type": "tag",
            "ref": "v1",
            "master_branch": "trunk",
            "description": "Tools",
            "pusher_type": "user",
        },
    }
    event = {
        "id": "101",
        "type": event_type,
        "actor": {"id": 1, "login": "ann"},
        "repo": {"id": 5, "name": "ann/tools"},
        "created_at": "2018-09-19T10:00:00Z",
        "payload": payloads.get(event_type, {}),
    }
    for path, value in changes.items():
        event = replace_at_path(event, path.split("__"), value)
    return event


def event_line(event_type: str, **changes) -> str:
    return json.dumps(make_event(event_type, **changes))


def replace_at_path(document, path: list, value):
    """Return a copy of a JSON document with the value at ``path`` replaced or removed."""
    document = copy.deepcopy(document)
    parent = document
    for key in path[:-1]:
        parent = parent[key]
    if value is MISSING:
        del parent[path[-1]]
    else:
        parent[path[-1]] = value
    return document


def generate_mutated_lines() -> Iterator[str]:
    """Yield each event type with one field at a time removed or replaced by each JSON type."""

    def iter_paths(value, prefix=()):
        children = value.items() if isinstance(value, dict) else enumerate(value)
        for key, child in children:
            yield [*prefix, key]
            if isinstance(child, dict | list):
                yield from iter_paths(child, (*prefix, key))

    strings = ["", "7", "{}", SPECIAL_CHARS_TEXT]
    numbers = [0, -(2**63), 2**63, 1.5]
    replacements = [MISSING, None, *strings, *numbers, False, {}, []]
    for event_type in (*PAYLOAD_SHAPES, "WatchEvent", "OtherEvent"):
        event = make_event(event_type)
        for path in iter_paths(event):
            for value in replacements:
                yield json.dumps(
                    replace_at_path(event, path, value), ensure_ascii=False
                )


def make_edge_case_lines() -> list[str]:
    """Build malformed or non-object JSON lines, and valid events that cover parser edge cases."""
    push = event_line("PushEvent")
    watch = event_line("WatchEvent")
    return [
        *["", " ", "null", "17", '"text"', "[]", "{}", "timed out", f"[{watch}]"],
        *[push[:-1], push[:60], push + " x", push + push, f"{push},{push}", push + "]"],
        *[
            push + ',{"":"1"}]}',
            push + ',"x":1',
            "\ufeff" + push,
            push.replace('"', "'"),
        ],
        *[push.replace("ann", "a\tn"), push.replace('"size": 2', '"size": 02')],
        *[push.replace('"size": 2', '"size": 2e0'), push.replace('"ann"', "1e99")],
        *[push.replace('"actor"', '"Actor"'), push.replace("PushEvent", "pushevent")],
        *[f" \t{push} ", push.replace("PushEvent", "Push\\u0045vent")],
        push.replace('"head"', '"he\\u0061d"'),
        event_line(
            "WatchEvent", payload={"commits": 5, "issue": [], "size": "x", "forkee": 1}
        ),
        event_line(
            "PushEvent",
            payload__issue="none",
            payload__pull_request=[{}],
            fault=1,
            pair=2,
        ),
        event_line(
            "PushEvent", payload__size=70_000, payload__head=digest(1).hex().upper()
        ),
        event_line("PushEvent", payload__before="0" * 40, payload__head="1" * 40),
        event_line("IssueCommentEvent", payload__comment__body="long, " * 30_000),
        event_line(
            "IssuesEvent", payload__issue__labels=[{"name": None}, {"name": ";"}] * 2
        ),
        event_line(
            "PullRequestEvent",
            payload__pull_request__base__repo__owner={"a": 'x,"y"\t'},
        ),
        *[event_line("PushEvent", created_at=text) for text in TIMESTAMP_STRINGS],
    ]


def corrupt_lines(lines: Iterable[str], count: int, seed: int = 0) -> list[str]:
    """Sample lines and apply one or two random deletions, replacements or insertions to each."""
    rng, lines = random.Random(seed), list(lines)
    fragments = [*'{}[]",:\\ \t\0-+.0129eEtTZuaF/é😀', "", "", "null", '""', "\\u0041"]

    def mutate(line: str) -> str:
        position = rng.randrange(len(line) + 1)
        return (
            line[:position]
            + rng.choice(fragments)
            + line[position + rng.randrange(2) :]
        )

    mutated_lines = (mutate(rng.choice(lines)) for _ in range(count))
    return [mutate(line) if rng.random() < 0.3 else line for line in mutated_lines]


def make_push_row(number: int, **changes) -> dict:
    """Build a typed push row. ``created_at`` may be passed as a string."""
    row = {
        "id": number,
        "actor_id": 1,
        "actor_login": "ann",
        "repo_id": 5,
        "repo_name": "ann/tools",
        "created_at": "2015-06-01T09:30:00",
        "head": digest(number),
        "before": digest(number - 1),
        "size": 2,
        "distinct_size": 1,
        **changes,
    }
    if isinstance(row["created_at"], str):
        row["created_at"] = utc(row["created_at"])
    return row


def push_line(number: int, quoted: bool = True, **changes) -> str:
    """Build a push CSV line. ``changes`` overrides fields with raw, unescaped values."""
    row = {**make_push_row(number), "created_at": "2015-06-01T09:30:00Z", **changes}
    unquoted_columns = ("actor_id", "repo_id", "size", "distinct_size")
    fields = {k: v.hex() if isinstance(v, bytes) else str(v) for k, v in row.items()}
    return ",".join(
        f'"{v}"' if quoted and k not in unquoted_columns else v
        for k, v in fields.items()
    )


def make_issue_line(number: int, updated_at: str = "2016-01-02 00:00:00") -> str:
    envelope = f'"{number}",1,"ann",5,"ann/tools","2016-01-02T00:00:00Z"'
    timestamps = f'"2016-01-01T00:00:00Z","{updated_at}"'
    return f'{envelope},"opened",70,7,"u"," t ","open",{timestamps},"bob",""'


def make_edge_case_push_lines() -> list[str]:
    """Build valid and invalid push CSV lines at the boundaries of each validation rule."""
    valid = push_line(1)
    numbers = [
        "",
        '""',
        "-0",
        "007",
        "+1",
        " 1",
        "1.0",
        "1e3",
        "٣",
        2**63 - 1,
        2**63,
        -(2**63),
    ]
    return [
        *[
            "",
            valid[:40],
            valid + ",",
            valid + ",1",
            "," * 9,
            ",".join(ARROW_SCHEMAS["push"]),
        ],
        *[push_line(2, size=text) for text in numbers],
        push_line(3, size="", distinct_size=""),
        push_line(3, size="", head="x"),
        *[
            push_line(4, False, actor_login=text)
            for text in ("", " ", '"', '"a', 'a"b', '"""')
        ],
        *[
            push_line(5, head=text)
            for text in ("abc", "z" * 40, "A" * 40, "a" * 41, "")
        ],
        *[push_line(6, created_at=text) for text in TIMESTAMP_STRINGS],
    ]


def make_table_df(spark: SparkSession, table_name: str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from dicts or tuples using the named dataset table's schema."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows))


def make_archive_df(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    rows = [
        (line_id, "2018-09-19-0.json.gz", line) for line_id, line in enumerate(lines)
    ]
    return make_table_df(spark, "archive_lines", rows)


def write_lines(path: Path, lines: Iterable[str], end: str = "\n") -> Path:
    """Write a text file, gzipped if named ``*.gz``. ``"\\udce9"`` writes the raw byte 0xE9."""
    path.parent.mkdir(parents=True, exist_ok=True)
    body = "".join(line + end for line in lines).encode(errors="surrogateescape")
    path.write_bytes(gzip.compress(body) if path.name.lower().endswith(".gz") else body)
    return path


def write_daily_archives(
    output_dir: Path, day: str, lines: list[str], hours: Iterable[int] = range(24)
) -> None:
    """Write one day's hourly archives, with all lines in the first file and the rest empty."""
    for index, hour in enumerate(hours):
        write_lines(output_dir / f"{day}-{hour}.json.gz", [] if index else lines)


def write_dataset(output_dir: Path, tables: dict[str, list], num_files: int = 3) -> str:
    """Write each dataset table as ``num_files`` Parquet files. Omitted tables are written empty."""
    for name in ARROW_SCHEMAS:
        (output_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(num_files):
            arrow_table = _to_arrow_table(name, tables.get(name, [])[part::num_files])
            pq.write_table(
                arrow_table, output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(output_dir)


def make_edge_case_tables() -> dict[str, list]:
    """Build small tables with ties, duplicates, nulls, skewed keys, cycles and malformed lines."""
    rng = random.Random(1)
    files, lines = _make_edge_case_archives(rng)
    return {
        "push": make_edge_case_pushes(rng),
        "archive_files": files,
        "archive_lines": _add_row_numbers(lines),
        "rough_lines": _add_row_numbers(
            [(n.replace("2018-09-19", "2015-08-31"), t) for n, t in lines]
        ),
        "archive_replies": _add_row_numbers(_make_edge_case_responses()),
        "flat_lines": _add_row_numbers(_make_edge_case_flat_lines(rng)),
        "push_feed": _add_row_numbers(make_edge_case_feed(rng)),
    }


def make_edge_case_pushes(rng: random.Random) -> list[dict]:
    boundaries = [
        "2015-06-01",
        "2015-09-30T23:59:59.999999",
        "2015-10-01",
        "2016-02-29T23:30",
    ]
    timestamps = [
        *map(utc, boundaries),
        utc("2019-01-01"),
        utc("1969-12-31T23:59:59.5"),
    ]
    timestamps += [
        utc("2015-05-01") + timedelta(hours=rng.randrange(9000)) for _ in range(25)
    ]
    hashes = [bytes(20), b"\xff" * 20, b"\x7f" * 20, *map(digest, range(40))]
    rows = [
        make_push_row(
            rng.randrange(-5, 300),
            actor_id=rng.choice([1, 1, rng.randrange(-3, 40)]),
            actor_login=rng.choice(["zuvreliq", "Zuvreliq", "zuvreliq ", ""]),
            repo_id=rng.choice([5, 5, -(2**63), 2**63 - 1, rng.randrange(30)]),
            repo_name=rng.choice(REPO_NAMES),
            created_at=rng.choice(timestamps),
            head=rng.choice(hashes),
            before=rng.choice(hashes),
            size=rng.choice([None, 0, 1, 70_000]),
            distinct_size=rng.choice([None, 0, 3]),
        )
        for _ in range(500)
    ]
    chain = [
        make_push_row(1000 + n, repo_id=77, actor_id=77, created_at=timestamps[3])
        for n in range(150)
    ]
    rows += (
        chain
        + [make_push_row(6, size=None, distinct_size=None, created_at="2017-01-01")]
        * 325
    )
    rng.shuffle(rows)
    return rows


def make_edge_case_feed(rng: random.Random) -> list[tuple]:
    start, day = utc("2018-09-29"), timedelta(days=1)
    delays = [day, day + timedelta(microseconds=1), 70 * day, -40 * day]
    delays += [timedelta(seconds=2)] * 5
    rows = [(utc("2018-09-19T11:00"), line) for line in make_edge_case_push_lines()]
    for _ in range(400):
        created_at = start + timedelta(
            minutes=30 * rng.randrange(150), seconds=rng.randrange(2)
        )
        fields = {
            "actor_id": rng.choice([1, 1, 2, 3]),
            "repo_id": rng.choice([5, 5, rng.randrange(20)]),
            "repo_name": rng.choice(REPO_NAMES),
            "created_at": created_at.isoformat(),
        }
        push_id = rng.randrange(5)
        for _ in range(rng.choice([1, 1, 3])):
            line = push_line(
                push_id, rng.random() < 0.5, size=rng.choice([1, 1, 2]), **fields
            )
            rows.append((created_at + rng.choice(delays), line))
    rng.shuffle(rows)
    return rows


def _make_edge_case_archives(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    days = [
        "2016-02-29",
        "2018-09-01",
        "2018-09-02",
        "2018-09-03",
        "2018-09-04",
        "2018-09-19",
    ]
    invalid_names = [
        "2018-09-03-07.json.gz",
        "2018-09-19-24.json.gz",
        "2018-09-31-1.json.gz",
        "notes.txt",
    ]
    names = [
        f"{day}-{hour}.json.gz" for day in days for hour in range(24)
    ] + invalid_names
    late_file = "2018-09-02-5.json.gz"
    unlisted_file = "2018-09-03-7.json.gz"
    files = [
        (name, utc("2018-10-01" if name == late_file else "2018-09-20"))
        for name in names
    ]

    corrupt_files = [
        name for name in names if name.startswith("2018-09-19")
    ] + invalid_names
    lines = [
        (rng.choice(corrupt_files), line)
        for line in (*generate_mutated_lines(), *make_edge_case_lines())
    ]
    target_files = [name for name in names if not name.startswith("2018-09-04")]
    for _ in range(60):
        common_fields = {
            "created_at": rng.choice(TIMESTAMP_STRINGS[:4]),
            "repo__id": rng.randrange(3),
        }
        parent_owner, fork_owner = (
            rng.choice("abcdefghijklmnopqrst") for _ in range(2)
        )
        pr_number = rng.randrange(9)
        event_lines = [
            event_line("PushEvent", repo__name=rng.choice(REPO_NAMES), **common_fields),
            event_line(
                "IssuesEvent", payload__issue__id=rng.randrange(9), **common_fields
            ),
            event_line(
                "IssueCommentEvent",
                payload__issue__id=rng.randrange(3, 12),
                **common_fields,
            ),
            event_line(
                "PullRequestEvent",
                payload__pull_request__number=pr_number,
                **common_fields,
            ),
            event_line(
                "ForkEvent",
                repo__name=f"{parent_owner}/tools",
                payload__forkee__owner__login=fork_owner,
                **common_fields,
            ),
        ]
        lines += [(rng.choice(target_files), line) for line in event_lines]
    lines += [(unlisted_file, "cut off"), (unlisted_file, event_line("PushEvent"))]
    return [file for file in files if file[0] != unlisted_file], lines


def _make_edge_case_flat_lines(rng: random.Random) -> list[tuple]:
    rows = [
        (f"edge/{n}/2015-06-01_pushevent.csv.gz", line)
        for n, edge_case_line in enumerate(make_edge_case_push_lines())
        for line in (edge_case_line, push_line(200 + n, size=0))
    ]
    paths = [
        "2015-07-01_pushevent.csv.gz",
        "2018-/2015-07-01_pushevent.csv.gz",
        "2015/2017-01-01_pushevent.csv.gz",
        "2018-12/2018-12-31/2018-12-31_pushevent.csv.gz",
        "2019-01-01_pushevent.csv.gz",
        "2018-13-01_pushevent.csv.gz",
        "latest_pushevent.csv.gz",
        "2018-01-01_PUSHEVENT.CSV.GZ",
        "2018-01-01_pushevent.csv.gz.tmp",
        "2018-01-01_pushevent.csv",
        "2018-01-01_watchevent.csv.gz",
    ]
    timestamps = [
        "2015-06-01 00:00:00",
        "2015-10-01T00:00:00Z",
        "2015-07-01T01:00:00+02:00",
    ]
    for _ in range(200):
        line = push_line(
            rng.randrange(280, 320),
            rng.random() < 0.5,
            actor_login=rng.choice(["zuvreliq", ""]),
            repo_name=rng.choice(REPO_NAMES),
            created_at=rng.choice(timestamps),
        )
        rows += [(rng.choice(paths), line)] * rng.choice([1, 2])
    rows += [("2016-01-02_issuesevent.csv.gz", make_issue_line(n)) for n in (1, 1, 2)]
    rows += [
        ("2016-01-03_issuesevent.csv.gz", make_issue_line(3, text))
        for text in TIMESTAMP_STRINGS[:4]
    ]
    return rows


def _make_edge_case_responses() -> list[tuple]:
    push = event_line("PushEvent").encode()
    text = b"\n".join(
        [push, event_line("GollumEvent").encode(), b"", push + b"\r", b"oops"]
    )
    compressed = gzip.compress(text)
    responses = [
        ("plain.json", 200, text),
        ("plain-empty.json", 200, b""),
        ("plain-blank.json", 200, b"\n"),
        ("plain-packed.json", 200, compressed),
        ("upper.json.GZ", 200, gzip.compress(text + b"\n")),
        ("members.json.gz", 200, gzip.compress(text[:50]) + gzip.compress(text[50:])),
        ("no-lines.json.gz", 200, gzip.compress(b"")),
        ("no-bytes.json.gz", 200, b""),
        ("no-body.json.gz", 200, None),
        ("cut.json.gz", 200, compressed[:-1]),
        ("padded.json.gz", 200, compressed + b"\0\0"),
        ("checksum.json.gz", 200, compressed[:-8] + bytes(4) + compressed[-4:]),
        ("latin.json.gz", 200, gzip.compress(b"caf\xe9\n")),
        ("page.json.gz", 200, b"<html>busy</html>"),
        ("gone.json.gz", 404, compressed),
        ("silent.json.gz", None, compressed),
        ("tied.json.gz", 503, None),
        ("tied.json.gz", 200, compressed),
    ]
    rows = [
        (utc("2019-01-02"), f"https://host.example/{name}", *rest)
        for name, *rest in responses
    ]
    return [
        *rows,
        (utc("2019-01-01"), "https://host.example/gone.json.gz", 200, compressed),
    ]


def _add_row_numbers(rows: list[tuple]) -> list[tuple]:
    return [(number, *row) for number, row in enumerate(rows)]


def _to_arrow_table(table_name: str, rows: Iterable) -> pa.Table:
    columns = ARROW_SCHEMAS[table_name]
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(columns))
