"""Tests for validating and flattening archive lines.

All input generated here, including deliberately corrupted input, is synthetic test data.
"""

import json

import pytest

from eventlake import schemas
from eventlake.operators.events import InvalidInput, parse_events, validate_events
from eventlake.operators.flatten import DROPPED, REJECTED, flatten, route
from tests.brute_force import get_reject_reason
from tests.samples import (
    MISSING,
    make_archive_df,
    event_line,
    corrupt_lines,
    generate_mutated_lines,
    make_edge_case_lines,
)
from tests.support import assert_same_rows, get_physical_plan

ALL_LINES = [*generate_mutated_lines(), *make_edge_case_lines()]


def make_flat_row(spark, kind, **overrides):
    (row,) = flatten(
        make_archive_df(spark, [event_line(kind.event_type, **overrides)]), kind
    ).collect()
    return row


def test_reject_reasons_match_python_reference(spark):
    # Non-standard JSON extensions that some parsers accept.
    lines = ALL_LINES + [
        event_line("WatchEvent")[:-1] + suffix for suffix in (',"x":NaN}', ",}")
    ]
    lines += corrupt_lines(map(event_line, schemas.PAYLOAD_SHAPES), 10_000)
    reasons = dict(
        parse_events(make_archive_df(spark, lines))
        .select("line_id", "reason")
        .collect()
    )
    assert not [
        line for n, line in enumerate(lines) if reasons[n] != get_reject_reason(line)
    ]
    assert set(reasons.values()) == {None, "bad_json", "bad_envelope", "bad_payload"}


def test_valid_events_and_rejects_cover_every_line(spark):
    valid_df, rejects_df = validate_events(make_archive_df(spark, ALL_LINES))
    rejected_lines = dict(rejects_df.select("line_id", "line").collect())
    valid_ids = [row.line_id for row in valid_df.select("line_id").collect()]
    assert sorted([*valid_ids, *rejected_lines]) == list(range(len(ALL_LINES)))
    assert all(ALL_LINES[line_id] == line for line_id, line in rejected_lines.items())


def test_strict_validation_error_includes_file_name(spark):
    validate_events(make_archive_df(spark, [event_line("OtherEvent")]), strict=True)
    with pytest.raises(InvalidInput, match="2018-09-19-0.json.gz: bad_envelope"):
        lines_df = make_archive_df(
            spark, [event_line("OtherEvent", actor__login=MISSING)]
        )
        validate_events(lines_df, strict=True)


def test_route_matches_flatten_for_each_kind(spark):
    lines_df = make_archive_df(spark, ALL_LINES)
    routed = route(lines_df, list(schemas.KINDS.values())).collect()
    for kind in schemas.KINDS.values():
        columns = ["line_id", *kind.columns]
        kind_rows = [
            [row[name] for name in columns] for row in routed if row.kind == kind.name
        ]
        assert assert_same_rows(kind_rows, flatten(lines_df, kind)) > 0
    non_commit_line_ids = [
        row.line_id for row in routed if row.kind != schemas.COMMIT.name
    ]
    assert sorted(non_commit_line_ids) == list(range(len(ALL_LINES)))


def test_create_events_are_dropped_by_default(spark):
    lines_df = make_archive_df(
        spark, [event_line("CreateEvent"), event_line("OtherEvent"), "{"]
    )
    routed = route(lines_df).orderBy("line_id").select("kind", "line").collect()
    assert routed == [(DROPPED, None), (DROPPED, None), (REJECTED, "{")]


def test_push_without_commits_produces_only_push_row(spark):
    lines_df = make_archive_df(spark, [event_line("PushEvent", payload__commits=[])])
    assert [row.kind for row in route(lines_df).collect()] == ["pushevent"]
    assert flatten(lines_df, schemas.COMMIT).count() == 0


def test_sanitization_replaces_label_separator(spark):
    assert make_flat_row(spark, schemas.ISSUE).labels == "a. b c"
    assert make_flat_row(spark, schemas.ISSUE, payload__issue__labels=[]).labels == ""


def test_comment_includes_issue_author_and_preserves_long_body(spark):
    row = make_flat_row(
        spark, schemas.ISSUE_COMMENT, payload__comment__body="x," * 100_000
    )
    assert (row.actor_login, row.issue_user_login) == ("ann", "bob")
    assert row.comment_body == "x " * 100_000


def test_pull_request_from_deleted_fork(spark):
    owner = {"login": 'a,"b"', "id": 2**62, "extra": [None, True]}
    row = make_flat_row(
        spark,
        schemas.PULL_REQUEST,
        payload__pull_request__head__repo=None,
        payload__pull_request__body=None,
        payload__pull_request__comments=None,
        payload__pull_request__base__repo__owner=owner,
    )
    assert (row.head_repo, row.head_owner, row.head_license, row.head_forks) == (
        "",
        "",
        "",
        0,
    )
    assert (row.body, row.comments, row.merged) == ("", None, 1)
    assert json.loads(row.base_owner) == owner


def test_lines_are_parsed_once_without_shuffle_or_python_udfs(spark, awkward_dir):
    lines_df = spark.read.parquet(f"{awkward_dir}/archive_lines.parquet")
    for df in (
        route(lines_df).filter("kind <> 'dropped'"),
        flatten(lines_df, schemas.COMMIT),
    ):
        plan = get_physical_plan(df.filter("repo_id > 0"))
        assert plan.count("from_json") == 1
        assert "Exchange" not in plan and "Python" not in plan


def test_very_long_strings_are_not_truncated(spark):
    body = "x" * 21_000_000
    lines = [
        event_line("IssueCommentEvent", payload__comment__body=body),
        event_line(
            "IssueCommentEvent",
            payload__comment__body=body,
            payload__commits=5,
            id=None,
        ),
        event_line("IssueCommentEvent", payload__comment__body=body, payload__action=1),
        event_line("IssueCommentEvent", payload__comment__body=body)[:-9],
    ]
    parsed_df = parse_events(make_archive_df(spark, lines)).selectExpr(
        "line_id", "reason", "if(reason IS NULL, length(event.payload.comment.body), 0)"
    )
    expected = [
        (None, len(body)),
        (None, len(body)),
        ("bad_payload", 0),
        ("bad_json", 0),
    ]
    assert_same_rows(
        parsed_df, [(line_id, *row) for line_id, row in enumerate(expected)]
    )


def test_owner_json_preserves_numeric_precision(spark):
    owner_json = '{"n":' + "123456" * 7 + ',"far":[1e400,-0.10],"text":"1.5, \\"2\\""}'
    line = event_line("PullRequestEvent", payload__pull_request__base__repo__owner="@")
    lines_df = make_archive_df(spark, [line.replace('"@"', owner_json)])
    row = flatten(lines_df, schemas.PULL_REQUEST).first()
    assert (row.base_owner, row.head_owner) == (owner_json, '{"login":"ann"}')
