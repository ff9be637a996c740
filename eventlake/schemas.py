"""Schemas for raw JSON events and the flat tables derived from them."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql.types import (
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# JSON schema notation. A dict is an object, a one-element list is an array of that element type,
# and a key ending in "?" may be missing or null. Scalars are nullable; unlisted keys are ignored.
STRING = "STRING"
INTEGER = "BIGINT"
BOOLEAN = "BOOLEAN"
DIGITS = "DIGITS"  # any string, usually numeric
OPEN_OBJECT = "OPEN_OBJECT"  # any object, with all of its keys preserved

ENVELOPE_SHAPE = {
    "id": DIGITS,
    "type": STRING,
    "actor": {"id": INTEGER, "login": STRING},
    "repo": {"id": INTEGER, "name": STRING},
    "created_at": STRING,
    "payload": {},
}

_ISSUE_SHAPE = {
    "id": INTEGER,
    "number": INTEGER,
    "html_url": STRING,
    "title": STRING,
    "state": STRING,
    "created_at": STRING,
}

_BRANCH_SHAPE = {
    "repo?": {
        "full_name?": STRING,
        "owner?": OPEN_OBJECT,
        "license?": {"key?": STRING},
        "forks?": INTEGER,
    }
}

PAYLOAD_SHAPES = {
    "PushEvent": {
        "head": STRING,
        "before": STRING,
        "size": INTEGER,
        "distinct_size": INTEGER,
        "commits": [{"sha": STRING, "author": {"name": STRING, "email": STRING}}],
    },
    "IssueCommentEvent": {
        "action": STRING,
        "issue": {**_ISSUE_SHAPE, "user": {"login": STRING, "id": INTEGER}},
        "comment": {"id": INTEGER, "body": STRING},
    },
    "IssuesEvent": {
        "action": STRING,
        "issue": {
            **_ISSUE_SHAPE,
            "updated_at": STRING,
            "user": {"login": STRING},
            "labels": [{"name": STRING}],
        },
    },
    "PullRequestEvent": {
        "action": STRING,
        "pull_request": {
            "number": INTEGER,
            "url": STRING,
            "title": STRING,
            "state": STRING,
            "body": STRING,
            "merged": BOOLEAN,
            "comments": INTEGER,
            "commits": INTEGER,
            "base": _BRANCH_SHAPE,
            "head": _BRANCH_SHAPE,
        },
    },
    "ForkEvent": {"forkee": {"name": STRING, "owner": {"login": STRING}}},
    "CreateEvent": {
        "ref_type?": STRING,
        "ref?": STRING,
        "master_branch?": STRING,
        "description?": STRING,
        "pusher_type?": STRING,
    },
}


class FieldType(Enum):
    """Logical type of a flat column, which determines how it is flattened, written and loaded."""

    TEXT = auto()
    ID = auto()  # a numeric id encoded as a JSON string
    TIME = auto()
    HASH = auto()
    NUMBER = auto()
    COUNT = auto()  # a number that defaults to 0 when missing
    FLAG = auto()
    OBJECT = auto()  # a JSON object serialized as a string
    LABELS = auto()


_FLAT_TYPES = {
    FieldType.NUMBER: LongType(),
    FieldType.COUNT: LongType(),
    FieldType.FLAG: IntegerType(),
}
_TABLE_TYPES = {
    **_FLAT_TYPES,
    FieldType.ID: LongType(),
    FieldType.TIME: TimestampType(),
    FieldType.HASH: BinaryType(),
}


@dataclass(frozen=True)
class Field:
    """A flat column and the dotted JSON path it is extracted from."""

    name: str
    path: str
    form: FieldType = FieldType.TEXT

    @property
    def flat_type(self) -> DataType:
        return _FLAT_TYPES.get(self.form, StringType())

    @property
    def table_type(self) -> DataType:
        return _TABLE_TYPES.get(self.form, StringType())


ENVELOPE_FIELDS = (
    Field("id", "id", FieldType.ID),
    Field("actor_id", "actor.id", FieldType.NUMBER),
    Field("actor_login", "actor.login"),
    Field("repo_id", "repo.id", FieldType.NUMBER),
    Field("repo_name", "repo.name"),
    Field("created_at", "created_at", FieldType.TIME),
)


@dataclass(frozen=True)
class Kind:
    """A flat table definition: the six envelope columns followed by ``details``.

    If ``each`` is set, the array at that path is exploded into one row per element, and the
    ``details`` paths are relative to the element.
    """

    name: str
    event_type: str
    details: tuple[Field, ...] = ()
    each: str | None = None

    @property
    def fields(self) -> tuple[Field, ...]:
        return ENVELOPE_FIELDS + self.details

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def file_suffix(self) -> str:
        return f"{self.name}.csv.gz"

    @property
    def flat_schema(self) -> StructType:
        """Schema after conversion: ids, timestamps and hashes are still unvalidated strings."""
        return StructType([StructField(f.name, f.flat_type) for f in self.fields])

    @property
    def table_schema(self) -> StructType:
        """Schema after loading: 64-bit ids, timestamps and 20-byte hashes."""
        return StructType([StructField(f.name, f.table_type) for f in self.fields])


_ISSUE_FIELDS = (
    Field("action", "payload.action"),
    Field("issue_id", "payload.issue.id", FieldType.NUMBER),
    Field("issue_number", "payload.issue.number", FieldType.NUMBER),
    Field("issue_url", "payload.issue.html_url"),
    Field("issue_title", "payload.issue.title"),
    Field("issue_state", "payload.issue.state"),
    Field("issue_created_at", "payload.issue.created_at", FieldType.TIME),
)

PUSH = Kind(
    "pushevent",
    "PushEvent",
    (
        Field("head", "payload.head", FieldType.HASH),
        Field("before", "payload.before", FieldType.HASH),
        Field("size", "payload.size", FieldType.NUMBER),
        Field("distinct_size", "payload.distinct_size", FieldType.NUMBER),
    ),
)
COMMIT = Kind(
    "push_commit",
    "PushEvent",
    (
        Field("author_name", "author.name"),
        Field("author_email", "author.email"),
        Field("sha", "sha"),
    ),
    each="payload.commits",
)
WATCH = Kind("watchevent", "WatchEvent")
ISSUE_COMMENT = Kind(
    "issuecommentevent",
    "IssueCommentEvent",
    (
        *_ISSUE_FIELDS,
        Field("issue_user_login", "payload.issue.user.login"),
        Field("issue_user_id", "payload.issue.user.id", FieldType.NUMBER),
        Field("comment_id", "payload.comment.id", FieldType.NUMBER),
        Field("comment_body", "payload.comment.body"),
    ),
)
PULL_REQUEST = Kind(
    "pullrequestevent",
    "PullRequestEvent",
    (
        Field("number", "payload.pull_request.number", FieldType.NUMBER),
        Field("action", "payload.action"),
        Field("url", "payload.pull_request.url"),
        Field("title", "payload.pull_request.title"),
        Field("state", "payload.pull_request.state"),
        Field("body", "payload.pull_request.body"),
        Field("merged", "payload.pull_request.merged", FieldType.FLAG),
        Field("comments", "payload.pull_request.comments", FieldType.NUMBER),
        Field("commits", "payload.pull_request.commits", FieldType.NUMBER),
        Field("base_repo", "payload.pull_request.base.repo.full_name"),
        Field("head_repo", "payload.pull_request.head.repo.full_name"),
        Field("base_owner", "payload.pull_request.base.repo.owner", FieldType.OBJECT),
        Field("head_owner", "payload.pull_request.head.repo.owner", FieldType.OBJECT),
        Field("base_license", "payload.pull_request.base.repo.license.key"),
        Field("head_license", "payload.pull_request.head.repo.license.key"),
        Field("base_forks", "payload.pull_request.base.repo.forks", FieldType.COUNT),
        Field("head_forks", "payload.pull_request.head.repo.forks", FieldType.COUNT),
    ),
)
ISSUE = Kind(
    "issuesevent",
    "IssuesEvent",
    (
        *_ISSUE_FIELDS,
        Field("issue_updated_at", "payload.issue.updated_at", FieldType.TIME),
        Field("issue_user_login", "payload.issue.user.login"),
        Field("labels", "payload.issue.labels", FieldType.LABELS),
    ),
)
FORK = Kind(
    "forkevent",
    "ForkEvent",
    (
        Field("fork_name", "payload.forkee.name"),
        Field("fork_owner_login", "payload.forkee.owner.login"),
    ),
)
CREATE = Kind(
    "createevent",
    "CreateEvent",
    (
        Field("ref_type", "payload.ref_type"),
        Field("ref", "payload.ref"),
        Field("master_branch", "payload.master_branch"),
        Field("description", "payload.description"),
        Field("pusher_type", "payload.pusher_type"),
    ),
)

DEFAULT_KINDS = (PUSH, COMMIT, WATCH, ISSUE_COMMENT, PULL_REQUEST, ISSUE, FORK)
KINDS = {kind.name: kind for kind in (*DEFAULT_KINDS, CREATE)}
