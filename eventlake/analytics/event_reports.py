"""Reports computed directly from archive lines. Each parses only the relevant lines, once.

Latest records are selected with an aggregate rather than a window, so partial aggregation reduces
hot keys before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.text import ascii_lower
from eventlake.operators.events import event_time, valid_events
from eventlake.schemas import (
    COMMIT,
    FORK,
    ISSUE,
    ISSUE_COMMENT,
    PULL_REQUEST,
    PUSH,
    WATCH,
)

_ACTIVITY_COLUMNS = {
    "pushes": PUSH.event_type,
    "watches": WATCH.event_type,
    "issue_comments": ISSUE_COMMENT.event_type,
    "pull_request_events": PULL_REQUEST.event_type,
    "issue_events": ISSUE.event_type,
    "forks": FORK.event_type,
}


def repo_activity(lines: DataFrame) -> DataFrame:
    """Count events of each converted type, listed commits and distinct actors per ``repo_id``."""
    num_commits = F.size("event.payload.commits")
    events = valid_events(lines, *_ACTIVITY_COLUMNS.values()).select(
        "event.type",
        F.col("event.repo.id").alias("repo_id"),
        F.col("event.actor.id").alias("actor_id"),
        F.when(F.col("event.type") == COMMIT.event_type, num_commits)
        .otherwise(0)
        .alias("commits"),
    )
    type_counts = [
        F.count_if(F.col("type") == t).alias(name)
        for name, t in _ACTIVITY_COLUMNS.items()
    ]
    return (
        events.filter(F.col("repo_id").isNotNull())
        .groupBy("repo_id")
        .agg(
            *type_counts,
            F.sum("commits").alias("commits"),
            F.count_distinct("actor_id").alias("actors"),
        )
    )


def issue_latest_state(lines: DataFrame) -> DataFrame:
    """Return each issue's latest state and label list, comment count and first comment time."""
    is_issue_event = F.col("event.type") == ISSUE.event_type
    issue_state = F.struct(
        F.col("time").alias("changed_at"),
        "line_id",
        F.col("event.repo.id").alias("repo_id"),
        F.col("event.payload.issue.state").alias("state"),
        F.col("event.payload.issue.labels.name").alias("labels"),
    )
    events = (
        valid_events(lines, ISSUE.event_type, ISSUE_COMMENT.event_type)
        .withColumns(
            {"issue_id": F.col("event.payload.issue.id"), "time": event_time()}
        )
        .dropna(subset=["issue_id", "time"])
        .select(
            "issue_id",
            F.when(is_issue_event, issue_state).alias("change"),
            F.when(~is_issue_event, F.col("event.payload.comment.id")).alias(
                "comment_id"
            ),
            F.when(~is_issue_event, F.col("time")).alias("commented_at"),
        )
    )
    issues = events.groupBy("issue_id").agg(
        F.max("change").alias("latest"),
        F.count_distinct("comment_id").alias("comments"),
        F.min("commented_at").alias("first_comment_at"),
    )
    return issues.filter(F.col("latest").isNotNull()).select(
        "issue_id",
        "latest.repo_id",
        "latest.state",
        "latest.changed_at",
        "latest.labels",
        "comments",
        "first_comment_at",
    )


def pull_request_field(path: str) -> Column:
    """Return the nested field at ``path`` in the parsed event's pull request payload."""
    return F.col(f"event.payload.pull_request.{path}")


def classify_pull_origin() -> Column:
    """Classify a pull request as ``same_repo``, ``fork``, or ``unknown`` if a repo is missing."""
    is_same_repo = pull_request_field("base.repo.full_name") == pull_request_field(
        "head.repo.full_name"
    )
    return (
        F.when(is_same_repo, "same_repo")
        .when(~is_same_repo, "fork")
        .otherwise("unknown")
    )


def pull_merge_rate_by_license(lines: DataFrame) -> DataFrame:
    """Compute the merge rate of pull requests whose latest action is ``closed``.

    Returns one row per base repository ``license`` and pull request ``origin``.
    """
    events = valid_events(lines, PULL_REQUEST.event_type).select(
        F.col("event.repo.id").alias("repo_id"),
        pull_request_field("number").alias("number"),
        event_time().alias("time"),
        "line_id",
        (F.col("event.payload.action") == "closed").alias("closed"),
        pull_request_field("merged").alias("merged"),
        F.coalesce(pull_request_field("base.repo.license.key"), F.lit("")).alias(
            "license"
        ),
        classify_pull_origin().alias("origin"),
    )
    state = F.struct("time", "line_id", "closed", "merged", "license", "origin")
    pull_requests = (
        events.dropna(subset=["repo_id", "number", "time"])
        .groupBy("repo_id", "number")
        .agg(F.max(state).alias("latest"))
        .select("latest.*")
    )
    counts = (
        pull_requests.filter("closed")
        .groupBy("license", "origin")
        .agg(
            F.count("*").alias("closed_count"),
            F.count_if("merged").alias("merged_count"),
        )
    )
    return counts.withColumn(
        "merge_rate", F.col("merged_count") / F.col("closed_count")
    )


def commit_email_domains(lines: DataFrame) -> DataFrame:
    """Return exact distinct counts of commits, author emails and repositories per email domain."""
    commits = (
        valid_events(lines, COMMIT.event_type)
        .select(
            F.col("event.repo.id").alias("repo_id"), F.inline("event.payload.commits")
        )
        .select("repo_id", "sha", ascii_lower(F.col("author.email")).alias("address"))
    )
    domain = F.when(
        F.col("address").contains("@"), F.substring_index("address", "@", -1)
    )
    return commits.groupBy(domain.otherwise("").alias("domain")).agg(
        F.count_distinct("sha").alias("commits"),
        F.count_distinct("address").alias("authors"),
        F.count_distinct("repo_id").alias("repos"),
    )
