"""Queries that validate and flatten archive lines, one event kind at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake import schemas
from eventlake.operators import events
from eventlake.operators.flatten import flatten
from eventlake.sources.dataset import Dataset


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per invalid line, with its reject reason."""
    _, rejects = events.validate_events(Dataset(spark, data_dir).archive_lines())
    return rejects.drop("line")


def event_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the envelope and source file of every valid event."""
    return events.event_envelopes(
        events.valid_events(Dataset(spark, data_dir).archive_lines())
    )


def push_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per push."""
    return flatten(Dataset(spark, data_dir).archive_lines(), schemas.PUSH)


def push_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per commit listed in a push."""
    return flatten(Dataset(spark, data_dir).archive_lines(), schemas.COMMIT)


def watch_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return watch (star) events with their actor, repository and timestamp."""
    return flatten(Dataset(spark, data_dir).archive_lines(), schemas.WATCH)


def issue_comment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return comment events with their issue and the issue's author."""
    return flatten(Dataset(spark, data_dir).archive_lines(), schemas.ISSUE_COMMENT)


def pull_request_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pull request events with the base and head repositories, if they still exist."""
    return flatten(Dataset(spark, data_dir).archive_lines(), schemas.PULL_REQUEST)


def issue_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return issue events with their labels as a single string."""
    return flatten(Dataset(spark, data_dir).archive_lines(), schemas.ISSUE)


def fork_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fork events with each fork's name and owner."""
    return flatten(Dataset(spark, data_dir).archive_lines(), schemas.FORK)


def create_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return creation events for repositories, branches and tags."""
    return flatten(Dataset(spark, data_dir).archive_lines(), schemas.CREATE)
