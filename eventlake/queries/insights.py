"""Queries for reports, approximate aggregates, graph analysis and ML models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from eventlake.analytics import (
    audits,
    event_reports,
    history,
    networks,
    push_reports,
    sketches,
)
from eventlake.models import hours, merges, suggestions, volume
from eventlake.session import scratch_path
from eventlake.sources.dataset import Dataset
from eventlake.storage.table import Table


def top_repos_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top five repositories by pushes, with their previous month's count."""
    return push_reports.top_repos_by_month(Dataset(spark, data_dir).push())


def owner_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each owner's pushes, commits, repositories and actors, by year and in total."""
    return push_reports.owner_rollup(Dataset(spark, data_dir).push())


def actor_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort retention: the number of actors who push in each month after their first."""
    return push_reports.actor_cohorts(Dataset(spark, data_dir).push())


def repo_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each repository's activity across all event kinds."""
    return event_reports.repo_activity(Dataset(spark, data_dir).archive_lines())


def issue_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each issue's current state, labels and comments."""
    return event_reports.issue_latest_state(Dataset(spark, data_dir).archive_lines())


def pull_merge_rate_by_license(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the merge rate of closed pull requests by license and origin."""
    return event_reports.pull_merge_rate_by_license(
        Dataset(spark, data_dir).archive_lines()
    )


def commit_email_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count commits, authors and repositories per email domain."""
    return event_reports.commit_email_domains(Dataset(spark, data_dir).archive_lines())


def feed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the live feed's arrival delays per day."""
    return audits.audit_feed_delays(Dataset(spark, data_dir).table("push_feed"))


def repo_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's name history, with the period each name was in use."""
    return history.repo_name_history(Dataset(spark, data_dir).push())


def push_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps and rewritten history in each repository's pushes."""
    return history.push_chain_breaks(Dataset(spark, data_dir).push())


def push_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root and length of each head's recorded push chain."""
    return history.push_chain_roots(Dataset(spark, data_dir).push())


def fork_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fork's parent and root repository."""
    return networks.fork_lineage(Dataset(spark, data_dir).archive_lines())


def repo_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find communities of repositories connected by shared actors."""
    return networks.repo_communities(Dataset(spark, data_dir).push())


def approx_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly sketches and estimate actor and repo counts by month, year and overall."""
    summaries = sketches.monthly_summaries(Dataset(spark, data_dir).push())
    summary_table = Table.from_rows(summaries, scratch_path(spark, "summaries"))
    return sketches.active_counts(summary_table.read())


def approx_rolling_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct actors over a rolling 28-day window for each day."""
    rolling_counts = sketches.rolling_actors(Dataset(spark, data_dir).push(), days=28)
    return rolling_counts.withColumnRenamed("actors", "actors_28d")


def approx_frequent_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ``before`` commit hashes that occur in more than 0.1 percent of pushes."""
    return sketches.frequent_before(Dataset(spark, data_dir).push(), support=0.001)


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of commits per push for each month."""
    return sketches.size_quantiles(Dataset(spark, data_dir).push())


def predict_pull_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the merge probability of pull requests closed on or after 2018-09-24."""
    return merges.predict_pull_merge(
        Dataset(spark, data_dir).archive_lines(), "2018-09-24"
    )


def cluster_actor_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster actors into four groups with similar working hours."""
    return hours.cluster_actor_hours(Dataset(spark, data_dir).push())


def forecast_daily_pushes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily push counts for Q4 2018 from the preceding history."""
    pushes = Dataset(spark, data_dir).push()
    return volume.forecast_daily_pushes(
        pushes, date(2015, 1, 1), date(2018, 9, 30), days=92
    )


def recommend_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten other repositories to each actor who has watched or forked at least one."""
    return suggestions.recommend_repos(
        suggestions.interests(Dataset(spark, data_dir).archive_lines())
    )
