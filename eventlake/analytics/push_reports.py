"""Ranking, rollup and retention reports over the push table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.text import repo_owner
from eventlake.functions.times import month_text, utc_day, utc_month
from eventlake.operators.frames import top_per_group


def top_repos_by_month(push: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` repo names by monthly pushes, with the prior calendar month's count."""
    month = utc_month("created_at").alias("month")
    counts = push.groupBy("repo_name", month).agg(F.count("*").alias("cnt"))
    # After aggregation, each name has at most one row per month, so hot keys can't skew the window.
    repo_window = Window.partitionBy("repo_name").orderBy("month")
    is_consecutive_month = F.lag("month").over(repo_window) == F.add_months("month", -1)
    previous_count = F.when(
        is_consecutive_month, F.lag("cnt").over(repo_window)
    ).otherwise(0)
    counts_with_previous = counts.withColumn("previous_cnt", previous_count)
    top_k = top_per_group(
        counts_with_previous, "month", [F.desc("cnt"), "repo_name"], k
    )
    return top_k.select(
        month_text("month").alias("month"), "place", "repo_name", "cnt", "previous_cnt"
    )


def owner_rollup(push: DataFrame) -> DataFrame:
    """Roll up pushes, new commits and exact distinct repository and actor counts per owner.

    ``period`` is a year, or ``all`` for the total across years.
    """
    # Pre-aggregate, because the grouping sets and two distinct counts expand each row sixfold.
    pre_aggregated = push.groupBy(
        repo_owner(F.col("repo_name")).alias("owner"),
        F.year(utc_day("created_at")).alias("year"),
        "repo_id",
        "actor_id",
    ).agg(F.count("*").alias("pushes"), F.sum("distinct_size").alias("commits"))
    totals = pre_aggregated.groupingSets(
        [["owner", "year"], ["owner"]], "owner", "year"
    ).agg(
        F.sum("pushes").alias("pushes"),
        F.coalesce(F.sum("commits"), F.lit(0)).alias("commits"),
        F.count_distinct("repo_id").alias("repos"),
        F.count_distinct("actor_id").alias("actors"),
    )
    period = F.coalesce(F.lpad(F.col("year").cast("string"), 4, "0"), F.lit("all"))
    return totals.select(
        "owner", period.alias("period"), "pushes", "commits", "repos", "actors"
    )


def actor_cohorts(push: DataFrame) -> DataFrame:
    """Compute monthly cohort retention, grouping actors by the month of their first push."""
    actor_months = push.select(
        "actor_id", utc_month("created_at").alias("month")
    ).distinct()
    # In both windows, each partition has at most one row per calendar month.
    cohort = F.min("month").over(Window.partitionBy("actor_id"))
    cohort_counts = (
        actor_months.withColumn("cohort", cohort).groupBy("cohort", "month").count()
    )
    cohort_size = F.max("count").over(Window.partitionBy("cohort"))
    return cohort_counts.withColumn("cohort_size", cohort_size).select(
        month_text("cohort").alias("cohort_month"),
        (
            12 * (F.year("month") - F.year("cohort"))
            + F.month("month")
            - F.month("cohort")
        ).alias("months_since"),
        F.col("count").alias("active_actors"),
        "cohort_size",
        (F.col("count") / F.col("cohort_size")).alias("retention"),
    )
