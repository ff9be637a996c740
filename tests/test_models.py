"""Tests that each model outperforms a naive baseline on held-out data without data leakage."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlake.functions.times import instant
from eventlake.models import hours, merges, suggestions, volume
from eventlake.operators.flatten import flatten
from eventlake.queries import insights
from eventlake.schemas import PULL_REQUEST
from eventlake.sources.dataset import Dataset
from tests.samples import make_archive_df, event_line, make_table_df, make_push_row
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_duckdb,
    get_sample_dir,
    utc,
)

FIRST, LAST = date(2015, 1, 1), date(2018, 9, 30)
INTERESTS_SCHEMA = "actor_id bigint, repo_id bigint, time timestamp"


@pytest.fixture
def dataset(spark) -> Dataset:
    return Dataset(spark, get_sample_dir("sf0.1"))


def test_forecast_outperforms_trailing_year_mean(spark, dataset):
    sql = "SELECT (created_at AT TIME ZONE 'UTC')::DATE, count(*) FROM push GROUP BY 1"
    daily_counts = Counter(dict(run_duckdb(sql, dataset.folder)[1]))
    baseline = np.mean([daily_counts[LAST - timedelta(days=n)] for n in range(365)])
    rows = sorted(insights.forecast_daily_pushes(spark, dataset.folder).collect())
    days = [LAST + timedelta(days=n) for n in range(1, 93)]
    assert [row[:2] for row in rows] == [(day, daily_counts[day]) for day in days]
    mae = np.mean([abs(row.forecast - row.actual) for row in rows])
    assert mae <= 0.9 * np.mean([abs(baseline - row.actual) for row in rows])


def test_forecast_ignores_future_data_and_is_robust_to_outlier_day(dataset):
    def get_forecasts(df):
        rows = sorted(volume.forecast_daily_pushes(df, FIRST, LAST).collect())
        return [row.forecast for row in rows]

    push_df = dataset.push()
    history_df = push_df.filter(F.col("created_at") < instant("2018-10-01"))
    assert get_forecasts(history_df) == get_forecasts(push_df)
    spike_df = push_df.withColumn("created_at", instant("2018-09-12"))
    assert get_forecasts(push_df.union(spike_df)) == pytest.approx(
        get_forecasts(push_df), rel=0.05
    )


def test_forecast_is_non_negative_for_declining_volume(spark):
    days = [utc("2018-01-01") + timedelta(days=n) for n in range(200)]
    rows = [
        make_push_row(1, created_at=day)
        for n, day in enumerate(days)
        for _ in range(20 - n // 10)
    ]
    result_df = volume.forecast_daily_pushes(
        make_table_df(spark, "push", rows), date(2018, 1, 1), LAST
    )
    assert {row.forecast for row in result_df.collect()} == {0.0}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_clusters_have_lower_inertia_than_peak_hour_baseline(spark, scale):
    _, actors = run_duckdb(
        "SELECT actor_id, list(hour(created_at AT TIME ZONE 'UTC')) FROM push "
        "GROUP BY 1 HAVING count(*) >= 20 ORDER BY 1",
        get_sample_dir(scale),
    )
    profiles = np.array(
        [
            np.bincount(push_hours, minlength=24) / len(push_hours)
            for _, push_hours in actors
        ]
    )
    rows = sorted(insights.cluster_actor_hours(spark, get_sample_dir(scale)).collect())
    assert [row[:2] for row in rows] == [
        (actor, len(push_hours)) for actor, push_hours in actors
    ]

    def compute_inertia(labels):
        groups = [profiles[labels == label] for label in set(labels)]
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)

    cluster_labels = np.array([row.cluster for row in rows])
    assert set(cluster_labels) == {0, 1, 2, 3}
    assert compute_inertia(cluster_labels) < compute_inertia(
        profiles.argmax(axis=1) // 6
    )


def test_identical_profiles_share_cluster_with_fewer_profiles_than_clusters(spark):
    activity_by_actor = {1: ("01", 20), 2: ("01", 45), 3: ("02", 20), 4: ("13", 19)}
    rows = [
        make_push_row(n, actor_id=actor, created_at=f"2016-01-01T{hour}:00")
        for actor, (hour, push_count) in activity_by_actor.items()
        for n in range(push_count)
    ]
    result_df = hours.cluster_actor_hours(make_table_df(spark, "push", rows))
    labels = dict(result_df.select("actor_id", "cluster").collect())
    assert set(labels) == {1, 2, 3} and labels[1] == labels[2] != labels[3]


def compute_roc_auc(scores: list[float], labels: list[bool]) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    margins = scores[labels][:, None] - scores[~labels]
    return np.mean((margins > 0) + (margins == 0) / 2)


def test_merge_model_outperforms_commit_count_baseline(spark, dataset):
    commits_df = flatten(dataset.archive_lines(), PULL_REQUEST).select(
        "line_id", "commits"
    )
    rows = (
        insights.predict_pull_merge(spark, dataset.folder)
        .join(commits_df, "line_id")
        .collect()
    )
    labels = [row.merged for row in rows]
    baseline_auc = compute_roc_auc(
        [-1e18 if r.commits is None else -r.commits for r in rows], labels
    )
    assert len(rows) >= 300 and all(0 <= row.probability <= 1 for row in rows)
    assert (
        compute_roc_auc([row.probability for row in rows], labels)
        >= baseline_auc + 0.05
    )


def test_merge_model_has_no_label_leakage(dataset):
    lines_df = dataset.archive_lines()
    predictions = merges.predict_pull_merge(lines_df, "2018-09-24").collect()
    unmerged_line = F.regexp_replace("line", r'"merged"\s*:\s*true', '"merged":false')
    is_scored = F.col("line_id").isin([row.line_id for row in predictions])
    relabeled_df = lines_df.withColumn(
        "line", F.when(is_scored, unmerged_line).otherwise(F.col("line"))
    )
    expected = [(row.line_id, False, row.probability) for row in predictions]
    assert_same_rows(merges.predict_pull_merge(relabeled_df, "2018-09-24"), expected)


def test_pull_requests_with_missing_fields_are_scored_without_training_data(spark):
    missing_fields = {
        f"payload__pull_request__{key}": None
        for key in ("commits", "body", "base__repo")
    }
    lines = [
        event_line("PullRequestEvent", **missing_fields),
        event_line("PullRequestEvent", payload__action="opened"),
        event_line("PullRequestEvent", payload__pull_request__merged=None),
        event_line("PullRequestEvent", created_at="yesterday"),
    ]
    predictions_df = merges.predict_pull_merge(
        make_archive_df(spark, lines), "2018-09-19T10:00:00"
    )
    assert predictions_df.collect() == [(0, True, 0.5)]


def make_synthetic_interests(num_actors: int = 400) -> list[tuple]:
    """Assign each actor five repos from one of eight topics, a random repo and a popular repo."""
    rng, rows = random.Random(3), []
    for actor in range(num_actors):
        topic_repos = [100 * (actor % 8) + n for n in range(12)]
        repos = [*rng.sample(topic_repos, 5), 1000 + rng.randrange(300), 9999]
        rng.shuffle(repos)
        rows += [
            (actor, repo, utc(f"2018-09-0{day}")) for day, repo in enumerate(repos, 1)
        ]
    return rows


def compute_hit_rates(spark, interests: list[tuple]) -> tuple[float, float]:
    """Return model and popularity baseline hit rates, holding out each actor's latest repo."""
    histories = defaultdict(list)
    for row in sorted(interests, key=lambda row: (row[2], row[1])):
        histories[row[0]].append(row)
    held_out = {
        actor: rows.pop()[1] for actor, rows in histories.items() if len(rows) > 1
    }
    train_rows = [row for rows in histories.values() for row in rows]
    recommendations_df = suggestions.recommend_repos(
        spark.createDataFrame(train_rows, INTERESTS_SCHEMA)
    )
    model_hits = sum(
        held_out.get(row.actor_id) == row.repo_id
        for row in recommendations_df.collect()
    )
    popular_repos = [
        repo for repo, _ in Counter(row[1] for row in train_rows).most_common(200)
    ]
    baseline_hits = 0
    for actor, target_repo in held_out.items():
        seen_repos = {row[1] for row in histories[actor]}
        baseline_hits += (
            target_repo
            in [repo for repo in popular_repos if repo not in seen_repos][:10]
        )
    return model_hits / len(held_out), baseline_hits / len(held_out)


def test_recommendations_recover_synthetic_preferences(spark):
    model_hit_rate, baseline_hit_rate = compute_hit_rates(
        spark, make_synthetic_interests()
    )
    assert model_hit_rate > 2 * baseline_hit_rate


@pytest.mark.parametrize("table", ["archive_lines", "rough_lines"])
def test_recommendations_match_or_outperform_popularity_baseline(spark, dataset, table):
    interests_df = suggestions.interests(dataset.table(table)).dropna()
    model_hit_rate, baseline_hit_rate = compute_hit_rates(
        spark, collect_rows(interests_df)
    )
    assert model_hit_rate >= baseline_hit_rate > 0


def test_recommendations_reflect_all_actor_interests(spark, many_tasks):
    interests = make_synthetic_interests() + [
        (-1, repo, None) for repo in (0, 1, 2, 3, 300, 301, 302, 303)
    ]
    interests += [(1 << 62, repo, None) for repo in range(1000, 4000)]
    rows = suggestions.recommend_repos(
        spark.createDataFrame(interests, INTERESTS_SCHEMA), k=14
    ).collect()
    assert not {(row.actor_id, row.repo_id) for row in rows} & {
        row[:2] for row in interests
    }
    assert set(Counter(row.actor_id for row in rows).values()) == {14}
    topic_counts = Counter(row.repo_id // 100 for row in rows if row.actor_id == -1)
    assert min(topic_counts[0], topic_counts[3]) >= 4


def brute_force_top_k(actors, repos, interests: list[tuple], k: int) -> list[tuple]:
    """Return each actor's top ``k`` recommendations by scoring every unseen repository."""
    seen_pairs = {row[:2] for row in interests}
    max_popularity = max(repo.fans for repo in repos)
    results = []
    for actor_id, actor_vector, interest_count in actors:
        candidates = []
        for repo_id, repo_vector, popularity in repos:
            preference = np.cumsum(
                np.float32(actor_vector) * np.float32(repo_vector), dtype=float
            )[-1]
            if (actor_id, repo_id) not in seen_pairs:
                candidates.append(
                    (
                        -(
                            interest_count * preference
                            + 20 * (popularity / max_popularity)
                        ),
                        repo_id,
                    )
                )
        top_k = enumerate(sorted(candidates)[:k], 1)
        results += [
            (actor_id, rank, repo_id, -neg_score)
            for rank, (neg_score, repo_id) in top_k
        ]
    return sorted(results)


def test_recommendations_match_brute_force_top_k(spark, monkeypatch):
    interests = make_synthetic_interests()
    ranked_repos = [
        repo for repo, _ in Counter(row[1] for row in interests).most_common()
    ]
    # These actors have seen all but the 12, 3 and 0 least popular repositories, respectively.
    for actor, num_unseen in ((-1, 12), (-2, 3), (-3, 0)):
        interests += [
            (actor, repo, None)
            for repo in ranked_repos[: len(ranked_repos) - num_unseen]
        ]
    original_factorise = suggestions._factorise
    factor_dfs = []

    def factorise_spy(*args, **kwargs):
        factor_dfs.extend(original_factorise(*args, **kwargs))
        return factor_dfs

    monkeypatch.setattr(suggestions, "_factorise", factorise_spy)
    rows = suggestions.recommend_repos(
        spark.createDataFrame(interests, INTERESTS_SCHEMA)
    ).collect()
    counts = Counter(row.actor_id for row in rows)
    assert [counts[actor] for actor in (-1, -2, -3)] == [10, 3, 0]
    actors, repos = (df.collect() for df in factor_dfs)
    assert sorted(map(tuple, rows)) == brute_force_top_k(actors, repos, interests, 10)
