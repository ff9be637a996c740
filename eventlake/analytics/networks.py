"""Repository graph analytics: fork lineage and communities linked by shared actors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.operators.components import connected_components
from eventlake.operators.events import event_time, valid_events
from eventlake.operators.forests import resolve_roots
from eventlake.operators.joins import join_lookup
from eventlake.schemas import FORK
from eventlake.session import materialize


def fork_lineage(lines: DataFrame) -> DataFrame:
    """Return each fork's ``parent_repo`` (from its earliest event), ``root_repo`` and ``depth``.

    Reused names can create cycles; a fork whose lineage reaches a cycle has a null root and depth.
    """
    owner = F.col("event.payload.forkee.owner.login")
    name = F.col("event.payload.forkee.name")
    events = valid_events(lines, FORK.event_type).select(
        F.concat(owner, F.lit("/"), name).alias("node"),
        F.col("event.repo.name").alias("parent"),
        event_time().alias("time"),
        "line_id",
    )
    valid_forks = events.filter(
        F.col("time").isNotNull() & (F.col("node") != F.col("parent"))
    )
    earliest_parent = F.min_by("parent", F.struct("time", "line_id")).alias("parent")
    edges = materialize(valid_forks.groupBy("node").agg(earliest_parent), "forks")
    lineage = edges.join(resolve_roots(edges), "node")
    return lineage.toDF("fork_repo", "parent_repo", "root_repo", "depth")


def repo_communities(push: DataFrame) -> DataFrame:
    """Find the connected components of repositories linked by shared actors.

    ``community`` is the smallest ``repo_id`` in the component.
    """
    actor_repos = materialize(push.select("actor_id", "repo_id").distinct(), "pairs")
    # Linking an actor's repositories to one anchor gives the same components as linking all pairs.
    anchors = actor_repos.groupBy("actor_id").agg(F.min("repo_id").alias("anchor"))
    edges = join_lookup(actor_repos, materialize(anchors, "anchors"), ["actor_id"])
    components = connected_components(edges.select("repo_id", "anchor"))

    repos = actor_repos.select(F.col("repo_id").alias("node")).distinct()
    members = repos.join(components, "node", "left")
    members = members.withColumn("component", F.coalesce("component", "node"))
    members = materialize(members, "members")
    communities = members.groupBy("component").agg(
        F.min("node").alias("community"), F.count("*").alias("community_size")
    )
    enriched = join_lookup(
        members, materialize(communities, "communities"), ["component"]
    )
    return enriched.select(
        F.col("node").alias("repo_id"), "community", "community_size"
    )
