"""Reconstruct repository name history and commit lineage from ordered pushes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.text import HASH_BYTES, hash_text
from eventlake.operators.forests import resolve_roots
from eventlake.operators.joins import join_lookup
from eventlake.operators.ordered import SlicedOrder
from eventlake.session import materialize

# The ``before`` hash of a push that creates a branch.
ZERO_HASH = bytes(HASH_BYTES)
# The hash comes first because Spark sorts fastest when the leading key has high cardinality.
_HEAD_KEY = ["head", "repo_id"]


def repo_name_history(push: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of repository names.

    Returns one row per run of consecutive pushes to a repository under the same name. Pushes are
    ordered by time, id and name. ``version`` starts at 1, and ``valid_to`` is the next version's
    ``valid_from``, or null for the current version.
    """
    push = push.select("repo_id", "created_at", "id", "repo_name")
    name_stats = push.groupBy("repo_id", "repo_name").agg(
        F.min("created_at").alias("valid_from"), F.count("*").alias("pushes")
    )
    single_version = F.first(F.struct("repo_name", "valid_from", "pushes")).alias(
        "only"
    )
    repos = name_stats.groupBy("repo_id").agg(
        (F.count("*") > 1).alias("renamed"), single_version
    )
    repos = materialize(repos, "repos")

    # Most repositories are never renamed, so their pushes can skip the sort.
    unchanged = repos.filter(~F.col("renamed")).select(
        "repo_id", F.lit(1).alias("version"), "only.*"
    )
    renamed = join_lookup(push, repos.filter("renamed"), ["repo_id"], "left_semi")
    return _build_name_versions(renamed).unionByName(
        unchanged, allowMissingColumns=True
    )


def push_chain_breaks(push: DataFrame) -> DataFrame:
    """Count each repository's distinct pushes by what their ``before`` hash references.

    - ``new_branch``: no parent (the zero hash).
    - ``continued``: the head of the immediately preceding push.
    - ``from_older``: the head of another earlier push, e.g. after a history rewrite.
    - ``unknown_parent``: none of the above, indicating a gap in the log.
    """
    ordering = SlicedOrder("repo_id", ["created_at", "id", "head", "before"])
    sort_key = F.struct(*ordering.order)
    sliced = ordering.cut(push.select("repo_id", *ordering.order))
    # Duplicate pushes are adjacent in this sort order, so deduplication needs no shuffle.
    deduped = ordering.with_previous(sliced).filter(
        ~sort_key.eqNullSafe(F.col("previous"))
    )

    # Only the few pushes that neither create a branch nor continue the previous push need a
    # lookup. The rest are aggregated to counts immediately.
    is_new_branch = F.col("before") == ZERO_HASH
    category = F.when(is_new_branch, "new_branch")
    category = category.when(F.col("before") == F.col("previous.head"), "continued")
    unresolved_push = F.when(category.isNull(), sort_key).alias("push")
    counts = deduped.groupBy(
        "repo_id", "slice", category.alias("verdict"), unresolved_push
    ).count()
    counts = materialize(counts.withColumn("head", F.col("push.before")), "tallies")

    lookup_keys = materialize(counts.select(_HEAD_KEY).dropna().distinct(), "wanted")
    matched_pushes = join_lookup(sliced, lookup_keys, _HEAD_KEY, "left_semi")
    first_seen = matched_pushes.groupBy(_HEAD_KEY).agg(F.min(sort_key).alias("seen"))
    joined = join_lookup(counts, materialize(first_seen, "heads"), _HEAD_KEY, "left")
    fallback = F.when(F.col("seen") < F.col("push"), "from_older").otherwise(
        "unknown_parent"
    )
    final_category = F.coalesce("verdict", fallback)
    return joined.groupBy("repo_id").agg(
        *[
            F.sum(F.when(final_category == name, F.col("count")).otherwise(0)).alias(
                name
            )
            for name in ("new_branch", "continued", "from_older", "unknown_parent")
        ]
    )


def push_chain_roots(push: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``head`` in its repository's recorded history.

    A head's parent is the ``before`` hash of its first push, provided that hash was first pushed
    to the same repository strictly earlier (ordered by time, then id).
    """
    first_push = F.min(F.struct("created_at", "id", "before")).alias("first")
    heads = push.groupBy(*_HEAD_KEY).agg(first_push).select(*_HEAD_KEY, "first.*")
    heads = materialize(heads, "heads")

    sort_key = F.struct("created_at", "id")
    parents = heads.select(
        "repo_id", F.col("head").alias("before"), sort_key.alias("parent_pushed")
    )
    repo_bytes = F.col("repo_id").cast("string").cast("binary")
    edges = join_lookup(heads, parents, ["before", "repo_id"], "left").select(
        "repo_id",
        "created_at",
        "id",
        F.concat("head", repo_bytes).alias("node"),
        F.when(F.col("parent_pushed") < sort_key, F.concat("before", repo_bytes)).alias(
            "parent"
        ),
    )
    # A parent is usually the previous push, so this sort order keeps most chains within one block.
    sort_cols = ["repo_id", "created_at", "id", "node"]
    # Range partitioning samples its input, so materialize first to avoid recomputing the join.
    edges = materialize(edges, "links")
    roots = resolve_roots(
        edges.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    )
    return roots.select(
        F.substr("node", F.lit(HASH_BYTES + 1))
        .cast("string")
        .cast("bigint")
        .alias("repo_id"),
        hash_text(F.substring("node", 1, HASH_BYTES)).alias("head"),
        hash_text(F.substring("root", 1, HASH_BYTES)).alias("root"),
        "depth",
    )


def _build_name_versions(push: DataFrame) -> DataFrame:
    ordering = SlicedOrder("repo_id", ["created_at", "id", "repo_name"])
    counts = push.groupBy("repo_id", *ordering.order).count()
    df = ordering.with_previous(ordering.cut(counts))
    is_run_start = ~F.col("previous.repo_name").eqNullSafe(F.col("repo_name"))
    df = df.withColumn("version", F.count_if(is_run_start).over(ordering.within_slice))
    partial_runs = df.groupBy("repo_id", "slice", "version", "repo_name").agg(
        F.min("created_at").alias("first_at"), F.sum("count").alias("pushes")
    )
    partial_runs = materialize(partial_runs, "runs")
    partial_runs = ordering.continue_count(
        partial_runs, "version", partial_runs, F.max("version")
    )

    # Also emit each partial run under the previous version, to derive that version's valid_to.
    offset = F.col("back")
    exploded = partial_runs.withColumn("back", F.explode(F.array(F.lit(0), F.lit(1))))
    runs = exploded.groupBy(
        "repo_id", (F.col("version") - offset).alias("version")
    ).agg(
        F.min(F.when(offset == 0, F.col("repo_name"))).alias("repo_name"),
        F.min(F.when(offset == 0, F.col("first_at"))).alias("valid_from"),
        F.min(F.when(offset == 1, F.col("first_at"))).alias("valid_to"),
        F.sum(F.when(offset == 0, F.col("pushes"))).alias("pushes"),
    )
    return runs.filter(F.col("version") > 0)
