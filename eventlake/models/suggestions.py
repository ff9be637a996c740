"""Recommend repositories to each actor based on watch and fork events.

Implicit-feedback matrix factorisation (Hu, Koren and Volinsky, "Collaborative Filtering for
Implicit Feedback Datasets", 2008) is trained on all interactions. The factors are non-negative, so
each is a topic with a list of repositories ranked by descending weight. An extra list ranks all
repositories by popularity. The threshold algorithm scans an actor's lists until no unread entry can
reach their top k (Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware", 2001).
The result matches exhaustive scoring, which is only needed for actors with nothing to prune.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlake.operators.events import event_time, valid_events
from eventlake.operators.frames import empty_frame, top_per_group, union_all
from eventlake.operators.joins import join_lookup
from eventlake.operators.ordered import SlicedOrder
from eventlake.schemas import FORK, WATCH
from eventlake.session import materialize

_SUGGESTIONS_SCHEMA = "actor_id bigint, place int, repo_id bigint, score double"
_POPULAR_SENTINEL = -1
# The scan depth grows by this factor on each iteration.
_DEPTH_MULTIPLIER = 4
_INTERACTIONS_PER_BLOCK = 2_000_000


def interests(lines: DataFrame) -> DataFrame:
    """Return the latest watch or fork ``time`` for each ``actor_id`` and ``repo_id`` pair."""
    events = valid_events(lines, WATCH.event_type, FORK.event_type).select(
        F.col("event.actor.id").alias("actor_id"),
        F.col("event.repo.id").alias("repo_id"),
        event_time().alias("time"),
    )
    interactions = events.dropna(subset=["actor_id", "repo_id"])
    return interactions.groupBy("actor_id", "repo_id").agg(F.max("time").alias("time"))


def recommend_repos(
    liked: DataFrame,
    k: int = 10,
    topics: int = 12,
    shelf_size: int = 50,
    prior: float = 20.0,
) -> DataFrame:
    """Return the top ``k`` repositories per actor, excluding their existing ``interests``.

    ``score`` is the predicted preference weighted by the actor's interaction count, plus ``prior``
    times the repository's popularity relative to the most popular one. Popularity therefore
    matters more for actors with few interactions. Ties are broken by the smaller id.

    ``shelf_size`` is the page size of the ranked lists. It affects performance but not the result.
    """
    if k < 1 or shelf_size < 1 or prior < 0:
        raise ValueError(
            "k and shelf_size must be positive, and prior must not be negative"
        )
    liked = materialize(liked.select("actor_id", "repo_id"), "interests")
    if not (num_interactions := liked.count()):
        return empty_frame(liked.sparkSession, StructType.fromDDL(_SUGGESTIONS_SCHEMA))
    actors, repos = _factorise(
        liked, topics, blocks=1 + num_interactions // _INTERACTIONS_PER_BLOCK
    )
    max_popularity = repos.agg(F.max("fans")).first()[0]
    pages = _build_candidate_pages(repos, shelf_size)
    upper_bounds = _compute_upper_bounds(pages, topics)

    def score(popularity: Column) -> Column:
        products = F.zip_with("taste", "appeal", lambda a, b: a * b)
        preference = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
        return F.col("interests") * preference + prior * (popularity / max_popularity)

    # An unread repository is below the popularity upper bound, or ties it with no smaller id.
    popularity = F.col("fans")
    threshold = F.col("to_beat")
    wins_tiebreak = (threshold > score(popularity - 1)) & (
        F.col("last_id") < F.col("repo_id")
    )
    is_resolved = (threshold > score(popularity)) | (
        (threshold == score(popularity)) & wins_tiebreak
    )

    depth = F.ceil((k + F.col("interests")) / shelf_size)
    pending = actors.withColumns(
        {"read": F.lit(0), "depth": depth, "to_beat": F.lit(0.0)}
    )
    results, partial_results = [], []
    while not pending.isEmpty():
        scored = _fetch_candidates(pending, pages).withColumn(
            "score", score(popularity)
        )
        scored = scored.filter(F.col("score") >= threshold).select(
            "actor_id", "repo_id", "score"
        )
        scored = union_all([scored, *partial_results]).dropDuplicates(
            ["actor_id", "repo_id"]
        )
        eligible = scored.join(liked, ["actor_id", "repo_id"], "left_anti")
        top_k = top_per_group(eligible, "actor_id", [F.desc("score"), "repo_id"], k)
        top_k = materialize(top_k, "suggestions")
        pending = _get_unresolved_actors(
            pending, top_k.filter(F.col("place") == k), upper_bounds, is_resolved
        )
        results.append(top_k.join(pending, "actor_id", "left_anti"))
        partial_results = [top_k.join(pending, "actor_id", "left_semi").drop("place")]
    return union_all(results).select("actor_id", "place", "repo_id", "score")


def _factorise(
    liked: DataFrame, topics: int, blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Fit ALS and return the latent factors and interaction counts of actors and repositories.

    These are ``taste`` and ``interests`` for actors, and ``appeal`` and ``fans`` for repositories.
    """
    actors = _assign_dense_ids(liked, "actor_id")
    repos = _assign_dense_ids(liked, "repo_id")
    matrix = join_lookup(
        liked, actors.selectExpr("actor_id", "id AS user"), ["actor_id"]
    )
    matrix = join_lookup(matrix, repos.selectExpr("repo_id", "id AS item"), ["repo_id"])
    als = ALS(rank=topics, maxIter=8, regParam=0.1, alpha=5.0, seed=1)
    als.setImplicitPrefs(True).setNonnegative(True).setNumBlocks(blocks)
    model = als.fit(matrix.select("user", "item", F.lit(1.0).alias("rating")))
    actors = actors.join(model.userFactors, "id").select(
        "actor_id", "features", "count"
    )
    repos = repos.join(model.itemFactors, "id").select("repo_id", "features", "count")
    return (
        materialize(actors.toDF("actor_id", "taste", "interests"), "tastes"),
        materialize(repos.toDF("repo_id", "appeal", "fans"), "appeals"),
    )


def _assign_dense_ids(liked: DataFrame, key: str) -> DataFrame:
    """Map each distinct 64-bit key to its ``count`` and the dense 32-bit ``id`` ALS requires."""
    ordering = SlicedOrder("everyone", [key])
    counts = liked.groupBy(key).count().withColumn("everyone", F.lit(True))
    ranked = ordering.with_position(ordering.cut(counts))
    return materialize(
        ranked.select(key, "count", F.col("position").cast("int").alias("id")), key
    )


def _build_candidate_pages(repos: DataFrame, size: int) -> DataFrame:
    """Rank repositories per ``topic`` and by popularity, as sorted ``entries`` per ``page``."""
    weights = F.array_prepend(
        F.col("appeal").cast("array<double>"), F.col("fans").cast("double")
    )
    entries = repos.select("*", F.posexplode(weights).alias("topic", "weight")).filter(
        "weight > 0"
    )
    entries = entries.withColumns(
        {"topic": F.col("topic") + _POPULAR_SENTINEL, "order": -F.col("weight")}
    )
    ordering = SlicedOrder("topic", ["order", "repo_id"])
    ranked = ordering.with_position(ordering.cut(entries))
    pages = ranked.groupBy(
        "topic", F.floor((F.col("position") - 1) / size).alias("page")
    )
    entry = F.struct("position", "repo_id", "appeal", "fans")
    return materialize(
        pages.agg(F.sort_array(F.collect_list(entry)).alias("entries")), "shelves"
    )


def _compute_upper_bounds(pages: DataFrame, topics: int) -> DataFrame:
    """Return upper bounds on ``appeal`` and ``fans`` for repositories unread after ``depth`` pages.

    ``repo_id`` is the next entry in the popularity list. There is no row once it is exhausted.
    """
    first_entries = F.map_from_entries(
        F.collect_list(F.struct("topic", F.col("entries")[0]))
    )
    by_depth = pages.groupBy(F.col("page").alias("depth")).agg(
        first_entries.alias("heads")
    )

    def first_entry(topic: int) -> Column:
        return F.try_element_at("heads", F.lit(topic))

    factor_bounds = [
        F.coalesce(first_entry(i)["appeal"][i], F.lit(0).cast("float"))
        for i in range(topics)
    ]
    popularity_cols = [
        first_entry(_POPULAR_SENTINEL)[name].alias(name) for name in ("fans", "repo_id")
    ]
    upper_bounds = by_depth.select(
        "depth", F.array(*factor_bounds).alias("appeal"), *popularity_cols
    )
    return materialize(upper_bounds, "ceilings")


def _fetch_candidates(actors: DataFrame, pages: DataFrame) -> DataFrame:
    """Join actors to the entries on pages ``[read, depth)`` of their topic and popularity lists."""
    actor_topics = F.array_compact(
        F.transform("taste", lambda weight, i: F.when(weight > 0, i))
    )
    actor_pages = actors.withColumn(
        "topic", F.explode(F.array_append(actor_topics, _POPULAR_SENTINEL))
    )
    actor_pages = actor_pages.withColumn(
        "page", F.explode(F.sequence("read", F.col("depth") - 1))
    )
    joined = join_lookup(actor_pages, pages, ["topic", "page"])
    return joined.select(*actors.columns, F.inline("entries"))


def _get_unresolved_actors(
    actors: DataFrame, kth_best: DataFrame, upper_bounds: DataFrame, is_resolved: Column
) -> DataFrame:
    """Return actors whose top k is incomplete or could change, with their scan depth increased."""
    kth_best = kth_best.selectExpr("actor_id", "score AS to_beat", "repo_id AS last_id")
    joined = join_lookup(actors.drop("to_beat"), upper_bounds, ["depth"]).join(
        kth_best, "actor_id", "left"
    )
    unresolved = joined.filter(~is_resolved.eqNullSafe(True)).fillna(0.0, "to_beat")
    pending = unresolved.withColumns(
        {"read": F.col("depth"), "depth": F.col("depth") * _DEPTH_MULTIPLIER}
    )
    return materialize(pending.select(*actors.columns), "unsettled")
