"""Graph jobs as iterated joins and aggregates.

Both algorithms keep one row per node in a DataFrame and update it with a
join to the edge table and a grouped aggregate per round. Each round's state
is checkpointed to reliable storage, so lineage stays short and a lost
executor costs one round. The driver sees one number per round (changed
labels, or the rank change) to decide whether to stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.operators.lineage import materialize
from clickweave.operators.sequence import with_previous


def _only_stars(links: DataFrame) -> bool:
    """Whether every ``high`` node has a single link, to a ``low`` node that is never a ``high`` one."""
    ends = links.select(F.col("high").alias("node"), F.lit(1).alias("links_down"), F.lit(0).alias("links_up"))
    ends = ends.union(links.select("low", F.lit(0), F.lit(1))).groupBy("node").agg(F.sum("links_down").alias("down"), F.max("links_up").alias("up"))
    return not ends.agg(F.max((F.col("down") > 1) | ((F.col("down") == 1) & (F.col("up") == 1)))).first()[0]


def linked_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Each linked ``node`` with its ``component``, the smallest node it is linked with through any chain.

    Alternates two steps until every component is a star around its smallest
    node: every node hands its larger neighbours to the smallest one, then its
    smaller neighbours. The rounds grow with the logarithm of the number of nodes, not with the length
    of the longest chain. Links with a null end, to itself or stated twice are fine.
    """
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where((F.col(a) != F.col(b)))
    links = materialize(links.distinct())
    while not _only_stars(links):
        both = links.select(F.col("high").alias("node"), F.col("low").alias("next")).union(links.select("low", "high"))
        smallest = both.groupBy("node").agg(F.min("next").alias("smallest"))
        larger = (
            both.where("next > node")
            .join(smallest, "node")
            .select(F.col("next").alias("high"), F.least("node", "smallest").alias("low"))
            .distinct()
        )
        smallest = larger.groupBy("high").agg(F.min("low").alias("smallest"))
        moved = larger.join(smallest, "high").where("low <> smallest").select(F.col("low").alias("high"), F.col("smallest").alias("low"))
        links = materialize(moved.union(smallest).distinct())
    roots = links.select(F.col("low").alias("node")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots.select("node", "node"))


def shared_ip_user_groups(serving: DataFrame) -> DataFrame:
    """Each user id with its group (smallest user id linked through shared IP addresses) and size."""
    # Addresses sort behind all user ids, so that a component is named by a user.
    seen = serving.where("user_id is not null and ip_address is not null").select(
        F.concat(F.lit("0"), "user_id").alias("user"), F.concat(F.lit("1"), "ip_address").alias("address")
    )
    labels = linked_components(seen, "user", "address").where(F.col("node").startswith("0"))
    labels = labels.select(F.expr("substring(node, 2)").alias("user_id"), F.expr("substring(component, 2)").alias("group_id"))
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_id").select("user_id", "group_id", "group_size")


def page_transitions(serving_once: DataFrame) -> DataFrame:
    """(from_page, to_page) for consecutive events of a recorded session, by event time then event id."""
    linked = with_previous(
        serving_once.select("session_id", "event_time", "event_id", "page_url"),
        ["session_id"],
        ["event_time", "event_id"],
        ["page_url"],
    )
    return linked.where(F.col("prev_event_id").isNotNull()).select(
        F.col("prev_page_url").alias("from_page"), F.col("page_url").alias("to_page")
    )


def page_rank(transitions: DataFrame, damping: float = 0.85, tolerance: float = 1e-12, max_rounds: int = 500) -> DataFrame:
    """Damped random-walk rank of pages over weighted transitions.

    r(v) = (1-d)/N + d * (sum_u r(u) w(u,v) / W(u) + D/N), where D is the rank
    held by pages without outgoing transitions. Iterates until the total
    absolute change is below ``tolerance``.
    """
    weights = materialize(transitions.groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("w")))
    out = weights.groupBy("from_page").agg(F.sum("w").alias("out_weight"))
    nodes = (
        weights.select(F.col("from_page").alias("page_url"))
        .union(weights.select(F.col("to_page").alias("page_url")))
        .distinct()
    )
    nodes = nodes.join(out.withColumnRenamed("from_page", "page_url"), "page_url", "left").select(
        "page_url", F.coalesce("out_weight", F.lit(0)).cast("bigint").alias("out_transitions")
    )
    nodes = materialize(nodes)
    n = nodes.count()
    if n == 0:
        return nodes.select("page_url", F.lit(0.0).alias("rank"), "out_transitions")
    share = weights.join(out, "from_page").select(
        "from_page", "to_page", (F.col("w") / F.col("out_weight")).alias("p")
    )
    share = materialize(share)
    ranks = materialize(nodes.withColumn("rank", F.lit(1.0 / n)))
    for _ in range(max_rounds):
        dangling = ranks.where(F.col("out_transitions") == 0).agg(F.sum("rank")).first()[0] or 0.0
        flow = (
            share.join(ranks.select(F.col("page_url").alias("from_page"), "rank"), "from_page")
            .groupBy("to_page")
            .agg(F.sum(F.col("rank") * F.col("p")).alias("inflow"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        updated = ranks.join(flow.withColumnRenamed("to_page", "page_url"), "page_url", "left").select(
            "page_url",
            "out_transitions",
            (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank"),
            F.col("rank").alias("_old"),
        )
        updated = materialize(updated)
        change = updated.agg(F.sum(F.abs(F.col("rank") - F.col("_old")))).first()[0] or 0.0
        ranks = updated.drop("_old")
        if change < tolerance:
            break
    else:
        raise RuntimeError(f"ranks still change by {change} after {max_rounds} rounds")
    return ranks.select("page_url", "rank", "out_transitions")
