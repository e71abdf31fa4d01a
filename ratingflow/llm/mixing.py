"""Mixing sources to target weights.

Documents hang in a tree, such as domain, language, source. A token budget is
passed down the tree by weight. A branch that can't fill its share leaves the rest
to its siblings; only what they can't take either goes to the branches above.
Each leaf is then read in a seeded order, epoch after epoch, up to its budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.llm.common import stage
from ratingflow.operators.joins import broadcast_if_small

# Documents that are put in order together.
ORDERED_TOGETHER = 1000


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[tuple[str, ...], float],
                 total_tokens: float | None = None, max_epochs: float = 4.0) -> DataFrame:
    """``leaves`` (one row per leaf: ``levels`` and ``tokens``) with ``budget``.

    ``weights`` has the weight of a branch among its siblings by its path from the
    top; others weigh 1. No leaf gets more than ``max_epochs`` times its tokens. The
    total is ``total_tokens``, or all tokens there are, unless the tree holds less.
    """
    # Leaves below a branch of weight 0 get nothing, so they hold nothing for the branches above.
    reached = F.lit(True)
    for depth in range(1, len(levels) + 1):
        reached = reached & (_weight(levels[:depth], weights) > 0)
    size = F.when(reached, F.col("tokens") * F.lit(float(max_epochs))).otherwise(0.0)
    budgets = leaves.agg(F.least(F.lit(total_tokens) if total_tokens is not None else F.sum("tokens"), F.sum(size)).alias("budget"))
    for depth in range(1, len(levels) + 1):
        path = levels[:depth]
        weight = _weight(path, weights)
        nodes = leaves.groupBy(*path).agg(F.sum(size).alias("size")).withColumn("weight", weight).where("weight > 0 and size > 0")
        nodes = nodes.join(budgets, path[:-1]) if depth > 1 else nodes.crossJoin(F.broadcast(budgets))  # one row
        siblings = Window.partitionBy(*(path[:-1] or [F.lit(0)]))
        # From the branch that is full first: what each unit of weight gets if all
        # before are full. It is the right amount at the first that isn't full.
        order = siblings.orderBy(F.col("size") / F.col("weight"), path[-1])
        before = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        rest = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        nodes = nodes.withColumn("level", (F.col("budget") - before) / rest)
        level = F.max(F.when(F.col("size") > F.col("level") * F.col("weight"), F.col("level"))).over(siblings)
        nodes = nodes.withColumn("level", level)
        budgets = nodes.select(*path, F.greatest(F.lit(0.0), F.coalesce(
            F.least("size", F.col("level") * F.col("weight")), "size")).alias("budget"))
    return leaves.join(budgets, levels, "left").withColumn("budget", F.coalesce("budget", F.lit(0.0)))


def _weight(path: list[str], weights: dict[tuple[str, ...], float]) -> Column:
    own = {key: value for key, value in weights.items() if len(key) == len(path)}
    weight = F.lit(1.0)
    for key, value in own.items():
        here = F.lit(True)
        for name, label in zip(path, key):
            here = here & (F.col(name) == label)
        weight = F.when(here, float(value)).otherwise(weight)
    return weight


def mix_to_weights(docs: DataFrame, levels: dict[str, Column], weights: dict[tuple[str, ...], float],
                   tokens: Column, total_tokens: float | None = None, max_epochs: float = 4.0,
                   seed: int = 0) -> DataFrame:
    """The rows of ``docs`` that the mixture takes, with ``mix_repeats`` (how often
    the document is read) and ``mix_tokens`` (its tokens over all readings).

    ``levels`` names the tree's levels from the top, with the column for each (null
    labels form the branch ``unknown``); ``tokens`` counts a document's tokens. See
    :func:`leaf_budgets` for the other parameters. In the last epoch a leaf's
    documents are taken in a random but repeatable order until its budget is used
    up; the last one may count in part. Documents without tokens are not taken.
    Rows that repeat each other are told apart by nothing and stand side by side in
    the order.
    """
    names = [f"__{name}" for name in levels]
    labelled = docs.withColumns(
        {f"__{name}": F.coalesce(column.cast("string"), F.lit("unknown")) for name, column in levels.items()}
        | {"__tokens": F.coalesce(tokens.cast("long"), F.lit(0))}).where(F.col("__tokens") > 0)
    leaves = stage(labelled.groupBy(*names).agg(
        F.sum("__tokens").cast("double").alias("tokens"), F.count("*").alias("n")), "mixture-leaves")
    whole = F.floor(F.col("budget") / F.col("tokens"))
    plan = stage(leaf_budgets(leaves, names, weights, total_tokens, max_epochs).select(
        *names, whole.alias("__whole"), (F.col("budget") - whole * F.col("tokens")).alias("__rest"),
        F.ceil(F.col("n") / ORDERED_TOGETHER).alias("__parts")), "mixture-plan")
    # The order of an epoch is that of a seeded hash; a leaf is cut into parts by it.
    order = F.xxhash64(F.lit(seed), "__whole", *(F.col(c) for c in ("doc_id",) if c in docs.columns))
    ordered = labelled.join(broadcast_if_small(plan), names).withColumn("__order", order).withColumn(
        "__part", F.floor(F.pmod(F.shiftright("__order", 20), F.lit(1 << 40)) / F.lit(float(1 << 40)) * F.col("__parts")))
    parts = ordered.groupBy(*names, "__part").agg(F.sum("__tokens").alias("__size"))
    earlier = Window.partitionBy(*names).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stage(parts.select(*names, "__part", F.coalesce(F.sum("__size").over(earlier), F.lit(0)).alias("__start")), "mixture-parts")
    within = Window.partitionBy(*names, "__part").orderBy("__order", "__tokens").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("__rest") - F.col("__start") - F.coalesce(F.sum("__tokens").over(within), F.lit(0))
    partly = F.greatest(F.lit(0), F.least(F.col("__tokens"), F.ceil(F.col("__left"))))
    return (
        ordered.join(starts, [*names, "__part"]).withColumn("__left", left)
        .select(*(c for c in docs.columns if c not in ("mix_repeats", "mix_tokens")),
                (F.col("__whole") + (partly > 0).cast("long")).alias("mix_repeats"),
                (F.col("__whole") * F.col("__tokens") + partly).alias("mix_tokens"))
        .where(F.col("mix_repeats") > 0))
