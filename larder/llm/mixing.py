"""Choosing documents so that sources meet target weights.

Weights are given for the branches of a tree, such as domain, language and
source.  A branch that hasn't enough text passes what is missing to its
siblings first, and only what they can't take goes up the tree.  Each leaf then
takes whole passes over its documents and, for the rest of its budget, the first
documents of one more pass in a seeded order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from larder.llm.scratch import Scratch

MOST_LEAVES = 100_000
"""So many leaves are planned on the driver, one small row for each; more are planned as tables."""
BINS = 4096
MOST_PASSES = 4.0


def share_out(budget: float, wants: dict, room: dict) -> dict:
    """Split a budget in proportion to ``wants``; who has less room takes all of it, and the others share the rest."""
    out, left = {}, {k for k in wants if wants[k] > 0 and room[k] > 0}
    while left:
        unit = budget / sum(wants[k] for k in left)
        full = {k for k in left if room[k] <= unit * wants[k]}
        if not full:
            return out | {k: unit * wants[k] for k in left}
        for k in full:
            out[k] = room[k]
            budget -= room[k]
        left -= full
        budget = max(budget, 0.0)
    return out


def plan_budgets(tokens: dict[tuple, int], weights: dict[tuple, float], total: float, passes: float) -> dict[tuple, float]:
    """Tokens that each leaf should give; ``weights`` holds branches by their path, others weigh 1.

    Leaves in a branch without weight give nothing, so they aren't counted as room either.
    """
    plan: dict[tuple, float] = {}
    tokens = {k: v for k, v in tokens.items() if all(weights.get(k[: n + 1], 1.0) > 0 for n in range(len(k)))}

    def descend(path: tuple, budget: float, leaves: list[tuple]) -> None:
        if leaves == [path]:
            plan[path] = budget
            return
        branches: dict[tuple, list[tuple]] = {}
        for leaf in leaves:
            branches.setdefault(leaf[: len(path) + 1], []).append(leaf)
        room = {k: passes * sum(tokens[x] for x in v) for k, v in branches.items()}
        for k, part in share_out(budget, {k: weights.get(k, 1.0) for k in branches}, room).items():
            descend(k, part, branches[k])

    if tokens:
        descend((), min(total, passes * sum(tokens.values())), sorted(tokens, key=str))
    return plan


def matched(df: DataFrame, other: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """``df`` with the other columns of ``other``'s row of the same keys; null equals null."""
    keyed = other.withColumnsRenamed({n: f"of_{n}" for n in keys})
    same = F.lit(True)
    for n in keys:
        same = same & F.col(n).eqNullSafe(F.col(f"of_{n}"))
    return df.join(keyed, same, how).drop(*[f"of_{n}" for n in keys])


def plan_tables(leaves: DataFrame, names: list[str], weights: dict[tuple, float], total: float, passes: float, scratch: Scratch) -> DataFrame:
    """What ``plan_budgets`` returns, as column ``budget`` of ``leaves``, for any number of leaves.

    Siblings share a budget by one number of tokens for each unit of weight.  It
    starts as if all had enough room and rises until those without room are the
    same as before, so no group of siblings is ever gathered in one place.
    """
    spark = leaves.sparkSession
    for depth in range(1, len(names) + 1):
        given = [(*k, float(w)) for k, w in weights.items() if len(k) == depth]
        table = spark.createDataFrame(given, ", ".join(f"{n} string" for n in names[:depth]) + ", given double")
        leaves = matched(leaves, F.broadcast(table), names[:depth], "left").withColumn(f"want{depth}", F.coalesce("given", F.lit(1.0))).drop("given")
        leaves = leaves.where(F.col(f"want{depth}") > 0)
    leaves = scratch.write(leaves)
    plan = leaves.agg(F.least(F.lit(float(total)), F.sum("tokens") * passes).alias("budget"))
    for depth in range(1, len(names) + 1):
        path, parent = names[:depth], names[: depth - 1]
        branches = leaves.groupBy(*path).agg(F.max(f"want{depth}").alias("want"), (F.sum("tokens") * passes).alias("room"))
        branches = scratch.write(matched(branches, plan, parent))
        units = branches.groupBy(*parent).agg((F.max("budget") / F.sum("want")).alias("unit"))
        full, known, before = F.col("room") <= F.col("unit") * F.col("want"), 0, -1
        while known != before:
            left, spare = F.sum(F.when(~full, F.col("want"))), F.max("budget") - F.sum(F.when(full, F.col("room")).otherwise(0.0))
            unit = F.when(left > 0, F.greatest(F.max("unit"), spare / left)).otherwise(float("inf"))
            units = scratch.write(matched(branches, units.select(*parent, "unit"), parent).groupBy(*parent).agg(unit.alias("unit"), F.count(F.when(full, 1)).alias("full")))
            known, before = units.agg(F.sum("full")).first()[0], known
        plan = scratch.write(matched(branches, units.select(*parent, "unit"), parent).select(*path, F.least("room", F.col("unit") * F.col("want")).alias("budget")))
    return matched(leaves.select(*names, "tokens"), plan, names)


def token_count(text: Column) -> Column:
    """Runs of characters other than spaces, tabs and line breaks; none in a null or empty text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("bigint")


def mix_sources(documents: DataFrame, levels: dict[str, Column], weights: dict[tuple, float] | None = None,
                total_tokens: float | None = None, passes: float = MOST_PASSES, seed: int = 11) -> DataFrame:
    """The chosen documents with ``n_tokens`` and ``copies`` (how often the mixture holds each).

    ``levels`` are the tree's columns from the top; null is a branch like any
    other.  ``total_tokens`` defaults to what the documents hold.  Documents
    without tokens are never chosen.  Rows with the same id have the same place
    in the order and are chosen together.  Other columns stay; columns with the
    two names are replaced.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark)
    names = [f"level{n}" for n in range(len(levels))]
    leaf = [c.cast("string").alias(n) for n, c in zip(names, levels.values(), strict=True)]
    sizes = scratch.write(documents.select("doc_id", *leaf, token_count(F.col("text")).alias("tokens")).where("tokens > 0"))
    leaves = scratch.write(sizes.groupBy(*names).agg(F.sum("tokens").alias("tokens")))
    count, held = leaves.agg(F.count("*"), F.sum("tokens")).first()
    few, total = count <= MOST_LEAVES, total_tokens or held or 0
    if few:
        tokens = {tuple(r[n] for n in names): r["tokens"] for r in leaves.collect()}
        plan = plan_budgets(tokens, weights or {}, total, passes)
        planned = spark.createDataFrame([(*k, tokens[k], float(v)) for k, v in plan.items()], ", ".join(f"{n} string" for n in names) + ", tokens bigint, budget double")
    else:
        planned = plan_tables(leaves, names, weights or {}, total, passes, scratch)
    over = F.col("budget") % F.col("tokens")
    budgets = scratch.write(planned.select(*names, F.round((F.col("budget") - over) / F.col("tokens")).cast("int").alias("whole"), over.cast("bigint").alias("rest")))

    def with_leaf(df: DataFrame, plan: DataFrame) -> DataFrame:
        """``df`` with its leaf's row of ``plan``, which is sent to all executors only if it is small."""
        return matched(df, F.broadcast(plan) if few else plan, names)

    def placed(df: DataFrame, plan: DataFrame) -> DataFrame:
        """``place`` is a document's spot in its leaf's last, partial pass; it differs from pass to pass."""
        return with_leaf(df, plan).withColumn("place", F.xxhash64(F.lit(seed), "whole", "doc_id"))

    bin_of = F.shiftright("place", 52) + BINS // 2
    ordered = placed(sizes, budgets).withColumn("bin", bin_of)
    # Sums of a few thousand bins for each leaf show in which bin its budget ends; only that bin is ordered row by row.
    bins = ordered.groupBy(*names, "bin", "rest").agg(F.sum("tokens").alias("tokens"))
    before = F.coalesce(F.sum("tokens").over(Window.partitionBy(*names).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cuts = bins.withColumn("before", before).where("before <= rest and before + tokens > rest").select(*names, F.col("bin").alias("cut"), "before")
    within = with_leaf(ordered, cuts).where("bin = cut")
    running = F.sum("tokens").over(Window.partitionBy(*names).orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    ends = within.withColumn("sum", F.col("before") + running).groupBy(*names).agg(
        F.min(F.when(F.col("sum") > F.col("rest"), F.col("place"))).alias("stop"))
    final = scratch.write(matched(budgets, ends, names, "left"))

    others = [c for c in documents.columns if c not in ("n_tokens", "copies")]
    full = documents.select(F.struct(*others).alias("row"), "doc_id", *leaf, token_count(F.col("text")).alias("n_tokens")).where("n_tokens > 0")
    copies = F.col("whole") + F.when(F.col("place") < F.col("stop"), 1).otherwise(0)
    return placed(full, final).withColumn("copies", copies).where("copies > 0").select("row.*", "n_tokens", "copies")
