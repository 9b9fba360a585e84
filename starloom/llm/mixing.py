"""Mixing sources to target weights: budgets that flow down a tree, then seeded epochs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.joins import bounded_broadcast
from starloom.session import checkpointed

#: Rows of a leaf are first totalled by the leading bits of their place in the epoch's order.
_SLICE_BITS = 12


def count_tokens(text: Column) -> Column:
    """About as many tokens as a byte-level tokenizer would make of a text; 0 for null.

    That is one for each word between white space, and three for every four bytes by which UTF-8
    exceeds one per character, so text without spaces counts, too.
    """
    more = F.octet_length(text) - F.length(text)
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")) + F.floor(more * 3 / 4), F.lit(0)).cast("long")


def share_budgets(leaves: DataFrame, levels: Sequence[str], weights: DataFrame, budget: float) -> DataFrame:
    """Tokens that each leaf of a tree is to give, as column ``share``.

    ``leaves`` has one row per leaf: the ``levels`` columns from the root down
    and ``supply``, the tokens it can give at most.  ``budget`` is the root's, at
    most all that the leaves supply.  ``weights`` has level, name, weight: a
    node's weight among its siblings, 1 where it is not listed.

    Each node's budget is divided among its children by weight.  A child that
    cannot use its part gives all it has, and the rest goes to its siblings by
    weight; one of weight 0 gives nothing.  A node never gets more than its leaves can give, so a shortage is
    met by siblings first and reaches other branches only when these run dry.
    """
    shares = leaves.withColumn("share", F.lit(float(budget)))
    for depth, level in enumerate(levels):
        above, node = list(levels[:depth]), list(levels[: depth + 1])
        listed = weights.where(F.col("level") == level).select(F.col("name").alias(level), "weight")
        nodes = (shares.groupBy(*node).agg(F.sum("supply").alias("most"), F.first("share").alias("given"))
                 .join(F.broadcast(listed), level, "left")
                 .withColumn("weight", F.greatest(F.coalesce("weight", F.lit(1.0)), F.lit(0.0))))
        fullness = F.when(F.col("weight") > 0, F.col("most") / F.col("weight")).otherwise(F.lit(float("inf")))
        siblings = Window.partitionBy(*[F.col(c) for c in above] or [F.lit(0)])
        ordered = siblings.orderBy("fullness", level)
        # The siblings that run dry are the first by supply per weight.  The level that the others
        # reach is the highest over all points at which the division between them could lie.
        level_of_rest = ((F.col("given") - F.sum("most").over(ordered.rowsBetween(Window.unboundedPreceding, -1)))
                         / F.sum("weight").over(ordered.rowsBetween(0, Window.unboundedFollowing)))
        first_level = F.col("given") / F.sum("weight").over(siblings)
        nodes = (nodes.withColumn("fullness", fullness)
                 .withColumn("water", F.when(F.col("weight") > 0, F.coalesce(level_of_rest, first_level)))
                 .withColumn("water", F.max("water").over(siblings))
                 .withColumn("part", F.least(F.col("most").cast("double"),
                                             F.coalesce(F.col("water") * F.col("weight"), F.lit(0.0)))))
        match = [F.col(f"l.{c}").eqNullSafe(F.col(f"n.{c}")) for c in node]
        shares = (shares.alias("l").join(nodes.alias("n"), match)
                  .select(*[f"l.{c}" for c in leaves.columns], F.col("n.part").alias("share")))
    return shares


def plan_mixture(docs: DataFrame, levels: Sequence[str], weights: DataFrame, fraction: float,
                 max_epochs: int = 1, seed: int = 0) -> DataFrame:
    """For each leaf of the tree: how many whole epochs to take and where the last, partial one ends.

    ``docs`` has doc_id, the ``levels`` columns and tokens.  The budget is
    ``fraction`` of all tokens, and a leaf can be read ``max_epochs`` times.
    In an epoch, documents come in the order of a seeded hash, so that a
    leaf's part is a prefix of it.  Returns levels, supply, share, epochs,
    last_place (null: no partial epoch).  The document that crosses the
    leaf's share is taken, so a leaf gives up to one document more.
    """
    docs = docs.withColumn("tokens", F.col("tokens").cast("long"))
    per_leaf = docs.groupBy(*levels).agg(F.sum("tokens").alias("once"))
    corpus = per_leaf.agg(F.sum("once")).first()[0] or 0
    leaves = per_leaf.withColumn("supply", F.col("once") * max_epochs)
    shares = share_budgets(leaves, levels, weights, min(corpus * max_epochs, corpus * fraction))
    shares = (shares.withColumn("epochs", F.when(F.col("once") > 0, F.floor(F.col("share") / F.col("once")))
                                .otherwise(0).cast("int"))
              .withColumn("rest", F.col("share") - F.col("epochs") * F.col("once")))
    shares = checkpointed(shares.select(*levels, "supply", "share", "epochs", "rest"))

    placed = _with_leaf(docs, shares, levels).withColumn("place", _place("doc_id", "epochs", seed))
    piece = F.shiftrightunsigned("place", 64 - _SLICE_BITS)
    so_far = Window.partitionBy(*levels).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    cut = (placed.groupBy(*levels, piece.alias("piece")).agg(F.sum("tokens").alias("n"), F.first("rest").alias("rest"))
           .withColumn("before", F.coalesce(F.sum("n").over(so_far), F.lit(0)))
           .where("before < rest").groupBy(*levels).agg(F.max_by("piece", "piece").alias("last_piece"),
                                                        F.max("before").alias("before")))
    cut = checkpointed(_join_levels(shares, cut, levels, ["last_piece", "before"]))
    edge = (_with_leaf(docs, cut, levels).withColumn("place", _place("doc_id", "epochs", seed))
            .where(F.shiftrightunsigned("place", 64 - _SLICE_BITS) == F.col("last_piece")))
    within = Window.partitionBy(*levels).orderBy(_unsigned("place")).rangeBetween(Window.unboundedPreceding, -1)
    last = (edge.groupBy(*levels, "place").agg(F.sum("tokens").alias("n"), F.first("rest").alias("rest"),
                                               F.first("before").alias("before"))
            .withColumn("upto", F.col("before") + F.coalesce(F.sum("n").over(within), F.lit(0)))
            .where("upto < rest").groupBy(*levels).agg(F.max(_unsigned("place")).alias("last_place")))
    return checkpointed(_join_levels(shares.drop("rest"), last, levels, ["last_place"]))


def _place(doc_id: str, epoch: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(epoch), F.col(doc_id))


def _unsigned(place: str) -> Column:
    """A key that orders 64-bit values as unsigned numbers: the lowest value becomes the smallest long."""
    return F.col(place).bitwiseXOR(F.lit(-(1 << 63)))


def _join_levels(left: DataFrame, right: DataFrame, levels: Sequence[str], columns: Sequence[str]) -> DataFrame:
    match = [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in levels]
    return (left.alias("l").join(right.alias("r"), match, "left")
            .select("l.*", *[F.col(f"r.{c}") for c in columns]))


def _with_leaf(docs: DataFrame, plan: DataFrame, levels: Sequence[str]) -> DataFrame:
    """``docs`` with the plan's columns of their leaf; the plan is broadcast while it is small."""
    match = [F.col(f"d.{c}").eqNullSafe(F.col(f"p.{c}")) for c in levels]
    rest = [F.col(f"p.{c}") for c in plan.columns if c not in levels]
    return docs.alias("d").join(bounded_broadcast(plan, 100_000).alias("p"), match).select("d.*", *rest)


def mix_sources(docs: DataFrame, levels: Sequence[str], weights: DataFrame, fraction: float,
                max_epochs: int = 1, seed: int = 0) -> DataFrame:
    """``docs`` with ``copies``: how often the mixture reads each document (0: not at all).

    ``docs`` has doc_id, tokens and the ``levels`` columns, and any others but ``copies``, which the new one replaces.  The levels form a tree
    from the root down, such as domain, language and source.  Nulls in a level
    are a node of their own.  See ``share_budgets`` for how the budget (``fraction``
    of all tokens) is divided and ``plan_mixture`` for how a leaf's documents are
    chosen.  The same seed and rows give the same choice; rows of equal doc_id
    in a leaf are chosen together.  A large leaf is never sorted in one task:
    its rows are totalled by slices of the hash order, and only the slice in
    which its share ends is ordered.
    """
    weighed = checkpointed(docs.select("doc_id", "tokens", *levels))  # texts are counted once, not at every step
    plan = plan_mixture(weighed, levels, weights, fraction, max_epochs, seed)
    whole = docs.select("doc_id", *levels, F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "copies"]).alias("row"))
    chosen = _with_leaf(whole, plan.select(*levels, "epochs", "last_place"), levels)
    partial = _place("doc_id", "epochs", seed).bitwiseXOR(F.lit(-(1 << 63))) <= F.col("last_place")
    return chosen.select("row.*", (F.col("epochs") + F.coalesce(partial.cast("int"), F.lit(0))).alias("copies"))
