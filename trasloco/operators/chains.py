"""Follows chains of pointers to their end by pointer jumping.

In every round each row takes over the pointer of the row it points to, so a
chain of a million rows is followed in about twenty rounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trasloco.operators.lineage import stabilise, stabilise_measured
from trasloco.operators.numbering import row_index


def chain_sums(links: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Each node with the sums of ``weights`` from it to the end of its chain, both included.

    ``links`` has a unique ``node``, its ``next`` node (null at the end) and the
    weights, which are whole numbers.  Nodes whose chain runs into a loop are
    left out; a ``next`` that isn't a node ends the chain too."""
    state = stabilise_measured(links.select("node", "next", *(F.col(w).cast("long").alias(w) for w in weights)))
    open_rows = None
    while True:
        left = state.where("next IS NOT NULL").count()
        if left in (0, open_rows):
            # chains that end get shorter in every round; if none did, the rest are loops
            return state.where("next IS NULL").drop("next")
        open_rows = left
        ahead = state.select(F.col("node").alias("next"), F.col("next").alias("_next"), *(F.col(w).alias(f"_{w}") for w in weights))
        state = stabilise_measured(state.join(ahead, "next", "left").select(
            "node", F.col("_next").alias("next"), *((F.col(w) + F.coalesce(f"_{w}", F.lit(0))).alias(w) for w in weights)))


def preorder(tree: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Nodes of a forest in display order: (node, level, position, below).

    ``tree`` has a unique ``node``, its ``parent`` (null at the top) and the
    columns by which siblings are in order.  ``position`` counts from 1 over the
    whole forest, each node right before all that lies below it, and ``below``
    counts these.  Nodes whose parents form a loop are left out.

    A walk around the tree enters and leaves each node once.  Every step knows
    the next one, so the walk is a chain, and the steps left on it give all three
    numbers, whatever the depth of the tree."""
    ordered = stabilise(row_index(tree, ["parent"], order_by, "place").select("node", "parent", "place"))
    earlier = ordered.select("parent", (F.col("place") - 1).alias("place"), F.col("node").alias("sibling"))
    first = ordered.where("place = 0 AND parent IS NOT NULL").select(F.col("parent").alias("node"), F.col("node").alias("child"))
    here, after = ordered.alias("here"), earlier.alias("after")
    same = F.col("here.parent").eqNullSafe(F.col("after.parent")) & (F.col("here.place") == F.col("after.place"))
    around = here.join(after, same, "left").select("here.node", "here.parent", "after.sibling").join(first, "node", "left")

    # the step that enters a node has an even number, the one that leaves it the odd number after it
    enter = F.struct((2 * F.col("node")).alias("node"), F.coalesce(2 * F.col("child"), 2 * F.col("node") + 1).alias("next"), F.lit(1).alias("entered"), F.lit(1).alias("depth"))
    leave = F.struct((2 * F.col("node") + 1).alias("node"), F.coalesce(2 * F.col("sibling"), 2 * F.col("parent") + 1).alias("next"), F.lit(0).alias("entered"), F.lit(-1).alias("depth"))
    steps = chain_sums(around.select(F.inline(F.array(enter, leave))), ["entered", "depth"])
    count = steps.agg(F.max("entered")).first()[0] or 0
    entering = F.col("node").bitwiseAND(F.lit(1)) == 0
    found = steps.groupBy(F.shiftright("node", 1).alias("node")).agg(
        F.max(F.when(entering, F.col("entered"))).alias("rest"), F.max(F.when(~entering, F.col("entered"))).alias("behind"), F.max(F.when(entering, F.col("depth"))).alias("depth"))
    return found.select("node", (1 - F.col("depth")).cast("int").alias("level"), (count + 1 - F.col("rest")).alias("position"), (F.col("rest") - F.col("behind") - 1).alias("below"))
