"""Split all-pairs comparisons within groups of any size into bounded tasks, without materializing pairs."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from formlake.llm.frames import broadcast_if_small
from formlake.session import materialize


def assign_tiles(members: DataFrame, key: str, capacity: int) -> DataFrame:
    """Assign each member to a ``block`` of its ``group``, and emit one row per ``tile`` that includes it.

    A block's total ``weight`` is about ``capacity``. A tile pairs a ``low`` and a ``high`` block of
    the same group; a small group is a single tile. Each pair of members is covered by exactly one
    tile, the one pairing their blocks, unless both are in the group's largest ``clique`` by weight.
    A clique (null if none) identifies members whose relationship is already known, so a very large
    group of duplicates takes only linear work.
    """
    cliques = members.groupBy("group", "clique").agg(F.sum("weight").alias("weight"))
    largest_clique = F.max(when(col("clique").isNotNull(), struct("weight", "clique")))
    layout = (
        cliques.groupBy("group")
        .agg(F.sum("weight").alias("total"), largest_clique.alias("heaviest"))
        .filter(col("total") > capacity)
        .select(
            "group",
            col("heaviest.clique").alias("settled"),
            ceil(expr("total - zeroifnull(heaviest.weight)") / capacity).alias(
                "open_blocks"
            ),
            ceil(col("heaviest.weight") / capacity).alias("settled_blocks"),
        )
    )
    in_largest_clique = col("clique") == col("settled")
    n_other_blocks = coalesce("open_blocks", lit(1))
    n_clique_blocks = zeroifnull("settled_blocks")
    key_hash = xxhash64(key)
    block = when(
        in_largest_clique, n_other_blocks + pmod(key_hash, n_clique_blocks)
    ).otherwise(pmod(key_hash, n_other_blocks))
    n_partners = when(in_largest_clique, n_other_blocks).otherwise(
        n_other_blocks + n_clique_blocks
    )
    return (
        members.join(broadcast_if_small(materialize(layout)), "group", "left")
        .select(
            *members.columns,
            block.alias("block"),
            explode(when(n_partners > 0, sequence(lit(0), n_partners - 1))).alias(
                "partner"
            ),
        )
        .withColumn(
            "tile",
            expr(
                "struct(group, least(block, partner) low, greatest(block, partner) high)"
            ),
        )
        .drop("group", "partner", "weight")
    )


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node in its connected component, given edges ``(left[i], right[i])``.

    Tasks emit these labels instead of edges, since one row per node preserves connectivity.
    """
    labels = np.arange(n_nodes)
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((parent_labels := labels[labels]) != labels).any():
            labels = parent_labels
    return labels
