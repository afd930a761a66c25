"""Connected components of a links table, by alternating star contraction.

Every round reattaches each node's neighbours to its smallest neighbour, first the
larger ones, then the rest; the links become stars around the smallest node of each
component. Each round is checkpointed to the shared folder, so a lost executor costs one
round at most, and only two numbers per round reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir


def _with_least_neighbour(links: DataFrame) -> DataFrame:
    """Each directed link (a, b) with ``least``: the smallest of a and its neighbours."""
    least = links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return links.join(least, "a")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (_with_least_neighbour(both).where("b > a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b"))


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    led = _with_least_neighbour(down)
    return (led.select(F.col("b").alias("a"), F.col("least").alias("b"))
               .union(led.select("a", F.col("least").alias("b")))
               .where("a <> b"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: long, not null).

    ``component`` is the smallest node reachable. Repeated links and links of a node to
    itself change nothing; without links the result is empty.
    """
    ensure_checkpoint_dir(links.sparkSession)
    state, seen = links.where("a <> b").distinct().checkpoint(eager=True), None
    while True:
        mark = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark[0] == 0 or mark == seen:
            break
        seen = mark
        state = _small_star(_large_star(state).distinct()).distinct().checkpoint(eager=True)
    members = state.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(state.select(F.col("b"), F.col("b"))).distinct()
