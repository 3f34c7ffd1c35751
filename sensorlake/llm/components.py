"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.storage import stage


def components(links: DataFrame) -> DataFrame:
    """Give each node of ``links(a, b)`` the ``root`` that all nodes of its component share: ``(node, root)``.

    In each round every node joins the neighbour that comes first in an order
    drawn anew, and links are rewritten to the nodes that are left.  A constant
    share of the nodes goes each time, so long chains take few rounds too.  Node
    values are 64-bit integers; loops and repeated links do no harm.
    """
    links = stage(links.select("a", "b").where("a != b").distinct(), "links")
    roots = links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("root", F.col("node"))
    turn = 0
    while not links.isEmpty():
        turn += 1
        rank = lambda c: F.struct(F.xxhash64(c, F.lit(turn)).alias("rank"), F.col(c).alias("id"))
        both = links.union(links.select("b", "a"))
        moves = stage(both.groupBy("a").agg(F.least(F.min(rank("b")), F.first(rank("a")))["id"].alias("to")).where("a != to"), "moves")
        moved = lambda rows, c: rows.join(moves.withColumnRenamed("a", c), c, "left").withColumn(c, F.coalesce("to", c)).drop("to")
        roots = stage(moved(roots, "root"), "roots")
        links = stage(moved(moved(links, "a"), "b").select("a", "b").where("a != b").distinct(), "links")
    return roots.select("node", "root")
