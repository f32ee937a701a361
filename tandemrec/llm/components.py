"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tandemrec.llm.storage import stored


def _point_to_least(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Hang neighbours on the least node around them.

    ``edges`` hold ``src > dst``. With ``both_ways`` every node hangs its larger
    neighbours on the least node it knows; otherwise it hangs itself and its
    smaller neighbours there. Both keep the components as they are.
    """
    links = edges
    if both_ways:
        links = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = links.groupBy("src").agg(F.min("dst").alias("least"))
    least = least.select("src", F.least("src", "least").alias("least"))
    hung = links.join(least, "src")
    if both_ways:
        hung = hung.where("dst > src").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    else:
        hung = (hung.select(F.explode(F.array("src", "dst")).alias("src"), F.col("least").alias("dst")))
    return hung.where("src > dst").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node with an edge; the component is its least node.

    ``edges`` has the long columns ``src`` and ``dst`` in any direction, repeats
    and loops allowed. Alternating star contraction: the least node of a
    component ends as the centre of a star, after a number of rounds that grows
    with the logarithm of the longest chain. Each round is aggregated before it
    is joined, and its table is stored, so no task holds a component.
    """
    now = stored(edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
                 .where("src > dst").distinct(), "edges")
    digest = F.coalesce(F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)")), F.lit(0))
    before = None
    while True:
        after = now.agg(F.count("*"), digest).first()
        if after == before or after[0] == 0:
            return now.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(
                now.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct())
        before = after
        now = stored(_point_to_least(_point_to_least(now, True), False), "edges")
