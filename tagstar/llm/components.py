"""Connected components by contraction, for graphs with dense parts.

Each round every node takes its smallest neighbour as parent, parents are
followed a few steps, and links are renamed to them.  Links inside a group
that has found its name disappear, so a dense group costs its links once.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstar.session import new_run_dir

STEPS = 3


def component_names(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node that each node of ``links`` (``src, dst``) can reach.

    Nodes are integers.  Loops and repeated links do no harm; a graph without
    links gives no row.
    """
    spark, folder, written = links.sparkSession, new_run_dir(links.sparkSession, "components"), count()

    def saved(df: DataFrame) -> DataFrame:
        """``df`` from a file: later rounds plan with its true size and never compute it again."""
        path = f"{folder}/{next(written)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    links = saved(links.select("src", "dst").where("src != dst").distinct())
    rounds = []
    while not links.isEmpty():
        ends = links.select("src", "dst").union(links.select("dst", "src"))
        parents = saved(ends.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("near"))
                              .select("node", F.least("node", "near").alias("parent")))
        for _ in range(STEPS):
            above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("next"))
            parents = parents.join(above, "parent").select("node", F.col("next").alias("parent"))
        parents = saved(parents)
        rounds.append(parents)
        for end in ("src", "dst"):
            links = links.join(parents.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("parent", end)
        links = saved(links.where("src != dst").select("src", "dst").distinct())
    if not rounds:
        return links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    named = rounds[0].withColumnRenamed("parent", "component")
    for later in rounds[1:]:
        named = (named.join(later.select(F.col("node").alias("component"), F.col("parent").alias("next")), "component", "left")
                 .select("node", F.coalesce("next", "component").alias("component")))
    return named
