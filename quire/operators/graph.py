"""Connected components of an undirected edge list, as iterated DataFrame joins.

Every node starts labelled with its own name. Each round takes, for every node,
the smallest label among itself and its neighbours, then jumps once through the
label (a node adopts its label's label when smaller), which shortens long
chains quickly. When no label changes, every node holds the smallest node name
of its component. All steps are joins and partially aggregated minimums, so a
giant component never gathers in one task. Each round's labels are written to
the checkpoint folder and read back, which bounds the lineage.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.session import work_folder


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """node, component (smallest node name in its component) for every node of ``edges`` (src, dst)."""
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    folder = work_folder(spark, "components")
    both.write.mode("overwrite").parquet(f"{folder}/edges")
    links = spark.read.parquet(f"{folder}/edges")
    labels = links.groupBy(F.col("src").alias("node")).agg(
        F.least(F.col("src"), F.min("dst")).alias("label")
    )
    labels.write.mode("overwrite").parquet(f"{folder}/labels_start")
    labels = spark.read.parquet(f"{folder}/labels_start")
    for round_no in count():  # labels only get smaller, so they settle
        spread = links.join(labels.withColumnRenamed("node", "dst"), "dst").groupBy(
            F.col("src").alias("node")
        ).agg(F.min("label").alias("_nb"))
        step = labels.join(spread, "node", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("_nb"), F.col("label"))).alias("label")
        )
        hop = step.alias("a").join(
            step.select(F.col("node").alias("_l"), F.col("label").alias("_ll")).alias("b"),
            F.col("a.label") == F.col("b._l"),
            "left",
        ).select("node", F.least(F.col("label"), F.coalesce(F.col("_ll"), F.col("label"))).alias("label"))
        next_path = f"{folder}/labels_{round_no}"
        hop.write.mode("overwrite").parquet(next_path)
        nxt = spark.read.parquet(next_path)
        changed = nxt.join(labels, "node").where(nxt["label"] != labels["label"]).limit(1).count()
        labels = nxt
        if changed == 0:
            break
    return labels.select("node", F.col("label").alias("component"))
