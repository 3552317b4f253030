"""Training-log analytics: the best loss so far of each run.

A running minimum over one run is a prefix scan.  A window over the whole run
would put a long (or hot) run into one task, so the scan is done in two
levels: the minimum of every block of ``every`` steps is a partially
aggregated ``groupBy``, and the running minimum then runs over block minima
(``every`` times fewer rows), itself split into segments whose prefixes are
combined the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def counted_steps(log: DataFrame) -> DataFrame:
    """One row per (run, step): exact copies once; for a step logged again with
    other values, the latest ``logged_at`` wins, then the smaller loss."""
    order = Window.partitionBy("run_id", "step").orderBy(
        F.col("logged_at").desc(), F.col("loss").asc_nulls_last())
    return (log.repartition("run_id", "step").dropDuplicates()
               .withColumn("_rn", F.row_number().over(order))
               .filter(F.col("_rn") == 1).drop("_rn"))


def best_loss_so_far(log: DataFrame, every: int = 100, blocks_per_segment: int = 10_000) -> DataFrame:
    """``run_id, epoch, step, best_loss`` at every ``every``-th counted step.

    Null and NaN losses are skipped; infinite ones count.  A step is reported
    only once some loss has been seen at or before it.
    """
    steps = counted_steps(log)
    valid = F.col("loss").isNotNull() & ~F.isnan("loss")
    # Block b holds steps (b-1)*every+1 .. b*every, so a reported step closes
    # its block.
    block = F.ceil(F.col("step") / F.lit(every)).cast("long")
    blocks = (steps.filter(valid).groupBy("run_id", block.alias("_block"))
                   .agg(F.min("loss").alias("_bmin"))
                   .select("run_id", F.lit(None).cast("int").alias("epoch"),
                           F.lit(None).cast("long").alias("step"), "_block", "_bmin"))
    reported = steps.filter(F.col("step") % every == 0).select(
        "run_id", "epoch", "step", block.alias("_block"), F.lit(None).cast("double").alias("_bmin"))
    combined = blocks.unionByName(reported).withColumn(
        "_seg", F.floor(F.col("_block") / F.lit(blocks_per_segment)))
    # Running minimum within each segment of blocks; peers of one block (its
    # minimum and its reported step) share the frame.
    in_seg = Window.partitionBy("run_id", "_seg").orderBy("_block") \
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    combined = combined.withColumn("_run", F.min("_bmin").over(in_seg))
    # Minimum over all earlier segments of the same run (one row per segment).
    earlier = Window.partitionBy("run_id").orderBy("_seg") \
        .rowsBetween(Window.unboundedPreceding, -1)
    segments = (combined.groupBy("run_id", "_seg").agg(F.min("_bmin").alias("_smin"))
                        .withColumn("_prev", F.min("_smin").over(earlier))
                        .select("run_id", "_seg", "_prev"))
    result = (combined.filter(F.col("step").isNotNull())
                      .join(segments, ["run_id", "_seg"], "inner")
                      .withColumn("best_loss", F.least("_run", "_prev")))
    return (result.filter(F.col("best_loss").isNotNull())
                  .select("run_id", "epoch", "step", "best_loss"))
