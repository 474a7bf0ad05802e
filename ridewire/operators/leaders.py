"""The leading keys at every step of time, such as the busiest routes of each sliding window.

Things that count for many steps in a row are never repeated for each of them.  A key's count only
changes where a run starts or ends, and stays the same in between.  Each such stretch is cut into
aligned blocks of 1, 2, 4, ... steps, a few even for a long one.  Only the leaders of a block can lead
at one of its steps, so all other keys are dropped before single steps are looked at.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _in_blocks(stretches: DataFrame) -> DataFrame:
    """One row for each aligned block (``_block``, its first step, and ``_width``) that together make up
    the steps from ``_step`` up to, not including, ``_until``."""
    powers = F.sequence(F.lit(0), F.ceil(F.log2(F.col("_until") - F.col("_step"))).cast("int"))
    width = F.col("_width")
    inside = stretches.withColumn("_width", F.explode(F.transform(powers, lambda k: F.pow(F.lit(2), k).cast("long")))) \
        .withColumn("_first", F.ceil(F.col("_step") / width)).withColumn("_end", F.floor(F.col("_until") / width)) \
        .filter("_first < _end")
    # Blocks in pairs are part of a wider one; what is left over lies at the two ends.
    odd = F.array_compact(F.array(F.when(F.col("_first") % 2 != 0, F.col("_first")),
                                  F.when(F.col("_end") % 2 != 0, F.col("_end") - 1)))
    return inside.withColumn("_block", F.explode(odd)).withColumn("_block", F.col("_block") * width) \
        .drop("_step", "_until", "_first", "_end")


def leaders_per_step(runs: DataFrame, keys: Sequence[str], top: int, parts: int) -> DataFrame:
    """(_step, keys, rides, rank): the ``top`` keys of each step by the number of runs that cover it.

    ``runs`` has the ``keys`` and the first and last step of each run in ``_a`` and ``_b``.  Ties rank
    the smaller keys first.  Keys are dealt into ``parts`` tasks.
    """
    ends = F.explode(F.array(F.struct(F.col("_a").cast("long").alias("step"), F.lit(1).alias("change")),
                             F.struct((F.col("_b") + 1).cast("long").alias("step"), F.lit(-1).alias("change"))))
    changes = runs.filter("_a <= _b").select(*keys, ends.alias("_end")) \
        .groupBy(*keys, F.col("_end.step").alias("_step")).agg(F.sum("_end.change").alias("_change")) \
        .repartition(parts, *keys)
    in_order = Window.partitionBy(*keys).orderBy("_step")
    stretches = changes.select(*keys, "_step", F.lead("_step").over(in_order).alias("_until"),
                               F.sum("_change").over(in_order).alias("rides")).filter("rides > 0")
    best = [F.col("rides").desc(), *keys]
    place = F.row_number().over(Window.partitionBy("_width", "_block").orderBy(*best))
    blocks = _in_blocks(stretches).withColumn("rank", place).filter(F.col("rank") <= top)
    steps = blocks.select(*keys, "rides", F.explode(
        F.sequence(F.col("_block"), F.col("_block") + F.col("_width") - 1)).alias("_step"))
    rank = F.row_number().over(Window.partitionBy("_step").orderBy(*best)).cast("int")
    return steps.withColumn("rank", rank).filter(F.col("rank") <= top)
