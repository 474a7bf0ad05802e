"""The per-taxi running count of non-null totals as an add/retract changelog.

Over a whole table the changelog is determined by two facts per taxi: its final count
N and whether its first row (in arrival order) had a null total.  A first row emits an
add of 1 (or 0 when its total is null); every later row with a total retracts the old
count and adds the new one.  So the adds are lo..N and the retracts lo..N-1, where lo
is 0 or 1.  The per-taxi facts come from one partially aggregated group-by; the output
rows are then generated in chunks spread over tasks, so a hot taxi's long changelog
is produced in parallel and never held as one array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewire.operators.trip_stats import arrival_key

# Changelog values generated per chunk row.
CHUNK = 100_000


def count_changelog(trips: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Rows (is_add, medallion, countTotal) of the running count's changelog."""
    facts = trips.groupBy("medallion").agg(
        F.count("total").alias("n"),
        F.min_by(F.col("total").isNull(), arrival_key()).alias("first_null"))
    facts = facts.withColumn("lo", F.when(F.col("first_null"), F.lit(0)).otherwise(F.lit(1))
                             .cast("long"))
    chunks = facts.withColumn(
        "c", F.explode(F.sequence(F.lit(0).cast("long"),
                                  F.floor((F.col("n") - F.col("lo")) / chunk).cast("long"))))
    chunks = chunks.withColumn("a", F.col("lo") + F.col("c") * chunk).withColumn(
        "b", F.least(F.col("a") + chunk - 1, F.col("n")))
    spread = chunks.repartition("medallion", "c")
    values = spread.withColumn("countTotal", F.explode(F.sequence("a", "b")))
    flags = F.when(F.col("countTotal") < F.col("n"), F.array(F.lit(True), F.lit(False))) \
        .otherwise(F.array(F.lit(True)))
    return values.select(F.explode(flags).alias("is_add"), "medallion", "countTotal")
