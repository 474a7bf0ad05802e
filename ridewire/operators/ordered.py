"""Ordered scans that stay balanced when one group holds a large share of the rows.

A plain ``Window.partitionBy(key).orderBy(...)`` puts every row of a key into one task,
so a hot taxi or a single global order (keys=()) would run on one core.  Here rows are
range-partitioned on (keys, order, tie-break) instead: every range partition ("bucket")
has about the same number of rows, and a hot key simply spans several consecutive
buckets.  Each computation is then done in two parts:

* inside a bucket, by a window over (bucket, keys), which is a slice of one range
  partition;
* across buckets, from a small per-(bucket, key) summary (one row per bucket and key
  present), whose window over keys spans at most the number of buckets.

The summary is joined back on (bucket, keys); adaptive execution broadcasts it when
its measured size is small and shuffles it otherwise.  Results are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewire.session import cut_lineage

BUCKET, TIE = "_bucket", "_tie"


def parts_for(df: DataFrame, rows: int = 100_000) -> int:
    """Into how many parts to deal ``df`` so that each has about ``rows`` rows, at least one for each core.

    Adaptive execution sizes parts by their compressed bytes, which says little about the memory that
    sorting many narrow rows takes.  A count keeps that memory the same however large the table is.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows))


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def range_buckets(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  buckets: int | None = None) -> DataFrame:
    """Range-partition ``df`` on (keys, order, tie-break) and tag each row's bucket.

    The tie-break makes rows with equal keys and order (such as exact copies) distinct,
    so even a group of identical rows is split across buckets.  The partition count is
    explicit, which keeps adaptive execution from merging buckets.

    The tagged frame is checkpointed to the shared folder: range bounds come from a
    sample, and every later step (local windows, summaries, a recomputation after a
    lost executor) must see the same bucket of each row.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = df.withColumn(TIE, F.monotonically_increasing_id())
    ranged = tagged.repartitionByRange(n, *_cols(keys), *_cols(order), F.col(TIE))
    return cut_lineage(ranged.withColumn(BUCKET, F.spark_partition_id()))


def _join_summary(rows: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join per-(bucket, key) summary values onto the rows.

    The summary's join columns are renamed first: both sides derive from the same
    frame, and fresh names keep the join condition unambiguous.
    """
    extra = [c for c in summary.columns if c != BUCKET and c not in keys]
    renamed = summary.select(F.col(BUCKET).alias("_s_bucket"),
                             *[F.col(k).alias(f"_s_key{i}") for i, k in enumerate(keys)],
                             *extra)
    cond = F.col(BUCKET) == F.col("_s_bucket")
    for i, k in enumerate(keys):
        cond = cond & F.col(k).eqNullSafe(F.col(f"_s_key{i}"))
    joined = rows.join(renamed, cond, "left")
    return joined.select(*rows.columns, *extra)


def with_prefix_max(ranged: DataFrame, keys: Sequence[str], order: Sequence[str],
                    value: str, out: str, inclusive: bool = False) -> DataFrame:
    """Add ``out``: the largest ``value`` of the rows before each row in ``order`` within
    its keys (including the row itself when ``inclusive``).  Null when there is none."""
    upper = Window.currentRow if inclusive else -1
    local_w = (Window.partitionBy(BUCKET, *keys).orderBy(*order, TIE)
               .rowsBetween(Window.unboundedPreceding, upper))
    local = ranged.withColumn("_local", F.max(value).over(local_w))
    summary = ranged.groupBy(BUCKET, *keys).agg(F.max(value).alias("_bmax"))
    carry_w = (Window.partitionBy(*keys).orderBy(BUCKET)
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = summary.select(BUCKET, *keys, F.max("_bmax").over(carry_w).alias("_carry"))
    joined = _join_summary(local, carry, keys)
    return joined.withColumn(out, F.greatest("_local", "_carry")).drop("_local", "_carry")


def with_neighbour(ranged: DataFrame, keys: Sequence[str], order: Sequence[str],
                   values: Sequence[str], prefix: str, direction: str = "next") -> DataFrame:
    """Add ``prefix + value`` for each of ``values``: the row after (``next``) or before
    (``prev``) in ``order`` within its keys, or null at the end of the group."""
    w = Window.partitionBy(BUCKET, *keys).orderBy(*order, TIE)
    step = F.lead if direction == "next" else F.lag
    packed = F.struct(*values)
    local = ranged.withColumn("_local", step(packed).over(w))
    rank_key = F.struct(*order, TIE)
    edge = F.min_by(packed, rank_key) if direction == "next" else F.max_by(packed, rank_key)
    summary = ranged.groupBy(BUCKET, *keys).agg(edge.alias("_edge"))
    across = Window.partitionBy(*keys).orderBy(BUCKET)
    carry = summary.select(BUCKET, *keys, step("_edge").over(across).alias("_carry"))
    joined = _join_summary(local, carry, keys)
    filled = joined.withColumn("_n", F.coalesce("_local", "_carry"))
    return filled.select(*[c for c in ranged.columns],
                         *[F.col(f"_n.{v}").alias(prefix + v) for v in values])


def with_max_so_far(df: DataFrame, keys: Sequence[str], wide: Column, narrow: Column, order: Sequence[str],
                    value: str, out: str) -> DataFrame:
    """Add ``out``: the largest ``value`` of the rows before each row in ``order`` within its keys.

    For rows that a natural scale cuts into small pieces, such as seconds of arrival or blocks of
    lines: ``narrow`` numbers the pieces and ``wide`` puts them into larger ones, both ascending with
    ``order``.  Only the rows of one piece are sorted together.  What came before a piece is known
    from the maxima of pieces, so nothing is stored and rows are shuffled once.  Null if nothing came
    before.
    """
    rows = df.withColumn("_wide", wide).withColumn("_narrow", narrow)
    earlier = (Window.unboundedPreceding, -1)
    tops = rows.groupBy(*keys, "_wide", "_narrow").agg(F.max(value).alias("_top"))
    before_wide = tops.groupBy(*keys, "_wide").agg(F.max("_top").alias("_top")).select(
        *keys, "_wide", F.max("_top").over(Window.partitionBy(*keys).orderBy("_wide").rowsBetween(*earlier)).alias("_far"))
    near = F.max("_top").over(Window.partitionBy(*keys, "_wide").orderBy("_narrow").rowsBetween(*earlier))
    piece = [*keys, "_wide", "_narrow"]
    before = tops.withColumn("_near", near).join(before_wide, [*keys, "_wide"]).select(
        *piece, F.greatest("_near", "_far").alias("_before"))
    own = F.max(value).over(Window.partitionBy(*piece).orderBy(*order).rowsBetween(*earlier))
    return rows.withColumn("_own", own).join(before, piece).select(
        *df.columns, F.greatest("_own", "_before").alias(out))


def with_numbers(df: DataFrame, order: Sequence[str], name: str, parts: int | None = None,
                 drop_copies: bool = False) -> DataFrame:
    """Number all rows from 0 in ``order``, without gaps and without one task seeing them all.

    With ``drop_copies``, one of the rows that are equal in all of ``order`` stays; they lie in one
    range partition anyway, so this needs no further shuffle.

    Rows are range-partitioned and sorted, so each knows its place within its partition.  A row's
    number is that place plus the rows of all earlier partitions, of which there is one count each.
    The placed rows are stored first: range bounds come from a sample and must not change.
    """
    n = parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = df.repartitionByRange(n, *_cols(order))
    if drop_copies:
        copy = F.row_number().over(Window.partitionBy(*_cols(order)).orderBy(*_cols(order)))
        placed = placed.withColumn("_copy", copy).filter("_copy = 1").drop("_copy")
    placed = placed.sortWithinPartitions(*_cols(order)).withColumn("_id", F.monotonically_increasing_id())
    # The id holds the partition above 33 bits of place.
    stored = cut_lineage(placed).withColumn("_part", F.shiftright("_id", 33)).withColumn(
        "_place", F.col("_id").bitwiseAND((1 << 33) - 1))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.groupBy("_part").agg(F.count("*").alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    return stored.join(F.broadcast(starts), "_part").select(
        (F.col("_start") + F.col("_place")).alias(name), *df.columns)
