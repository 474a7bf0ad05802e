"""Mixing sources to target weights by Efraimidis-Spirakis sampling, with SQL functions only.

A source takes whole epochs of all its documents first; the rest of its token budget is
sampled.  Each document draws an exponential key, -ln(u) / quality weight, and the documents
with the smallest keys are taken until the budget is reached; the last one gives only the
words that still fit.

The running total over a source's keys is found in two steps, so that no task sorts a whole
source: totals of key ranges first, then an ordered sum inside the one range in which the
budget ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewire.llm.columns import put_back, set_aside
from ridewire.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of a source in one key range, about.
RANGE_DOCUMENTS = 10_000


def source_targets(sources: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """``sources`` (source, source_size) with the words each should give, in ``target``.

    Sources in code-point order, null last, have the ``weights`` in turn and divide ``share``
    times all words by them.  A target stops at ``most`` times its source's size, and what is
    over goes to the others by weight until no target is above its limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    limited = sources.withColumn("_w", F.element_at(F.array(*[F.lit(w) for w in weights]), turn)) \
        .withColumn("_limit", most * F.col("source_size"))
    # In the order of limit per weight, the sources at their limit come first.  What the
    # limits so far leave, divided by the weights from here on, is the level of the rest.
    rest = Window.orderBy(F.col("_limit") / F.col("_w"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    before = rest.rowsBetween(Window.unboundedPreceding, -1)
    level = ((share * F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0)))
             / (F.sum("_w").over(everything) - F.coalesce(F.sum("_w").over(before), F.lit(0))))
    free = F.when(F.col("_level") * F.col("_w") < F.col("_limit"), F.col("_level"))
    return (limited.withColumn("_level", level).withColumn("_level", F.max(free).over(everything))
            .withColumn("target", F.least("_limit", F.coalesce(F.col("_level") * F.col("_w"), "_limit"))
                        .cast("double"))
            .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, quality: DataFrame | None = None, weights: tuple[int, ...] = (3, 1, 2),
                share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """(doc_id, text_hash, size, source, source_size, target, taken) for every row of ``docs``.

    ``docs`` has doc_id, text and source; ``size`` is the text's number of words, 0 for null.
    ``taken`` counts the words that the mix takes from the document, epochs included; over a
    source it adds up to the target, rounded.  ``quality`` (doc_id, weight) sets weights above
    0; the largest counts where an id repeats, and 1 where it has none.  The same rows give the
    same mix on every run, in any order.
    """
    sized = docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"),
                        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    if quality is None:
        sized = sized.withColumn("weight", F.lit(1.0))
    else:
        best = quality.filter("weight > 0").groupBy("doc_id").agg(F.max("weight").cast("double").alias("weight"))
        sized = sized.join(best, "doc_id", "left").withColumn("weight", F.coalesce("weight", F.lit(1.0)))
    chance = (F.shiftrightunsigned(F.xxhash64("doc_id", "text_hash", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    keyed = cut_lineage(sized.withColumn("key", -F.log(chance) / F.col("weight")))

    totals = keyed.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_rows"),
                                         F.min("weight").alias("_least"))
    targets = source_targets(totals.select("source", "source_size"), weights, share, most)
    plan = (totals.drop("source_size").withColumnRenamed("source", "_source")
            .join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
            .withColumn("_budget", F.round("target").cast("long"))
            .withColumn("_epochs", F.coalesce(F.expr("_budget div nullif(source_size, 0)"), F.lit(0)))
            .withColumn("_budget", F.col("_budget") - F.col("_epochs") * F.col("source_size")))
    plan = cut_lineage(plan.withColumnRenamed("source", "_source"))

    # Keys of the least weight spread evenly over the ranges; other weights lean to the front.
    spread = 1 - F.exp(-F.col("key") * F.col("_least"))
    ranged = keyed.join(plan, F.col("source").eqNullSafe(F.col("_source"))).drop("_source") \
        .withColumn("_range", F.floor(spread * F.ceil(F.col("_rows") / RANGE_DOCUMENTS)))
    so_far = Window.partitionBy("_s").orderBy("_r").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = (ranged.groupBy(F.col("source").alias("_s"), F.col("_range").alias("_r"))
            .agg(F.sum("size").alias("_in"), F.first("_budget").alias("_b"))
            .withColumn("_before", F.sum("_in").over(so_far) - F.col("_in"))
            .filter("_before <= _b and _b < _before + _in").select("_s", "_r", "_before"))
    placed = ranged.join(ends, F.col("source").eqNullSafe(F.col("_s")), "left").drop("_s")
    in_order = Window.partitionBy("source").orderBy("key", "doc_id", "text_hash", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    room = F.col("_budget") - F.col("_before") - F.coalesce(F.sum("size").over(in_order), F.lit(0))
    split = placed.filter("_range = _r").withColumn(
        "_part", F.greatest(F.lit(0), F.least("size", room)).cast("long"))
    # Where no range holds the end, the budget is 0: sources without words.
    whole = placed.filter("_r is null or _range != _r").withColumn(
        "_part", F.when(F.col("_range") < F.col("_r"), F.col("size")).otherwise(0).cast("long"))
    return whole.unionByName(split).select(
        "doc_id", "text_hash", "size", "source", "source_size", "target",
        (F.col("_epochs") * F.col("size") + F.col("_part")).alias("taken"))


def take_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents of a mix: one row for each time a document is taken.

    ``mix`` is what ``mix_sources`` returned for ``docs``.  Where the mix takes only some words
    of a document, its text ends after them.  Documents of which it takes none are left out.
    Other columns stay, whatever their names.
    """
    taken = mix.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "size", "taken") \
        .withColumnsRenamed({"size": "_size", "taken": "_taken"})
    names, key = docs.columns, ["_id", "_hash"]
    docs = set_aside(docs).withColumn("_text_hash", F.xxhash64("text"))
    match = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash"))
    if not taken.groupBy(*key).count().filter("count > 1").isEmpty():
        # Equal rows are told apart by number, so that each gets one share.
        taken = taken.withColumn("_n", F.row_number().over(Window.partitionBy(*key).orderBy("_taken")))
        docs = docs.withColumn("_copy", F.row_number().over(
            Window.partitionBy("doc_id", "_text_hash").orderBy(F.lit(0))))
        match = match & (F.col("_copy") == F.col("_n"))
    words = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    part = (F.col("_taken") % F.col("_size")).cast("int")
    texts = F.concat(F.array_repeat("text", F.expr("_taken div _size").cast("int")),
                     F.when(part > 0, F.array(F.array_join(F.slice(words, F.lit(1), part), "")))
                     .otherwise(F.array().cast("array<string>")))
    taken_texts = docs.join(taken.filter("_taken > 0"), match).select("doc_id", "_others", F.explode(texts).alias("text"))
    return put_back(taken_texts, names)
