"""Mixing sources to target weights by weighted fair queueing.

Every document gets a virtual finish time: the words its source has given up to and including it, in shuffled
order, divided by the source's target. Served in that order all sources progress at the same rate, and the mix is
cut where the word budget is used up. Sources may go round more than once, up to ``max_epochs``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from barwise.llm.words import word_count
from barwise.session import materialize

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3


def running_total(df: DataFrame, order: Sequence[Column | str], value: str, name: str) -> DataFrame:
    """``df`` with ``name``, the sum of ``value`` over all rows up to each one in a global order.

    Rows are range-partitioned by the order, summed within each partition, and the partitions' totals (one row
    each) are carried over, so no task sees more than its range. Rows equal in ``order`` count one after another.
    """
    keys = [f"_key{i}" for i in range(len(order))]
    ranged = df.select("*", *[F.expr(c).alias(k) if isinstance(c, str) else c.alias(k) for c, k in zip(order, keys)])
    ranged = materialize(ranged.repartitionByRange(*keys).withColumn("_part", F.spark_partition_id()))
    totals = ranged.groupBy("_part").agg(F.sum(value).alias("_sum")).select(
        F.col("_part").alias("_range"),
        (F.sum("_sum").over(Window.orderBy("_part")) - F.col("_sum")).alias("_before"))
    within = Window.partitionBy("_part").orderBy(*keys).rowsBetween(Window.unboundedPreceding, 0)
    return ranged.withColumn(name, F.sum(value).over(within)).join(
        F.broadcast(totals), F.col("_part") == F.col("_range")).withColumn(
        name, F.col(name) + F.col("_before")).drop("_part", "_range", "_before", *keys)


def source_targets(sized: DataFrame, weights: Sequence[int] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``target`` and ``before``, the size of the
    sources ahead of it.

    Sources take the weights in turn, by code point with null last, and share the size of the whole corpus. No
    target exceeds ``max_epochs`` times its source; what that leaves over goes to the others by weight. A source
    is full if its limit for one unit of weight lies below the level at which the rest would share the remainder.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("room", F.col("source").asc_nulls_last())
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).select(
        "source", "source_size", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).alias("weight"),
        (F.sum("source_size").over(by_name.rowsBetween(Window.unboundedPreceding, 0)) - F.col("source_size")).alias("before"))
    sources = sources.withColumn("room", max_epochs * F.col("source_size") / F.col("weight"))
    limit = max_epochs * F.col("source_size")
    level = (F.sum("source_size").over(everything)
             - (F.sum(limit).over(filling.rowsBetween(Window.unboundedPreceding, 0)) - limit)
             ) / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    sources = sources.withColumn("level", level)
    shared = F.min(F.when(F.col("level") < F.col("room"), F.struct("room", "level"))).over(everything)["level"]
    return sources.withColumn("shared", shared).select(
        "source", "source_size", "before",
        F.least(limit.cast("double"), F.coalesce(F.col("shared") * F.col("weight"), limit.cast("double"))).alias("target"))


def mix(docs: DataFrame, weights: Sequence[int] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """How often each document enters the mix.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``, ``copies`` and ``taken``
    (words taken, repeats counted), one row per input row. The order within a source is a hash of doc_id and seed,
    so reruns agree. Documents are taken whole; a source misses its target by less than its largest document.
    Empty and null texts have size 0 and enter with their neighbours in the order.
    """
    sized = docs.select("doc_id", "source", word_count("text").alias("size"))
    targets = source_targets(sized, weights, max_epochs)
    shuffled = F.xxhash64("doc_id", F.lit(seed))
    placed = running_total(sized, [F.col("source").isNull(), "source", shuffled, "doc_id"], "size", "upto")
    placed = placed.withColumn("_row", F.monotonically_increasing_id())
    placed = materialize(placed.join(F.broadcast(targets.withColumnRenamed("source", "_source")),
                                     F.col("source").eqNullSafe(F.col("_source"))).drop("_source"))
    epochs = F.greatest(F.lit(1), F.ceil(F.col("target") / F.greatest("source_size", F.lit(1)))).cast("int")
    finish = (F.col("epoch") * F.col("source_size") + F.col("upto") - F.col("before")) / F.greatest("target", F.lit(1.0))
    queue = placed.select("_row", "size", "source_size", "upto", "before", "target",
                          F.explode(F.sequence(F.lit(0), epochs - 1)).alias("epoch")).select(
        "_row", "size", "epoch", finish.alias("finish"))
    served = running_total(queue, ["finish", "_row", "epoch"], "size", "served")
    budget = sized.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("budget"))
    taken = served.join(F.broadcast(budget), F.col("served") <= F.col("budget")).groupBy(
        F.col("_row").alias("_taken")).agg(F.count("*").alias("copies"))
    return placed.join(taken, F.col("_row") == F.col("_taken"), "left").select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("copies", F.lit(0)).alias("copies"),
        (F.col("size") * F.coalesce("copies", F.lit(0))).alias("taken"))


def mixed_documents(docs: DataFrame, weights: Sequence[int] = WEIGHTS, max_epochs: int = MAX_EPOCHS,
                    seed: int = 0) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it takes them, with their own columns.

    Rows that share a doc_id enter as often as the most taken of them.
    """
    copies = mix(docs, weights, max_epochs, seed).groupBy(F.col("doc_id").alias("_mixed_id")).agg(
        F.max("copies").alias("_copies")).where("_copies > 0")
    return docs.join(copies, docs["doc_id"].eqNullSafe(F.col("_mixed_id"))).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).drop("_mixed_id", "_copies", "_copy")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of every document in a mix as large as the corpus."""
    return mix(spark.read.parquet(f"{tables_dir}/documents.parquet"))
