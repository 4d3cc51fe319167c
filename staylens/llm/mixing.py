"""Mixing sources to target weights with Efraimidis-Spirakis sampling.

A source whose target exceeds its size is taken whole as often as it fits;
the rest comes from a weighted sample without replacement.  Each document gets
an exponential key divided by its quality weight, the documents of a source
are ordered by key, and the sample ends where their summed sizes reach the
rest of the target.

That place is found by summing sizes per range of keys, twice, each time 4,096
ranges a source.  So no task ever orders more than a sliver of a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.session import fresh_dir, shared_dir
from staylens.sources.tables import write_parquet

_RANGES = 4096


def word_count(text: Column) -> Column:
    """The number of runs between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def text_quality(text: Column) -> Column:
    """A weight that falls with the symbols a text holds per word; 1 for none."""
    symbols = F.coalesce(F.regexp_count(text, F.lit(r"[#*$%&|<>]")), F.lit(0))
    return 1 / (1 + 10 * symbols / F.greatest(word_count(text), F.lit(1)))


def sampling_key(doc_id: Column, weight: Column, seed: int) -> Column:
    """A number from 0 to 1 that orders documents as exponential keys do.

    With u uniform, t = -ln(u) / weight is the exponential key; t / (1 + t) has
    the same order and a bounded range, and low weights stay apart in it.  The
    same id has the same key in every run.
    """
    uniform = (F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(1 << 53)) + 1) / float(1 << 53)
    exponential = -F.log(uniform) / F.greatest(weight, F.lit(1e-3))
    return exponential / (1 + exponential)


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Targets of sources from ``source`` and ``source_size``.

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``share`` times the summed sizes by weight.  No target exceeds ``most``
    times its source's size; what is over goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(by_name) - 1, len(weights)) + 1))
    limited = sizes.withColumn("weight", weight.cast("double")).withColumn("limit", most * F.col("source_size"))
    # Sources reach their limits in the order of limit / weight.  What the full
    # ones leave, divided by the other weights, is the level of the rest.
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = F.coalesce(
        F.sum("limit").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
    )
    others = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(everything) - filled) / others
    at_rest = F.when(level * F.col("weight") <= F.col("limit"), level)
    return (
        limited.withColumn("level", at_rest)
        .withColumn("level", F.first("level", ignorenulls=True).over(everything))
        .withColumn(
            "target", F.least(F.col("limit"), F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
        )
        .select("source", "source_size", "target")
    )


def _first_reaching(sums: DataFrame, order: str) -> DataFrame:
    """Per source the first row, in ``order``, whose running sum reaches ``rest``."""
    running = Window.partitionBy("source").orderBy(order)
    return (
        sums.withColumn("upto", F.sum("size").over(running))
        .where((F.col("upto") >= F.col("rest")) & (F.col("upto") - F.col("size") < F.col("rest")))
        .withColumn("rest", F.col("rest") - (F.col("upto") - F.col("size")))
    )


def _matching(left: DataFrame, right: DataFrame, *extra: str) -> DataFrame:
    """Join on ``source``, nulls included, and on ``extra`` columns."""
    right = right.withColumnsRenamed({c: f"_{c}" for c in ("source", *extra)})
    on = F.col("source").eqNullSafe(F.col("_source"))
    for c in extra:
        on &= F.col(c) == F.col(f"_{c}")
    return left.join(right, on).drop("_source", *(f"_{c}" for c in extra))


def plan_mix(
    sizes: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """How much to take of each source: one row a source.

    ``sizes`` has ``source``, ``size`` and ``key`` of every document.  Returns
    ``source``, ``source_size``, ``target``, ``epochs`` (times the source is
    taken whole), ``cut`` and ``cut_taken``: documents with a key
    below the cut are taken once more, and those at it if the flag says so.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, share, most).withColumn(
        "epochs", F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    )
    targets = targets.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    open_sources = targets.where("rest > 0").select("source", "rest")
    coarse, fine = F.floor(F.col("key") * _RANGES), F.floor(F.col("key") * (_RANGES * _RANGES))
    ranged = sizes.where("size > 0").withColumn("coarse", coarse).withColumn("fine", fine)
    first = _first_reaching(
        _matching(ranged.groupBy("source", "coarse").agg(F.sum("size").alias("size")), open_sources), "coarse"
    )
    within = _matching(ranged, first.select("source", "coarse", "rest"), "coarse")
    second = _first_reaching(
        within.groupBy("source", "fine", "rest").agg(F.sum("size").alias("size")), "fine"
    )
    last = _matching(ranged, second.select("source", "fine", "rest"), "fine")
    keys = last.groupBy("source", "key", "rest").agg(F.sum("size").alias("size"))
    ends = _first_reaching(keys, "key").select(
        "source",
        F.col("key").alias("cut"),
        # Leave the last document out if the sum is nearer to the target without it.
        (F.col("rest") * 2 >= F.col("size")).alias("cut_taken"),
    )
    ends = ends.withColumnRenamed("source", "_source")
    return targets.join(ends, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", "source_size", "target", "epochs", "cut", "cut_taken"
    )


def mix(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0, seed: int = 7) -> DataFrame:
    """``docs`` with a struct column ``mix`` that says how often to take each.

    ``docs`` has ``doc_id``, ``text`` and ``source``.  The struct holds the
    document's ``size`` in words, its source's ``source_size`` and ``target``,
    and ``copies``.  Null texts have size 0; a null source is a source of its
    own; repeated ids share a key, so they are taken or left together.  Columns
    that are already named ``mix``, ``_source`` or ``_plan`` are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("mix", "_source", "_plan")
    weight = text_quality(F.col("text"))
    measured = F.struct(
        word_count(F.col("text")).alias("size"), sampling_key(F.col("doc_id"), weight, seed).alias("key")
    )
    shared_dir(spark)
    sizes = docs.select("source", measured.alias("m")).select("source", "m.*").checkpoint()
    # One short row a source: small enough to send out unless sources are very many.
    path = fresh_dir(spark, "mix_plan")
    write_parquet(plan_mix(sizes, weights, share, most), path)
    plan = spark.read.parquet(path).select(F.col("source").alias("_source"), F.struct("*").alias("_plan"))
    joined = docs.withColumn("mix", measured).join(plan, docs["source"].eqNullSafe(F.col("_source")), "left")
    key, cut = F.col("mix.key"), F.col("_plan.cut")
    sampled = F.coalesce((key < cut) | ((key == cut) & F.col("_plan.cut_taken")), F.lit(False))
    copies = F.col("_plan.epochs") + sampled.cast("long")
    return joined.withColumn(
        "mix",
        F.struct(
            F.col("mix.size").alias("size"),
            F.col("_plan.source_size").alias("source_size"),
            F.col("_plan.target").alias("target"),
            copies.alias("copies"),
        ),
    ).drop("_source", "_plan")
