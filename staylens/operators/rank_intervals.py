"""How far chance alone could move a hotel's rank, by redrawing its scores."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REDRAWS = 2000


def redrawn_means(address: str, scores: list[float], counts: list[int], redraws: int) -> np.ndarray:
    """Mean scores of a hotel after drawing as many scores as it has from them.

    Which scores are drawn depends on the address and the scores alone.
    """
    seed = int.from_bytes(hashlib.sha256(address.encode()).digest()[:8], "big")
    n = sum(counts)
    drawn = np.random.Generator(np.random.PCG64(seed)).multinomial(n, np.array(counts) / n, size=redraws)
    return drawn @ np.array(scores) / n


def rank_intervals(clean: DataFrame, redraws: int = REDRAWS) -> DataFrame:
    """Every scored hotel address with its rank, and where 95 % of redrawn ranks lie.

    The rank is one more than the number of hotels with a higher mean, to six
    decimals, so equal hotels share it.  A redraw replaces the scores of all
    hotels by as many drawn from them with replacement, and ranks anew.

    A hotel travels as the counts of its distinct scores.  Each redraw is
    ranked by itself, with one number a hotel.
    """
    histogram = (
        clean.where("hotel_address is not null and score is not null")
        .groupBy("hotel_address", "score")
        .agg(F.count("*").alias("n"))
        .groupBy("hotel_address")
        .agg(
            F.sort_array(F.collect_list(F.struct("score", "n"))).alias("scores"),
            (F.sum(F.col("score") * F.col("n")) / F.sum("n")).alias("average_score"),
            F.sum("n").alias("number_of_reviews"),
        )
    )

    def redraw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hotel in batch.to_pylist():
                scores, counts = zip(*((s["score"], s["n"]) for s in hotel["scores"]))
                means = redrawn_means(hotel["hotel_address"], list(scores), list(counts), redraws)
                values = [[hotel[c]] for c in ("hotel_address", "average_score", "number_of_reviews")]
                # The observed mean takes part as redraw 0, which gives the true rank.
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, values), pa.array([[hotel["average_score"], *means]], pa.list_(pa.float64()))],
                    names=["hotel_address", "average_score", "number_of_reviews", "means"],
                )

    facts = ["hotel_address", "average_score", "number_of_reviews"]
    drawn = histogram.mapInArrow(redraw, "hotel_address string, average_score double, number_of_reviews long, means array<double>")
    each = drawn.select(*facts, F.posexplode("means").alias("redraw", "mean"))
    best_first = Window.partitionBy("redraw").orderBy(F.round("mean", 6).desc())
    tail = redraws * 25 // 1000
    ranks = F.sort_array(F.collect_list(F.when(F.col("redraw") > 0, F.col("rank"))))
    return (
        each.withColumn("rank", F.rank().over(best_first).cast("long"))
        .groupBy(*facts)
        .agg(F.max(F.when(F.col("redraw") == 0, F.col("rank"))).alias("rank"), ranks.alias("ranks"))
        .select(
            *facts,
            "rank",
            F.get("ranks", F.lit(tail)).alias("rank_low"),
            F.get("ranks", F.lit(redraws - 1 - tail)).alias("rank_high"),
        )
    )
