"""Hotels whose guests write alike, by the cosine of their TF-IDF profiles.

Terms are summed per hotel before anything is compared, so a hotel with very
many reviews is one profile of bounded length like any other.  The hotels of a
city are compared tile by tile: a task holds two tiles of profiles, however
many hotels the city has, and returns only each hotel's best ones there.  Two
tiles meet once, for the hotels of both.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.operators import text

TILE_HOTELS = 512
_FOUND = "hotel_address string, similar_address string, similarity double"


def hotel_terms(clean: DataFrame, num_features: int = text.NUM_FEATURES) -> DataFrame:
    """Per hotel and hash bucket: tokens (``tf``) and ``reviews`` with any.

    Reviews without an address form a group of their own, as they count in the
    document frequencies.
    """
    rows = text.spread(clean.select("review_id", "review_text", "hotel_address", "city"))
    tf = text.term_frequencies(rows, num_features, keep=("hotel_address", "city"))
    return tf.groupBy("hotel_address", "city", "bucket").agg(F.sum("tf").alias("tf"), F.count(F.lit(1)).alias("reviews"))


def _profiles(terms: DataFrame, documents: int, tile_hotels: int) -> DataFrame:
    """One row per hotel: its weights by bucket, its tile and its city's tiles."""
    df = terms.groupBy("bucket").agg(F.sum("reviews").alias("df"))
    idf = df.select("bucket", F.log((F.lit(float(documents)) + 1.0) / (F.col("df") + 1.0)).alias("idf"))
    placed = terms.where(F.col("hotel_address").isNotNull())
    tiles = placed.groupBy("city").agg(F.ceil(F.count_distinct("hotel_address") / tile_hotels).alias("tiles"))
    # One row per bucket, and one per city.
    weighted = placed.join(F.broadcast(idf), "bucket").where(F.col("idf") > 0)
    entry = F.struct("bucket", (F.col("tf") * F.col("idf")).alias("weight"))
    profiles = weighted.groupBy("hotel_address", "city").agg(F.collect_list(entry).alias("e"))
    return (
        profiles.join(tiles, "city")
        .select(
            "hotel_address",
            "city",
            F.col("e.bucket").alias("buckets"),
            F.col("e.weight").alias("weights"),
            F.pmod(F.xxhash64("hotel_address"), F.col("tiles")).alias("tile"),
            "tiles",
        )
    )


def _matrix(profiles: pd.DataFrame, num_features: int) -> np.ndarray:
    """Profiles as rows of length 1."""
    rows = np.zeros((len(profiles), num_features))
    for row, buckets, weights in zip(rows, profiles["buckets"], profiles["weights"]):
        row[buckets] = weights
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    return rows


def _best(names: np.ndarray, others: np.ndarray, alike: np.ndarray, k: int) -> list[tuple]:
    """For each name (a row of ``alike``), its ``k`` best others; these are in order of address."""
    found = []
    for name, row in zip(names, alike):
        best = np.argsort(-np.round(row, 6), kind="stable")[: k + 1]
        found += [(name, others[i], row[i]) for i in best if others[i] != name and row[i] > 0]
    return found


def similar_hotels(
    terms: DataFrame,
    documents: int,
    k: int = 5,
    num_features: int = text.NUM_FEATURES,
    tile_hotels: int = TILE_HOTELS,
) -> DataFrame:
    """For each address, the ``k`` addresses of its city with the most similar
    reviews, by similarity to six places and then by address.

    ``terms`` comes from :func:`hotel_terms`, ``documents`` is the number of
    reviews behind it.  Hotels that share no telling word are not similar at all.
    """
    profiles = _profiles(terms, documents, tile_hotels)
    columns = ["city", "hotel_address", "buckets", "weights"]
    later = F.explode(F.sequence(F.col("tile"), F.col("tiles") - 1))
    earlier = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tile")))
    own = profiles.select(*columns, F.col("tile").alias("a"), later.alias("b"))
    others = profiles.select(*columns, earlier.alias("a"), F.col("tile").alias("b")).toDF(*columns, "a", "b")

    def compare(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        left, right = (tile.sort_values("hotel_address", ignore_index=True) for tile in (left, right))
        names, others = left["hotel_address"].to_numpy(), right["hotel_address"].to_numpy()
        alike = _matrix(left, num_features) @ _matrix(right, num_features).T
        found = _best(names, others, alike, k)
        if key[1] != key[2]:
            found += _best(others, names, alike.T, k)
        result = pd.DataFrame(found, columns=["hotel_address", "similar_address", "similarity"], dtype=object)
        return result.astype({"similarity": float})

    keys = ["city", "a", "b"]
    pairs = own.groupBy(*keys).cogroup(others.groupBy(*keys)).applyInPandas(compare, _FOUND)
    order = Window.partitionBy("hotel_address").orderBy(F.round("similarity", 6).desc(), "similar_address")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("hotel_address", "rank", "similar_address", "similarity")
