"""Text features as the models see them: tokens, hashed term counts, IDF
and TF-IDF weights, and token statistics.

Tokenizing and hashing use MLlib's own ``Tokenizer`` and ``HashingTF``, so
these tables agree bucket for bucket with the features inside every fitted
pipeline.  Sparse vectors are unpacked into (bucket, value) rows inside the
JVM (through their JSON form), never densified and never sent to Python.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import HashingTF, Tokenizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NUM_FEATURES = 30_000


def spread(df: DataFrame) -> DataFrame:
    """Hash-partition rows by review_id so text work runs on every core.

    A scan of one large row group arrives as a single task; text work is
    heavy enough per row that one exchange of the narrow (id, text) rows
    pays for itself.  The partition count follows the session's shuffle
    setting (and adaptive coalescing), not the data.
    """
    return df.repartition("review_id")


def tokenized(rows: DataFrame, text_col: str = "review_text", out: str = "words") -> DataFrame:
    """Add the lower-cased tokens of ``text_col`` (split at each white-space
    character; trailing empty tokens dropped, inner and leading ones kept)."""
    return Tokenizer(inputCol=text_col, outputCol=out).transform(rows)


def hashed(rows: DataFrame, num_features: int = NUM_FEATURES, words: str = "words", out: str = "tf_vector") -> DataFrame:
    """Add raw token counts per hash bucket (MurmurHash3, seed 42)."""
    return HashingTF(inputCol=words, outputCol=out, numFeatures=num_features).transform(rows)


def sparse_entries(vector_col: str):
    """Array of (index, value) structs of a sparse vector column."""
    vector = F.unwrap_udt(F.col(vector_col))
    return F.arrays_zip(vector["indices"].alias("bucket"), vector["values"].alias("value"))


def tokens(clean: DataFrame) -> DataFrame:
    """One row per token: review_id, 0-based position and token."""
    words = tokenized(spread(clean.select("review_id", "review_text")))
    return words.select("review_id", F.posexplode("words").alias("position", "token")).select(
        "review_id", F.col("position").cast("int"), "token"
    )


def term_frequencies(rows: DataFrame, num_features: int = NUM_FEATURES, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (review_id, bucket) with tf = tokens of the review in the bucket."""
    vec = hashed(tokenized(rows.select("review_id", "review_text", *keep)), num_features)
    return vec.select("review_id", *keep, F.explode(sparse_entries("tf_vector")).alias("e")).select(
        "review_id", *keep, F.col("e.bucket").cast("int").alias("bucket"), F.col("e.value").alias("tf")
    )


def idf_weights(tf: DataFrame, documents: int, num_features: int = NUM_FEATURES) -> DataFrame:
    """df and idf = ln((m + 1) / (df + 1)) for every bucket 0..num_features-1.

    ``documents`` is m, the number of reviews the tf rows come from.  The
    bucket grid has exactly ``num_features`` rows, so it is a bounded table.
    """
    spark = tf.sparkSession
    counts = tf.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
    grid = spark.range(num_features).select(F.col("id").cast("int").alias("bucket"))
    df = F.coalesce(F.col("df"), F.lit(0)).cast("long")
    return grid.join(counts, "bucket", "left").select(
        "bucket", df.alias("df"), F.log((F.lit(float(documents)) + 1.0) / (df + 1.0)).alias("idf")
    )


def tfidf(tf: DataFrame, idf: DataFrame) -> DataFrame:
    """tf times the bucket's idf, one row per tf row.  The idf table has one
    row per bucket (a fixed, bounded size) and is broadcast."""
    return tf.join(F.broadcast(idf.select("bucket", "idf")), "bucket").select(
        "review_id", "bucket", (F.col("tf") * F.col("idf")).alias("tfidf")
    )


def review_token_sets(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Distinct (review, token) pairs: each review counts once per token.

    Current reviews are already spread by review_id, so ``rows`` stay where they are.
    """
    words = tokenized(rows.select("review_id", "review_text", *keep))
    return words.select("review_id", *keep, F.explode(F.array_distinct("words")).alias("token"))


def top_tokens_by_label(labeled: DataFrame, k: int = 20) -> DataFrame:
    """For each label, the ``k`` tokens found in the most reviews."""
    counts = review_token_sets(labeled, keep=("label",)).groupBy("label", "token").agg(
        F.count(F.lit(1)).alias("reviews")
    )
    order = Window.partitionBy("label").orderBy(F.col("reviews").desc(), F.col("token").asc())
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("label", F.col("rank").cast("int"), "token", "reviews")
    )


def hotel_top_tokens(clean: DataFrame, k: int = 10) -> DataFrame:
    """For each address, the ``k`` non-empty tokens used in the most reviews.

    Per-(address, token) counts are partial aggregates and the top-k per
    address is limited before the shuffle, so a hotel with a third of all
    reviews never gathers its reviews in one task.
    """
    rows = clean.where(F.col("hotel_address").isNotNull())
    counts = (
        review_token_sets(rows, keep=("hotel_address",))
        .where(F.col("token") != F.lit(""))
        .groupBy("hotel_address", "token")
        .agg(F.count(F.lit(1)).alias("reviews"))
    )
    order = Window.partitionBy("hotel_address").orderBy(F.col("reviews").desc(), F.col("token").asc())
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("hotel_address", F.col("rank").cast("int"), "token", "reviews")
    )


def token_counts(clean: DataFrame) -> DataFrame:
    """Occurrences of every token over all reviews."""
    words = tokenized(spread(clean.select("review_id", "review_text")))
    return words.select(F.explode("words").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def top_tokens(clean: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens with their counts.

    Counts are exact partial aggregates and the top-k is a distributed
    ``TakeOrderedAndProject``, which meets any error bound on the counts.
    """
    return token_counts(clean).orderBy(F.col("n").desc(), F.col("token").asc()).limit(k)


def token_buckets(clean: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Every distinct token with its hash bucket."""
    words = tokenized(spread(clean.select("review_id", "review_text")))
    distinct = words.select(F.explode("words").alias("token")).distinct()
    one = distinct.withColumn("words", F.array("token"))
    vec = hashed(one, num_features)
    return vec.select("token", sparse_entries("tf_vector")[0]["bucket"].cast("int").alias("bucket"))


def hash_bucket_collisions(clean: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Buckets shared by two or more distinct tokens, with those tokens
    sorted by code point."""
    return (
        token_buckets(clean, num_features)
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("distinct_tokens"), F.array_sort(F.collect_list("token")).alias("tokens"))
        .where(F.col("distinct_tokens") >= 2)
    )


def naive_bayes_parameters(labeled: DataFrame, num_features: int = NUM_FEATURES, smoothing: float = 1.0) -> DataFrame:
    """Multinomial naive Bayes parameters over TF-IDF weights, computed as
    plain aggregations (the same values MLlib's ``NaiveBayes`` fits).

    Returns one row per (label 0.0/1.0, bucket) with log_prior and
    log_weight; every table besides the tf rows is bounded by
    2 x ``num_features`` rows.
    """
    spark = labeled.sparkSession
    rows = spread(labeled.select("review_id", "label", "review_text"))
    class_sizes = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    m = sum(class_sizes.values())
    tf = term_frequencies(rows, num_features, keep=("label",))
    idf = idf_weights(tf, m, num_features)
    weights = tf.join(F.broadcast(idf.select("bucket", "idf")), "bucket").select(
        "label", "bucket", (F.col("tf") * F.col("idf")).alias("x")
    )
    sums = weights.groupBy("label", "bucket").agg(F.sum("x").alias("s"))
    # Both classes times every bucket, numbered 0 .. 2 * num_features - 1.
    grid = spark.range(2 * num_features).select(
        (F.col("id") >= num_features).cast("double").alias("label"),
        (F.col("id") % num_features).cast("int").alias("bucket"),
    )
    full = grid.join(sums, ["label", "bucket"], "left").select(
        "label", "bucket", F.coalesce("s", F.lit(0.0)).alias("s")
    )
    totals = full.groupBy("label").agg(F.sum("s").alias("t"))
    prior = {c: math.log((class_sizes.get(c, 0) + smoothing) / (m + 2 * smoothing)) for c in (0.0, 1.0)}
    prior_col = F.when(F.col("label") == 0.0, F.lit(prior[0.0])).otherwise(F.lit(prior[1.0]))
    return full.join(F.broadcast(totals), "label").select(
        "label",
        "bucket",
        prior_col.alias("log_prior"),
        F.log((F.col("s") + smoothing) / (F.col("t") + num_features * smoothing)).alias("log_weight"),
    )
