"""Text-feature jobs over current clean reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import cleaning, sampling, text
from staylens.plans import sql_text
from staylens.sources.tables import read_raw_reviews

# A task sorts the texts of its reviews to find the latest versions.
REVIEWS_PER_TASK = 100_000


def _current_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.current_clean_reviews(read_raw_reviews(spark, data_dir))


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.tokens(_current_clean(spark, data_dir))


def hashed_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.term_frequencies(text.spread(_current_clean(spark, data_dir)))


def _tf_and_idf(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    clean = _current_clean(spark, data_dir)
    documents = clean.count()
    tf = text.term_frequencies(text.spread(clean))
    return tf, text.idf_weights(tf, documents)


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tf_and_idf(spark, data_dir)[1]


def review_tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    tf, idf = _tf_and_idf(spark, data_dir)
    return text.tfidf(tf, idf)


def top_tokens_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.top_tokens_by_label(sampling.labeled_sentiment_text(_current_clean(spark, data_dir)), 20)


def hotel_top_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw_reviews(spark, data_dir)
    tasks = max(spark.sparkContext.defaultParallelism, -(-raw.count() // REVIEWS_PER_TASK))
    return text.hotel_top_tokens(cleaning.current_clean_reviews(raw, tasks=tasks), 10)


def approx_top_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.top_tokens(_current_clean(spark, data_dir), 100)


def hash_bucket_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.hash_bucket_collisions(_current_clean(spark, data_dir))


def naive_bayes_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    labeled = sampling.labeled_sentiment_text(_current_clean(spark, data_dir))
    return text.naive_bayes_parameters(sampling.balanced_sentiment_set(labeled))


_W = sql_text.CLEAN_CTES

TOKENS_SQL = sql_text.tokens_sql("review_text")

TOKENIZE_REVIEWS_SQL = _W + f"""SELECT review_id, CAST(pos - 1 AS INTEGER) AS position, toks[pos] AS token
FROM (SELECT review_id, {TOKENS_SQL} AS toks FROM current_clean) t,
     LATERAL (SELECT unnest(range(1, len(toks) + 1)) AS pos)"""

TOP_TOKENS_BY_SENTIMENT_SQL = _W + f"""SELECT label, CAST(rank AS INTEGER) AS rank, token, reviews FROM (
  SELECT label, token, count(*) AS reviews,
         row_number() OVER (PARTITION BY label ORDER BY count(*) DESC, token) AS rank
  FROM (SELECT DISTINCT review_id, CAST(sentiment AS DOUBLE) AS label, unnest({TOKENS_SQL}) AS token
        FROM current_clean WHERE sentiment IS NOT NULL)
  GROUP BY label, token)
WHERE rank <= 20"""

HOTEL_TOP_TOKENS_SQL = _W + f"""SELECT hotel_address, CAST(rank AS INTEGER) AS rank, token, reviews FROM (
  SELECT hotel_address, token, count(*) AS reviews,
         row_number() OVER (PARTITION BY hotel_address ORDER BY count(*) DESC, token) AS rank
  FROM (SELECT DISTINCT review_id, hotel_address, unnest({TOKENS_SQL}) AS token
        FROM current_clean WHERE hotel_address IS NOT NULL)
  WHERE token <> ''
  GROUP BY hotel_address, token)
WHERE rank <= 10"""
