"""Text features: tokens and top tokens against DuckDB, hash buckets and
weights against a plain-Python brute force, naive Bayes against MLlib."""

import math
import re
from collections import Counter

import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF

from staylens.operators import sampling, text
from staylens.plans import models
from staylens.plans import text as plans
from tests.conftest import assert_same_rows
from tests.murmur import bucket

SQL_CASES = [
    (plans.tokenize_reviews, plans.TOKENIZE_REVIEWS_SQL),
    (plans.top_tokens_by_sentiment, plans.TOP_TOKENS_BY_SENTIMENT_SQL),
    (plans.hotel_top_tokens, plans.HOTEL_TOP_TOKENS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_token_jobs_equal_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def py_tokens(s: str) -> list[str]:
    """Lower-case, split at each ASCII white-space character, drop trailing empties."""
    parts = re.split(r"[ \t\n\x0b\x0c\r]", s.lower())
    if len(parts) == 1:
        return parts
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_tokenizer_edge_cases(spark):
    # Made-up review texts for the test.
    rows = [(1, " Big  Room "), (2, "a\tb, c"), (3, " "), (4, "x\n\nY\r")]
    df = spark.createDataFrame(rows, "review_id long, review_text string")
    got = {}
    for r in text.tokens(df).collect():
        got.setdefault(r.review_id, []).append((r.position, r.token))
    assert [t for _, t in sorted(got[1])] == ["", "big", "", "room"]
    assert [t for _, t in sorted(got[2])] == ["a", "b,", "c"]
    assert 3 not in got
    assert [t for _, t in sorted(got[4])] == py_tokens("x\n\nY\r")


def test_known_buckets(spark):
    assert [bucket(w) for w in ["", "bed", "room", "staff"]] == [3372, 29497, 20494, 16224]
    df = spark.createDataFrame([(1, "bed room staff")], "review_id long, review_text string")
    got = {r.bucket for r in text.term_frequencies(df).collect()}
    assert got == {29497, 20494, 16224}


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_term_frequencies_and_idf_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    clean = plans._current_clean(spark, data_dir)
    reviews = {r.review_id: r.review_text for r in clean.select("review_id", "review_text").collect()}
    expected = {}
    for rid, body in reviews.items():
        for b, n in Counter(bucket(t) for t in py_tokens(body)).items():
            expected[(rid, b)] = float(n)
    got = {(r.review_id, r.bucket): r.tf for r in plans.hashed_term_frequencies(spark, data_dir).collect()}
    assert got == expected
    m = len(reviews)
    df = Counter(b for (_, b) in expected)
    idf = {r.bucket: (r.df, r.idf) for r in plans.idf_weights(spark, data_dir).collect()}
    assert len(idf) == 30000
    for b in range(30000):
        assert idf[b][0] == df.get(b, 0)
        assert math.isclose(idf[b][1], math.log((m + 1) / (df.get(b, 0) + 1)), rel_tol=1e-12)
    weights = {(r.review_id, r.bucket): r.tfidf for r in plans.review_tfidf_features(spark, data_dir).collect()}
    assert weights.keys() == expected.keys()
    for key, tf in expected.items():
        assert math.isclose(weights[key], tf * idf[key[1]][1], rel_tol=1e-12, abs_tol=1e-12)


def test_idf_matches_mllib(spark, tiny):
    clean = plans._current_clean(spark, tiny)
    vec = text.hashed(text.tokenized(clean.select("review_id", "review_text")))
    model = IDF(inputCol="tf_vector", outputCol="w").fit(vec)
    df = list(model.docFreq)
    ours = {r.bucket: r.df for r in plans.idf_weights(spark, tiny).collect()}
    assert [ours[b] for b in range(30000)] == df


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_collisions_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    clean = plans._current_clean(spark, data_dir)
    vocab = {t for r in clean.select("review_text").collect() for t in py_tokens(r.review_text)}
    by_bucket = {}
    for t in vocab:
        by_bucket.setdefault(bucket(t), []).append(t)
    expected = {b: sorted(ts) for b, ts in by_bucket.items() if len(ts) >= 2}
    got = {r.bucket: (r.distinct_tokens, list(r.tokens)) for r in plans.hash_bucket_collisions(spark, data_dir).collect()}
    assert got.keys() == expected.keys()
    for b, ts in expected.items():
        assert got[b] == (len(ts), ts)


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_naive_bayes_parameters_match_mllib(spark, request, which):
    data_dir = request.getfixturevalue(which)
    clean = plans._current_clean(spark, data_dir)
    balanced = sampling.balanced_sentiment_set(sampling.labeled_sentiment_text(clean))
    ours = plans.naive_bayes_parameters(spark, data_dir).collect()
    assert len(ours) == 60000
    vec = text.hashed(text.tokenized(balanced))
    idf = IDF(inputCol="tf_vector", outputCol="features").fit(vec)
    model = NaiveBayes(featuresCol="features", labelCol="label").fit(idf.transform(vec))
    theta = model.theta.toArray()
    pi = model.pi.toArray()
    for r in ours:
        c = int(r.label)
        assert math.isclose(r.log_prior, pi[c], rel_tol=1e-9)
        assert math.isclose(r.log_weight, theta[c][r.bucket], rel_tol=1e-9, abs_tol=1e-9)


def test_approx_top_tokens_exact_on_small_data(spark, tiny):
    clean = plans._current_clean(spark, tiny)
    counts = Counter(t for r in clean.select("review_text").collect() for t in py_tokens(r.review_text))
    got = plans.approx_top_tokens(spark, tiny).collect()
    assert len(got) == min(100, len(counts))
    total = sum(counts.values())
    kth = sorted(counts.values(), reverse=True)[len(got) - 1]
    names = {r.token for r in got}
    for r in got:
        assert abs(r.n - counts[r.token]) <= 0.001 * total
    for token, n in counts.items():
        if n > kth + 0.002 * total:
            assert token in names


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_naive_bayes_job_brute_force(spark, request, which):
    """Fit on the training rows and predict the test rows in plain Python."""
    data_dir = request.getfixturevalue(which)
    balanced = sampling.balanced_sentiment_set(sampling.labeled_sentiment_text(plans._current_clean(spark, data_dir)))
    rows = {"train": [], "test": []}
    for r in balanced.withColumn("part", sampling.split_column()).collect():
        rows[r.part].append((int(r.label), Counter(bucket(t) for t in py_tokens(r.review_text))))
    train, m = rows["train"], len(rows["train"])
    df = Counter(b for _, tf in train for b in tf)
    sums = [Counter(), Counter()]
    for label, tf in train:
        for b, n in tf.items():
            sums[label][b] += n * math.log((m + 1) / (df[b] + 1))
    prior = [math.log((sum(x == c for x, _ in train) + 1) / (m + 2)) for c in (0, 1)]
    total = [math.log(sum(s.values()) + 30000) for s in sums]

    def weight(c, tf):
        idf = {b: math.log((m + 1) / (df[b] + 1)) for b in tf}
        return prior[c] + sum(n * idf[b] * (math.log(sums[c][b] + 1) - total[c]) for b, n in tf.items())

    cells = Counter((label, int(weight(1, tf) > weight(0, tf))) for label, tf in rows["test"])
    got = models.train_sentiment_naive_bayes(spark, data_dir).collect()
    assert {(int(r.label), int(r.prediction)): r.n for r in got} == {(a, b): cells[a, b] for a in (0, 1) for b in (0, 1)}
    right = cells[0, 0] + cells[1, 1]
    assert all(math.isclose(r.accuracy, right / len(rows["test"])) for r in got)
