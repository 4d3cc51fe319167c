"""The corpus operators applied to the tables of a data folder.

Every job reads whole tables and whole texts and returns one row per document
or page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import (
    backoff,
    contamination,
    doubling,
    licenses,
    lines,
    mixing,
    rendering,
    resampling,
    simhash,
    suffixes,
    toxicity,
)
from staylens.sources.tables import read_table

SOURCE_WEIGHTS = [3.0, 1.0, 2.0]


def held_out(doc_id: Column) -> Column:
    """A repeatable fifth of the documents, kept from training."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)) == 0


def train_toxicity(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """The toxicity model fitted on labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    return toxicity.fit(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with a model trained without the held-out fifth."""
    model = train_toxicity(spark, data_dir)
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and repetition counts of every document, and whether it is kept.

    Documents of under 50 words, or with over half their words in repeated
    three-word windows, fail outright; the line rules judge the others.
    """
    report = lines.line_report(F.col("text"), with_text=False)
    docs = read_table(spark, data_dir, "documents").select("doc_id", report.alias("r"))
    failed = (F.col("r.n_words") < 50) | (100 * F.col("r.n_repeat_words") > 50 * F.col("r.n_words"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return docs.select(
        "doc_id",
        *(f"r.{c}" for c in counts),
        failed.alias("base_failed"),
        (~failed & lines.passes(F.col("r"))).alias("kept"),
        "r.kept_words",
    )


def mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of 150 % of the corpus takes."""
    mixed = mixing.mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return mixed.select(
        "doc_id",
        "source",
        F.col("mix.size").alias("size"),
        F.col("mix.source_size").alias("source_size"),
        F.col("mix.target").alias("target"),
        (F.col("mix.copies") * F.col("mix.size")).alias("taken"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and fuzzy notices of every document."""
    report = licenses.license_report(F.col("text"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", report.alias("r"))
    exact = F.filter("r.spans", lambda s: s["exact_phrase"] == 1)

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return docs.select(
        "doc_id",
        "r.n_words",
        F.size(exact).cast("long").alias("n_base"),
        F.array_min(F.transform(exact, lambda s: s["first_word"])).alias("first_word"),
        F.array_max(F.transform(exact, lambda s: s["first_word"])).alias("last_word"),
        labels(exact).alias("base_labels"),
        labels(F.col("r.spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("r.spans", lambda s: s["similarity"])), F.lit(0.0)).alias("score"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat ten consecutive words of a benchmark item."""
    found = contamination.benchmark_matches(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )
    items = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    hit = contamination.matched_words(F.col("spans"))
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(items.cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that occurred before."""
    return suffixes.remove_repeats(read_table(spark, data_dir, "documents")).select("doc_id", "repeats.*")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the corpus's own word sequences predict every document."""
    found = backoff.backoff_scores(read_table(spark, data_dir, "documents"))
    return found.withColumn("mean_log_score", F.col("log_score") / F.greatest("n_words", F.lit(1)))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    return read_table(spark, data_dir, "pages").select("page_id", "url", rendering.visible_text(F.col("html")).alias("text"))


def target_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenth of the documents whose words resemble the benchmark most, drawn at random."""
    found = resampling.importance_ranks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def repeated_word_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 20 words that occurred before."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "), F.lit(" "))
    return doubling.remove_repeats(docs).select(
        "doc_id", "repeats.*", F.sha2(kept.cast("binary"), 256).alias("kept_sha256")
    )
