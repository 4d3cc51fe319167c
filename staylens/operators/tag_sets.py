"""Which combinations of review tags go with negative reviews."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.session import shared_dir


def frequent_tag_sets(tagged: DataFrame, percent: int = 1) -> DataFrame:
    """Every set of tags that at least ``percent`` of a hundred reviews contain.

    ``tagged`` has ``tags`` and ``sentiment`` (0 or 1); reviews without tags
    count in the total.  Returns ``tags`` (ascending, joined), ``reviews`` with
    all of them, the ``negative`` ones, their share, and its ``lift`` over the
    share among all reviews, null if none is negative.

    A set is only as frequent as its parts, so sets grow by one tag at a time
    from the frequent ones.  Reviews with the same tags are counted once, and
    rare tags are dropped before.
    """
    shared_dir(tagged.sparkSession)
    own = F.sort_array(F.array_distinct(F.filter(F.coalesce("tags", F.array().cast("array<string>")), lambda t: t != "")))
    lists = (
        tagged.groupBy(own.alias("own"))
        .agg(F.count("*").alias("reviews"), F.count_if(F.col("sentiment") == 0).alias("negative"))
        .checkpoint()
    )
    total, negative = lists.agg(F.sum("reviews"), F.sum("negative")).first()
    total, negative = total or 0, negative or 0

    def counted(candidates: DataFrame) -> DataFrame:
        sums = candidates.groupBy("chosen").agg(F.sum("reviews").alias("reviews"), F.sum("negative").alias("negative"))
        return sums.where(100 * F.col("reviews") >= percent * total).checkpoint()

    def longer(chosen: Column | None) -> Column:
        """Each way to add one more tag, always in ascending order."""
        if chosen is None:
            return F.transform("own", lambda t: F.array(t))
        rest = F.filter("own", lambda t: t > F.element_at(chosen, -1))
        return F.transform(rest, lambda t: F.concat(chosen, F.array(t)))

    candidates = lists.select("own", "reviews", "negative", F.explode(longer(None)).alias("chosen"))
    found = [counted(candidates)]
    # At most 100 / percent times the tags of an average review.
    common = [row["chosen"][0] for row in found[0].select("chosen").collect()]
    if common:
        kept = F.filter("own", lambda t: t.isin(common))
        lists = lists.groupBy(kept.alias("own")).agg(F.sum("reviews").alias("reviews"), F.sum("negative").alias("negative"))
        candidates = lists.select("own", "reviews", "negative", F.explode(longer(None)).alias("chosen"))
    while not found[-1].isEmpty():
        grown = candidates.join(found[-1].select("chosen"), "chosen", "left_semi")
        candidates = grown.select("own", "reviews", "negative", F.explode(longer(F.col("chosen"))).alias("chosen")).checkpoint()
        found.append(counted(candidates))
    share = F.col("negative") / F.col("reviews")
    lift = share / F.lit(negative / total) if negative else F.lit(None).cast("double")
    return reduce(DataFrame.unionByName, found).select(
        F.array_join("chosen", ", ").alias("tags"), "reviews", "negative", share.alias("negative_share"), lift.alias("lift")
    )
