"""When a hotel became better or worse: periods of steady scores."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.dates import parse_review_date

_PERIODS = (
    "hotel_address string, period int, first_day date, last_day date, number_of_reviews long, average_score double"
)


def best_division(n: np.ndarray, total: np.ndarray, squares: np.ndarray, least: int = 20) -> list[int]:
    """Where the periods of one hotel begin, as places in its days.

    ``n``, ``total`` and ``squares`` hold each day's number of scores, their
    sum and their sum of squares.  The division has the lowest cost of all:
    squared differences from each period's mean, plus twice the variance times
    ln(rows) for each period after the first.  Several periods need ``least``
    rows each.  Costs equal to six decimals go to the fewest periods, then to
    the earliest beginnings.
    """
    days, rows = len(n), int(n.sum())
    # Around the overall mean, squares stay small and their differences exact.
    mean = total.sum() / rows
    centred, spread = total - mean * n, squares - 2 * mean * total + mean * mean * n
    n_sum, c_sum, s_sum = (np.concatenate([[0], np.cumsum(x)]) for x in (n, centred, spread))
    penalty = 2 * s_sum[-1] / rows * np.log(rows)
    # The best division of the days from i on, found from the last day backwards.
    cost, periods, after = np.full(days + 1, np.inf), np.zeros(days + 1, int), np.full(days + 1, days)
    cost[days] = -penalty
    for i in range(days - 1, -1, -1):
        ends = np.arange(i + 1, days + 1)
        size, offset = n_sum[ends] - n_sum[i], c_sum[ends] - c_sum[i]
        enough = (size >= least) | ((i == 0) & (ends == days))
        whole = np.where(enough, s_sum[ends] - s_sum[i] - offset**2 / size + penalty + cost[ends], np.inf)
        lowest = whole.min()
        if np.isfinite(lowest):
            equal = ends[whole <= lowest + 5e-7]
            after[i] = equal[np.argmin(periods[equal])]
            cost[i], periods[i] = lowest, periods[after[i]] + 1
    starts = [0]
    while after[starts[-1]] < days:
        starts.append(int(after[starts[-1]]))
    return starts


def rating_periods(dated: DataFrame, least: int = 20) -> DataFrame:
    """Each hotel's history cut into periods of steady scores.

    ``dated`` has clean rows with the export's ``Review_Date``.  Rows without
    address, score or readable date are left out; those of a day stay together.
    Returns one row per address and period, numbered in time order.

    Scores are summed per day first, so a task gets a row for each day of a
    hotel however many reviews it has.
    """
    daily = (
        dated.select("hotel_address", parse_review_date(F.col("Review_Date")).alias("day"), "score")
        .where("hotel_address is not null and day is not null and score is not null")
        .groupBy("hotel_address", "day")
        .agg(F.count("*").alias("n"), F.sum("score").alias("total"), F.sum(F.col("score") * F.col("score")).alias("squares"))
    )

    def divide(hotel: pa.Table) -> pa.Table:
        hotel = hotel.sort_by("day")
        n, total, squares = (hotel.column(c).to_numpy() for c in ("n", "total", "squares"))
        starts = np.array(best_division(n, total, squares, least))
        rows, scores = np.add.reduceat(n, starts), np.add.reduceat(total, starts)
        return pa.table(
            {
                "hotel_address": hotel.column("hotel_address").take(starts),
                "period": pa.array(range(1, len(starts) + 1), pa.int32()),
                "first_day": hotel.column("day").take(starts),
                "last_day": hotel.column("day").take(np.append(starts[1:], len(n)) - 1),
                "number_of_reviews": pa.array(rows, pa.int64()),
                "average_score": pa.array(scores / rows, pa.float64()),
            }
        )

    return daily.groupBy("hotel_address").applyInArrow(divide, _PERIODS)
