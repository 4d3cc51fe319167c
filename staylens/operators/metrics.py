"""Evaluation of predictions as distributed aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.runs import CELLS


def confusion_report(predictions: DataFrame, subset: str) -> DataFrame:
    """Four rows, one per (label, prediction) in {0, 1} x {0, 1}, with the
    count n (0 when absent) and the overall accuracy on every row.

    One global aggregation with partial aggregation per partition; nothing
    but the four counts reaches the final task.
    """
    counts = predictions.agg(
        *[
            F.count_if((F.col("label") == F.lit(lab)) & (F.col("prediction") == F.lit(pred))).alias(f"c{i}")
            for i, (lab, pred) in enumerate(CELLS)
        ],
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == F.col("prediction")).alias("correct"),
    )
    cells = F.array(
        *[
            F.struct(F.lit(lab).alias("label"), F.lit(pred).alias("prediction"), F.col(f"c{i}").cast("long").alias("n"))
            for i, (lab, pred) in enumerate(CELLS)
        ]
    )
    return counts.select(
        F.explode(cells).alias("cell"), F.try_divide(F.col("correct"), F.col("rows")).alias("accuracy")
    ).select(F.lit(subset).alias("subset"), "cell.label", "cell.prediction", "cell.n", "accuracy")


def regression_report(predictions: DataFrame, subset: str) -> DataFrame:
    """One row: subset, rows, RMSE and R squared = 1 - SSE/SST (NULL when
    SST is 0), from one aggregation."""
    error = F.col("label") - F.col("prediction")
    agg = predictions.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(error * error).alias("_mse"),
        F.var_pop("label").alias("_var"),
    )
    return agg.select(
        F.lit(subset).alias("subset"),
        F.col("rows").cast("long"),
        F.sqrt("_mse").alias("rmse"),
        F.when(F.col("_var") > 0, F.lit(1.0) - F.col("_mse") / F.col("_var")).alias("r2"),
    )
