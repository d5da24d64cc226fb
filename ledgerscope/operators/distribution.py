"""Distribution summaries of transaction amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketch accuracy: a relative rank error of 1/accuracy; 1000 gives 0.1% of the rows.
QUANTILE_ACCURACY = 1000


def approx_transaction_amount_quantiles(actuals: DataFrame, by: str = "category_id") -> DataFrame:
    """Exact row count and approximate 50th, 90th and 99th percentile amount per group.

    ``percentile_approx`` builds a mergeable sketch per task and merges them,
    so a category holding a third of all rows never collects in one task. The
    returned values are amounts that occur in the group.
    """
    q = F.percentile_approx("actual_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return actuals.groupBy(by).agg(F.count(F.lit(1)).alias("row_count"), q.alias("_q")).select(
        by, "row_count", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
