"""Approximate aggregates with bounded error.

All of them are mergeable sketches that Spark runs as partial aggregates,
so a merchant holding a third of the log costs no more memory than any other:

- distinct counts use the DataSketches HLL sketch (``hll_sketch_agg``): a
  small group is kept as a list of hash coupons, exact up to rare 26-bit
  coupon collisions and only as large as the group, and a large group as
  2^lgK registers;
- quantiles use Greenwald-Khanna summaries (``percentile_approx``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of the HLL sketch's register count: 4096 registers, a relative
# standard error of about 1.6%, so 5% is 3 standard errors and 10% is 6.
HLL_LG_K = 12
# Greenwald-Khanna accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def approx_distinct(c: str, lg_k: int = HLL_LG_K) -> Column:
    """Estimated distinct non-NULL values (0 when there are none)."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_k))
    return F.coalesce(estimate, F.lit(0)).cast("bigint")


def approx_distinct_by(df: DataFrame, key: str | Column, value: str, name: str = "users_est",
                       lg_k: int = HLL_LG_K) -> DataFrame:
    return df.groupBy(key).agg(approx_distinct(value, lg_k).alias(name))


def approx_quantiles_by(df: DataFrame, key: str, value: str, quantiles: dict[str, float],
                        accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per key, the row count and approximate quantiles of ``value``.

    ``percentile_approx`` returns a value of the data whose rank lies within
    n / accuracy of the exact rank.
    """
    qs = list(quantiles.values())
    out = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"),
                              F.percentile_approx(value, qs, accuracy).alias("_q"))
    return out.select(key, "n", *[F.col("_q")[i].cast("bigint").alias(name) for i, name in enumerate(quantiles)])
