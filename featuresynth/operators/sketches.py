"""Approximate summaries of activity for very large tables.

Each summary is a mergeable sketch aggregated with map-side partial aggregation, so a key that
holds a large share of the lines is combined on every map task and never lands whole on one
reducer:

- distinct counts use HyperLogLog++ (``approx_count_distinct``) with a relative standard
  deviation well inside the required error;
- quantiles use Greenwald-Khanna summaries (``percentile_approx``) whose rank error is at most
  ``1 / accuracy`` of the group size;
- heavy hitters are exact per-value counts (the number of distinct actions is small next to the
  number of lines) followed by a bounded top-k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct_per_group(df: DataFrame, group: str, value: str,
                              name: str = "estimate", rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct non-NULL ``value`` per non-NULL ``group``, as double."""
    return (df.filter(F.col(group).isNotNull())
            .groupBy(group).agg(F.approx_count_distinct(value, rsd).cast("double").alias(name)))


def approx_distinct_per_key(df: DataFrame, key: str, value: str, name: str = "estimate",
                            lg_size: int = 14) -> DataFrame:
    """Estimated distinct non-NULL ``value`` per ``key`` (NULL keys form one group); 0 when none.

    Made for many keys with few values each: repeated values go first, and a sketch grows with its
    values up to ``2 ** lg_size`` cells, which give a relative standard deviation of about 1%.
    """
    sketch = F.hll_sketch_agg(value, F.lit(lg_size))
    return (df.select(key, value).distinct()
            .groupBy(key).agg(F.hll_sketch_estimate(sketch).cast("double").alias(name)))


def approx_quantiles(df: DataFrame, group: str, value: str, quantiles: Sequence[float],
                     names: Sequence[str], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per non-NULL ``group`` with a non-NULL value: exact count and approximate quantiles."""
    v = F.col(value).cast("double")
    qs = F.percentile_approx(v, list(quantiles), accuracy)
    out = (df.filter(F.col(group).isNotNull() & F.col(value).isNotNull())
           .groupBy(group).agg(F.count(v).alias("n_values"), qs.alias("_q")))
    return out.select(group, "n_values", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def top_values(df: DataFrame, value: str, k: int, name: str = "estimated_count") -> DataFrame:
    """The ``k`` most frequent non-NULL values with their counts (ties broken by value)."""
    counts = df.filter(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias(name))
    return counts.orderBy(F.col(name).desc(), F.col(value)).limit(k)


def quantile_edges(df: DataFrame, columns: Sequence[str], n_bins: int = 16,
                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Inner bin edges ``k = 1 .. n_bins-1`` of each column: ``(column_name, k, edge)``.

    One aggregation computes every column's quantile summary; columns without a non-NULL value
    produce no rows.
    """
    probs = [k / n_bins for k in range(1, n_bins)]
    agg = df.agg(*[F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(f"e{i}")
                   for i, c in enumerate(columns)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"e{i}").alias("edges"))
                     for i, c in enumerate(columns)])
    return (agg.select(F.inline(rows))
            .filter(F.col("edges").isNotNull())
            .select("column_name", F.posexplode("edges").alias("k", "edge"))
            .select("column_name", (F.col("k") + 1).cast("int").alias("k"), "edge"))
