"""Exact percentiles of integer values, without collecting a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from larder.operators.combine import join_per_key

BAND_WIDTH = 4096


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    band_width: int = BAND_WIDTH,
) -> DataFrame:
    """Compute ``value_count``, ``mean`` and a percentile column for each named fraction, per key. Nulls are ignored.

    Percentiles are linearly interpolated at position ``fraction * (n - 1)`` of the sorted values.

    Rows are first aggregated into a histogram. Cumulative counts over bands of ``band_width`` values
    give each band's rank offset, so bands can be ranked independently.
    """
    histogram = (
        df.where(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_rows"))
        .withColumn("_band", floor(col(value_col) / band_width))
    )
    key_window = Window.partitionBy(*keys)
    bands = (
        histogram.groupBy(*keys, "_band")
        .agg(F.sum("_rows").alias("_size"))
        .withColumn(
            "_below", F.sum("_size").over(key_window.orderBy("_band")) - col("_size")
        )
        .withColumn("value_count", F.sum("_size").over(key_window))
    )
    band_window = Window.partitionBy(*keys, "_band").orderBy(value_col)
    ranked = join_per_key(histogram, bands, [*keys, "_band"]).withColumn(
        "_at_or_below", col("_below") + F.sum("_rows").over(band_window)
    )

    def value_at(position: Column) -> Column:
        return F.min(when(col("_at_or_below") > position, col(value_col)))

    def interpolate_percentile(fraction: float) -> Column:
        position = (col("value_count") - 1) * float(fraction)
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * (position - floor(position))

    return ranked.groupBy(*keys, "value_count").agg(
        (
            F.sum(col(value_col).cast("double") * col("_rows")) / col("value_count")
        ).alias("mean"),
        *[
            interpolate_percentile(fraction).alias(name)
            for name, fraction in fractions.items()
        ],
    )
