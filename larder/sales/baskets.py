"""Market basket analysis: products frequently bought together."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from larder.operators.cooccurrence import frequent_pairs


def basket_affinity(
    lines: DataFrame, min_baskets: int = 5, support_denominator: int = 2000
) -> DataFrame:
    """Return the lift of SKU pairs in at least ``min_baskets`` baskets with support >= ``1 / support_denominator``.

    A lift of 2 means that the pair occurs twice as often as expected by chance. Every basket counts in
    full, regardless of its size or how many days it spans.
    """
    return frequent_pairs(
        lines.select("basket_id", "sku_code"),
        min_baskets,
        Fraction(1, support_denominator),
    ).select(
        col("item_a").alias("sku_a"),
        col("item_b").alias("sku_b"),
        *[
            col(f"groups_{suffix}").alias(f"baskets_{suffix}")
            for suffix in ("both", "a", "b")
        ],
        (col("groups_both") / col("groups_a") * col("groups") / col("groups_b")).alias(
            "lift"
        ),
    )
