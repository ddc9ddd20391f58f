"""Outlet segmentation by product category sales mix."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    sqrt,
    struct,
    transform,
    zip_with,
)

from larder.session import materialize, run_concurrently


def category_mixes(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return each outlet's gross sales and ``mix``, its sales share per current category in alphabetical order.

    Only category names are collected to the driver. They define the feature dimensions and do not grow with sales.
    """
    sku_categories = materialize(
        products.select("sku_code", "category").dropna(), "sku-categories"
    )
    categories = sorted(
        category
        for (category,) in sku_categories.select("category").distinct().collect()
    )
    outlet_sales = (
        lines.where(col("outlet_code").isNotNull() & (col("gross_sales") > 0))
        .join(sku_categories, "sku_code")
        .groupBy("outlet_code", "category")
        .agg(F.sum("gross_sales").alias("gross"))
        .groupBy("outlet_code")
        .agg(
            F.sum("gross").alias("gross_sales"),
            map_from_entries(collect_list(struct("category", "gross"))).alias(
                "by_category"
            ),
        )
    )
    mix = transform(
        lit(categories).cast("array<string>"),
        lambda category: coalesce(col("by_category")[category], lit(0.0))
        / col("gross_sales"),
    )
    return outlet_sales.select("outlet_code", "gross_sales", mix.alias("mix"))


def outlet_segments(
    lines: DataFrame, products: DataFrame, num_segments: int = 6, num_restarts: int = 4
) -> DataFrame:
    """Return each outlet's segment and the Euclidean distance from its mix to the segment centroid.

    K-means can converge to a poor local optimum, so the lowest-cost model of several seeded runs is used.
    """
    mixes = materialize(
        category_mixes(lines, products).sortWithinPartitions("outlet_code"),
        "category-mixes",
    )
    if mixes.isEmpty():
        return mixes.drop("mix").withColumns({"segment": lit(0), "distance": lit(0.0)})

    features_df = mixes.withColumn("features", array_to_vector("mix"))
    estimators = [
        KMeans(k=num_segments, seed=seed, maxIter=100, predictionCol="segment")
        for seed in range(num_restarts)
    ]
    models = run_concurrently(
        lines.sparkSession,
        *[partial(estimator.fit, features_df) for estimator in estimators]
    )
    clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )

    # Safe to broadcast: there is only one centroid per segment.
    centroids = clustered.groupBy("segment").agg(
        vector_to_array(Summarizer.mean(col("features"))).alias("centre")
    )
    squared_diffs = zip_with("mix", "centre", lambda share, mean: (share - mean) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return clustered.join(broadcast(centroids), "segment").select(
        "outlet_code", "gross_sales", "segment", distance.alias("distance")
    )
