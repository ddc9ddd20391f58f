"""Linear models on engineered features, fitted with MLlib and scored as column expressions."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, exp, lit, pmod, when

from larder.session import materialize

NUM_FOLDS = 5
REG_PARAM = 1e-3


def assign_fold(is_training: Column, *key_cols: str) -> Column:
    """Return a deterministic, hash-based fold number for training rows, and ``NUM_FOLDS`` for all other rows."""
    return when(is_training, pmod(F.hash(*key_cols), NUM_FOLDS)).otherwise(NUM_FOLDS)


def with_out_of_fold_totals(
    df: DataFrame, key: str, values: Mapping[str, Column], history_df: DataFrame
) -> DataFrame:
    """Add out-of-fold ``<name>_sum`` and ``<name>_count`` for each value, aggregated by ``key`` over ``history_df``.

    Both DataFrames must have a ``fold`` column. Each row's own fold is excluded from its totals to prevent
    target leakage. Unseen or null keys get zeros.
    """

    def aggregate_out_of_fold(
        agg_fn: Callable[[Column], Column], value: Column
    ) -> Column:
        return array(
            *[agg_fn(when(col("fold") != fold, value)) for fold in range(NUM_FOLDS + 1)]
        )

    agg_exprs = {
        f"{name}_{suffix}": aggregate_out_of_fold(agg_fn, value)
        for name, value in values.items()
        for suffix, agg_fn in (("sum", F.sum), ("count", count))
    }
    totals_df = history_df.groupBy(key).agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
    return df.join(materialize(totals_df, "group-history"), key, "left").withColumns(
        {name: coalesce(col(name)[col("fold")], lit(0)) for name in agg_exprs}
    )


def _materialise_features(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    """Materialize the feature values so they are not recomputed on every solver pass."""
    feature_array = array(*[feature.cast("double") for feature in features]).alias(
        "features"
    )
    examples = materialize(
        train_df.select(feature_array, label.cast("double").alias("label")),
        "training-examples",
    )
    return examples.withColumn("features", array_to_vector("features"))


def _linear_score(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[Column]
) -> Column:
    terms = (
        float(weight) * feature
        for weight, feature in zip(model.coefficients.toArray(), features)
    )
    return sum(terms, lit(model.intercept))


def fit_logistic_regression(
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    balanced: bool = False,
) -> Column:
    """Fit a logistic regression and return the predicted probability of ``label`` as a column expression.

    ``balanced`` gives both classes the same total weight. If the training data has only one class, that class
    is always predicted. If it is empty, the probability is zero.
    """
    examples = _materialise_features(train_df, features, label)
    class_counts = dict(examples.groupBy("label").count().collect())
    if len(class_counts) < 2:
        return lit(max(class_counts, default=0.0))
    weighted_df = examples.withColumn(
        "weight",
        F.pow(lit(class_counts[0.0] / class_counts[1.0] if balanced else 1.0), "label"),
    )
    model = LogisticRegression(
        weightCol="weight", regParam=REG_PARAM, maxIter=50, tol=1e-5
    ).fit(weighted_df)
    return 1 / (1 + exp(-_linear_score(model, features)))


def fit_ridge_regression(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a ridge regression and return its prediction as a column expression, or null if ``train_df`` is empty."""
    examples = _materialise_features(train_df, features, label)
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return lit(min_label).cast("double")
    return _linear_score(
        LinearRegression(regParam=REG_PARAM, solver="normal").fit(examples), features
    )
