"""Predict customer churn with a model trained on the preceding period's activity."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    isnotnull,
    lit,
    log1p,
    to_date,
    when,
)

from tidelake.functions.columns import all_not_null
from tidelake.session import checkpoint_to_parquet

LOOKBACK_DAYS = (30, 90)
REGULARISATION = 0.01
DECIMALS = 6


def predict_churn(
    activity: DataFrame,
    customer_col: str,
    time_col: str,
    cutoff: date,
    horizon_days: int,
) -> DataFrame:
    """Predict churn over the next ``horizon_days`` for each customer active before ``cutoff``.

    The model is a logistic regression, trained on the horizon that ends at the cutoff. Later rows
    only populate the ground-truth ``churned`` label, so that the predictions can be evaluated.
    """
    train_cutoff = cutoff - timedelta(days=horizon_days)
    features_df = checkpoint_to_parquet(
        _build_customer_features(
            activity, customer_col, time_col, [train_cutoff, cutoff], horizon_days
        )
    )
    train_df = features_df.filter(col("_cutoff") == train_cutoff)
    scoring_df = features_df.filter(col("_cutoff") == cutoff)

    n_train, n_churned = train_df.agg(count("*"), count_if("churned")).first()
    if 0 < n_churned < n_train:
        labelled_df = train_df.withColumn("label", col("churned").cast("double"))
        scoring_df = (
            LogisticRegression(regParam=REGULARISATION)
            .fit(labelled_df)
            .transform(scoring_df)
        )
        probability = vector_to_array(col("probability"))[1]
    else:
        # Training needs both classes, so fall back to the Laplace-smoothed churn rate.
        probability = lit((n_churned + 1) / (n_train + 2))
    score = F.round(probability, DECIMALS).alias("churn_probability")
    return scoring_df.select(customer_col, "recency_days", "churned", score)


def _build_customer_features(
    activity: DataFrame,
    customer_col: str,
    time_col: str,
    cutoffs: list[date],
    horizon_days: int,
) -> DataFrame:
    """Build pre-cutoff features and the post-cutoff churn label for each customer and cutoff."""
    age_days = col("_age")
    is_before_cutoff = col("_age") > 0
    feature_exprs = [
        F.min(when(is_before_cutoff, age_days)),
        F.max(age_days),
        count_if(is_before_cutoff),
        F.sum(when(is_before_cutoff, col("count"))),
        *(count_if(age_days.between(1, lookback)) for lookback in LOOKBACK_DAYS),
    ]
    return (
        activity.filter(all_not_null(customer_col, time_col))
        .groupBy(customer_col, to_date(time_col).alias("_day"))
        .count()
        .withColumn("_cutoff", explode(lit(cutoffs)))
        .withColumn("_age", datediff("_cutoff", "_day"))
        .groupBy(customer_col, "_cutoff")
        .agg(
            feature_exprs[0].alias("recency_days"),
            (~bool_or(age_days.between(1 - horizon_days, 0))).alias("churned"),
            array(*map(log1p, feature_exprs)).alias("features"),
        )
        .filter(isnotnull("recency_days"))
        .withColumn("features", array_to_vector(col("features")))
    )
