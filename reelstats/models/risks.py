"""Late-return and customer churn prediction.

Each job trains only on data available at a cutoff and returns the actual outcome alongside the
prediction, so every run doubles as a backtest.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.clock import truncate_to_day, elapsed_days, add_days
from reelstats.models.logistic import fit_logistic_regression, laplace_smoothed_rate
from reelstats.plans.catalogue import film_copies
from reelstats.plans.rentals import latest_rental_date
from reelstats.sources.scratch import materialize, materialize_and_aggregate
from reelstats.sources.tables import Source, Tables, open_tables

# Smoothing strength: at this many rentals, the customer and global late rates have equal weight.
PRIOR_RENTALS = 8
# Lookback windows for visit counts, as multiples of the horizon.
VISIT_WINDOWS = {"recent": 1 / 3, "usual": 1, "long": 2}


def late_return_prediction(
    spark: SparkSession, source: Source, *, holdout_days: int = 60
) -> DataFrame:
    """Predict the probability, at checkout, that a rental is returned late.

    Scores rentals from the last ``holdout_days`` using logistic regression on the customer's return
    history, the rental duration and the weekday. ``was_late`` is null for unreturned rentals.
    """
    settled_aggs = [
        F.count_if(F.expr("is_settled AND was_late")).alias("num_late"),
        F.count_if("is_settled").alias("num_settled"),
    ]
    rentals = materialize(_rental_outcomes(open_tables(spark, source), holdout_days))
    customer_stats = materialize(rentals.groupBy("customer_id").agg(*settled_aggs))
    features = {
        "customer_odds": _customer_late_log_odds(
            laplace_smoothed_rate(*rentals.agg(*settled_aggs).first())
        ),
        "loan_days": F.col("rental_duration"),
        **{
            f"weekday_{day}": (F.col("weekday") == day).cast("int")
            for day in range(1, 7)
        },
    }
    features_df = rentals.join(customer_stats, "customer_id", "left").withColumns(
        features
    )
    probability = fit_logistic_regression(
        features_df.where("is_settled"), list(features), "was_late"
    )
    holdout_df = features_df.where("is_scored")
    return holdout_df.select(
        "rental_id", probability.alias("late_probability"), "was_late"
    )


def _rental_outcomes(tables: Tables, holdout_days: int) -> DataFrame:
    """Return rentals that have a due date, with their outcome and train/holdout flags.

    ``is_settled`` marks rentals both due and returned before the cutoff. ``is_scored`` marks those
    checked out at or after it.
    """
    return (
        tables.read("rental")
        .join(film_copies(tables, "rental_duration"), "inventory_id")
        .withColumn("due_at", add_days("rental_date", F.col("rental_duration")))
        .withColumn("cutoff", add_days(latest_rental_date(tables), -holdout_days))
        .withColumn("weekday", F.weekday(truncate_to_day("rental_date")))
        .where("due_at IS NOT NULL")
        .selectExpr(
            "rental_id",
            "customer_id",
            "rental_duration",
            "weekday",
            "return_date > due_at AS was_late",
            "greatest(rental_date, due_at, coalesce(return_date, cutoff)) < cutoff AS is_settled",
            "rental_date >= cutoff AS is_scored",
        )
    )


def _customer_late_log_odds(prior_rate: float) -> Column:
    """Return late log odds over the customer's other settled rentals, smoothed to ``prior_rate``."""
    num_late = F.expr("coalesce(num_late - int(is_settled AND was_late), 0)")
    num_on_time = F.expr("coalesce(num_settled - int(is_settled), 0)") - num_late
    prior_late = PRIOR_RENTALS * prior_rate
    return F.log((num_late + prior_late) / (num_on_time + PRIOR_RENTALS - prior_late))


def customer_lapse_prediction(
    spark: SparkSession, source: Source, *, horizon_days: int = 90
) -> DataFrame:
    """Predict customer churn, defined as having no rentals during the horizon.

    The prediction cutoff is ``horizon_days`` before the latest checkout. The model is a logistic
    regression on visit recency and frequency, trained on the same task one horizon earlier. If the
    history before the cutoff is too short, the training horizon is scaled down to fit.
    """
    tables = open_tables(spark, source)
    customers = tables.read("rental_customer", "customer_id")
    checkouts = tables.read("rental", "customer_id", "rental_date").dropna().distinct()
    age = elapsed_days("rental_date", latest_rental_date(tables))
    visits, stats = materialize_and_aggregate(
        checkouts.select("customer_id", age.alias("age")),
        oldest=F.coalesce(F.max("age"), F.lit(0.0)),
    )
    train_horizon = _training_horizon_days(stats["oldest"] - horizon_days, horizon_days)
    train_df = _build_churn_features(
        visits.where(F.col("age") > horizon_days), horizon_days, train_horizon
    )
    feature_cols = train_df.drop("customer_id", "lapsed").columns
    probability = fit_logistic_regression(
        train_df.join(customers, "customer_id"), feature_cols, "lapsed"
    )
    holdout_df = _build_churn_features(visits, 0, horizon_days).join(
        customers, "customer_id"
    )
    return holdout_df.select(
        "customer_id", probability.alias("lapse_probability"), "lapsed"
    )


def _training_horizon_days(history_days: float, horizon_days: int) -> float:
    """Return the training horizon, splitting a short history in the ratio of history to horizon."""
    if not 0 < history_days < 2 * horizon_days:
        return horizon_days
    return history_days * horizon_days / (history_days + horizon_days)


def _build_churn_features(
    visits: DataFrame, end_age: float, horizon: float
) -> DataFrame:
    """Build features and the ``lapsed`` label for each customer seen before the horizon.

    Features use visits before the horizon, and ``lapsed`` means no visits during it. Durations are
    expressed as a percentage of the horizon, so a model transfers across horizons.
    """
    cutoff_age = end_age + horizon
    relative_age = F.when(
        F.col("age") > cutoff_age, (F.col("age") - cutoff_age) / horizon
    )
    features = {
        "absence": 100 * F.min(relative_age),
        "tenure": 100 * F.max(relative_age),
        "visits": F.count(relative_age),
        **{
            f"{name}_visits": F.count_if(relative_age <= lookback)
            for name, lookback in VISIT_WINDOWS.items()
        },
    }
    return (
        visits.groupBy("customer_id")
        .agg(
            *(
                F.log1p(feature).alias(f"log_{name}")
                for name, feature in features.items()
            ),
            (F.min("age") > cutoff_age).alias("lapsed"),
        )
        .where("log_visits > 0")
    )
