"""Forecast the bank's monthly cash flow."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import month_range, month_start, months_crossed
from tillbook.functions.money import log_size, coalesce_zero
from tillbook.settings import REPORTING_DATE
from tillbook.sources.workspace import materialize
from tillbook.views.activity import activity_by
from tillbook.views.bank import Bank

HORIZON_MONTHS = 3

# Soft shrinkage thresholds. A seasonal effect is damped below roughly this share of the history's
# weight, and the trend is damped below roughly this weighted variance of the months it is fit on.
_NEGLIGIBLE_SHARE = 1e-4
_SMALL_VARIANCE = 0.01
_FLOWS = {"in": "inflows", "out": "outflows"}
_MONTH_COLUMN = "transaction_month"


def cash_flow_forecast(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Backtest the forecast on the last three complete months, fitting on earlier months."""
    transactions = Bank(spark, data_dir, as_of).transactions
    return forecast_flows(
        transactions, month_start(as_of, -HORIZON_MONTHS), HORIZON_MONTHS
    )


def forecast_flows(
    transactions: DataFrame, first_month: date, n_months: int
) -> DataFrame:
    """Return actual and forecast flows per direction for `n_months` starting at `first_month`.

    The log flow is fitted by weighted least squares as a linear trend plus a seasonal level for
    each calendar month. All earlier months are used, weighted by flow times squared transaction
    count, so sparse months have little influence however many there are. A calendar month with no
    history falls back to the mean level. With no history at all, the forecast is 0.
    """
    end_date = month_start(first_month, n_months)
    monthly = activity_by(
        transactions.filter(F.col("transaction_date") < end_date), _MONTH_COLUMN
    )
    amounts = [F.col(flow).alias(direction) for direction, flow in _FLOWS.items()]
    flows = materialize(
        monthly.unpivot(
            [_MONTH_COLUMN, "transactions_count"], amounts, "direction", "amount"
        )
    )

    time_features = {
        "season": F.month(_MONTH_COLUMN),
        "time": months_crossed(F.lit(first_month), _MONTH_COLUMN),
    }
    seasonal_stats = _compute_seasonal_regression_sums(
        flows.filter(F.col(_MONTH_COLUMN) < first_month).withColumns(time_features)
    )
    total_weight = F.sum("weight")
    trends = seasonal_stats.groupBy("direction").agg(
        (
            F.sum("covariation") / (F.sum("variation") + _SMALL_VARIANCE * total_weight)
        ).alias("growth"),
        _weighted_mean("level").alias("overall_level"),
        _weighted_mean("mean_time").alias("overall_time"),
        (_NEGLIGIBLE_SHARE * total_weight).alias("slight"),
    )

    forecast_months = month_range(
        F.lit(first_month), F.lit(month_start(first_month, n_months - 1))
    )
    targets = (
        transactions.sparkSession.range(1, numPartitions=1)
        .select(F.explode(forecast_months).alias(_MONTH_COLUMN))
        .withColumn("direction", F.explode(F.lit(list(_FLOWS))))
        .withColumns(time_features)
    )
    trend_fit = F.col("overall_level") + F.col("growth") * (
        F.col("time") - F.col("overall_time")
    )
    seasonal_fit = F.col("level") + F.col("growth") * (
        F.col("time") - F.col("mean_time")
    )
    seasonal_weight = 1 / (1 + (F.col("slight") / F.col("weight")) ** 2)
    log_forecast = trend_fit + coalesce_zero(
        seasonal_weight * (seasonal_fit - trend_fit)
    )
    return (
        targets.join(flows, [_MONTH_COLUMN, "direction"], "left")
        .join(seasonal_stats, ["direction", "season"], "left")
        .join(trends, "direction", "left")
        .select(
            _MONTH_COLUMN,
            "direction",
            coalesce_zero("amount").alias("actual_amount"),
            F.expm1(F.greatest(log_forecast, F.lit(0.0))).alias("forecast_amount"),
        )
    )


def _compute_seasonal_regression_sums(history: DataFrame) -> DataFrame:
    """Compute the weighted regression sums per direction and calendar month."""
    season_window = Window.partitionBy("direction", "season")
    weight = F.col("weight")
    log_flows = history.withColumn("size", log_size("amount"))
    weighted = log_flows.withColumn(
        "weight", F.exp("size") * F.col("transactions_count") ** 2
    )
    means = {
        mean_col: F.sum(weight * F.col(value_col)).over(season_window)
        / F.sum(weight).over(season_window)
        for mean_col, value_col in {"level": "size", "mean_time": "time"}.items()
    }
    time_deviation = F.col("time") - F.col("mean_time")
    flow_deviation = F.col("size") - F.col("level")
    return (
        weighted.withColumns(means)
        .groupBy("direction", "season", *means)
        .agg(
            F.sum(weight).alias("weight"),
            F.sum(weight * time_deviation * flow_deviation).alias("covariation"),
            F.sum(weight * time_deviation**2).alias("variation"),
        )
    )


def _weighted_mean(name: str) -> Column:
    return F.sum(F.col("weight") * F.col(name)) / F.sum("weight")
