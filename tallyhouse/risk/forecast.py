"""Forecasts daily transaction counts per currency."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit

from tallyhouse.domain import CURRENCIES
from tallyhouse.functions.dates import DateRange
from tallyhouse.sources.workspace import Workspace

# The days of the month on which wages are commonly paid.
PAYDAYS = (1, 15)


def forecast_volume(
    transactions: DataFrame,
    history: DateRange,
    horizon: DateRange,
    currencies: Sequence[str] = CURRENCIES,
) -> DataFrame:
    """Train on ``history`` and return ``currency, forecast_date, actual_count, forecast_count`` for each day of ``horizon``.

    The model is a Poisson regression with a per-currency intercept and shared trend, weekly seasonality and payday
    effects. Pooling these effects lets low-volume currencies benefit from the data of high-volume ones.
    """
    train_df, metrics = Workspace(transactions.sparkSession).save_measured(
        daily_counts(transactions, history, currencies),
        transactions=F.sum("actual_count"),
    )
    features = array(
        *((col("currency") == currency).cast("double") for currency in currencies),
        *(expr(f"double(weekday(day) = {weekday})") for weekday in range(1, 7)),
        expr(f"double(day(day) IN {PAYDAYS})"),
        expr(f"datediff(day, DATE '{history.last}') / 365"),
    )
    forecast_df = daily_counts(transactions, horizon, currencies).withColumn(
        "features", array_to_vector(features)
    )
    if metrics["transactions"]:
        regression = GeneralizedLinearRegression(
            family="poisson", labelCol="actual_count", regParam=1e-4, tol=1e-3
        )
        forecast_df = regression.fit(
            train_df.withColumn("features", array_to_vector(features))
        ).transform(forecast_df)
    else:
        forecast_df = forecast_df.withColumn("prediction", lit(0.0))
    return forecast_df.selectExpr(
        "currency",
        "day AS forecast_date",
        "actual_count",
        "prediction AS forecast_count",
    )


def daily_counts(
    transactions: DataFrame, period: DateRange, currencies: Sequence[str]
) -> DataFrame:
    """Return ``currency, day, actual_count`` for every currency and day in ``period``, filling gaps with 0."""
    filtered = transactions.filter(
        period.has_instant("tx_time") & col("currency").isin(*currencies)
    )
    day_offsets = transactions.sparkSession.range(
        (period.last - period.first).days + 1, numPartitions=1
    )
    date_spine = day_offsets.select(
        explode(lit(list(currencies))), expr(f"DATE '{period.first}' + int(id)"), lit(0)
    )
    events = filtered.selectExpr("currency", "date(tx_time) AS day", "1 AS one")
    return (
        events.union(date_spine)
        .groupBy("currency", "day")
        .agg(expr("sum(one) AS actual_count"))
    )
