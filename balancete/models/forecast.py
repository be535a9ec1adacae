"""Forecast each insurer's quarterly spend from the preceding quarters.

The market trend is the median quarter-over-quarter change across insurers. The change into the
target quarter is assumed to match the same quarter in previous years. An insurer's level is the
median of its spend relative to the market. Using medians makes the forecast robust to spikes and
duplicate loads.
"""

from datetime import date
from itertools import accumulate
from statistics import fmean

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balancete.analytics.measures import quarterly_spend
from balancete.functions.dates import quarter_end, quarter_number, quarter_start
from balancete.functions.numbers import ratio
from balancete.operators.ranking import exact_median
from balancete.schemas import MEDICAL_CLAIMS
from balancete.scratch import materialize


def forecast_spend(
    ledger: DataFrame, target: date, n_quarters: int = 7, category: str = MEDICAL_CLAIMS
) -> DataFrame:
    """Return each insurer's ``last_spend`` and its ``forecast`` for the quarter of ``target``.

    Reads only the preceding ``n_quarters``. For an insurer with no positive spend in that window,
    the forecast falls back to ``last_spend``.
    """
    target_start = quarter_start(F.lit(target))
    window_start = F.add_months(target_start, -3 * n_quarters)
    past_entries = ledger.filter(
        (F.col("data_ref") >= window_start) & (F.col("data_ref") < target_start)
    )
    history = quarterly_spend(past_entries, category).select(
        "reg_ans",
        (quarter_number(F.col("quarter_start")) - quarter_number(window_start)).alias(
            "quarter"
        ),
        "spend",
        F.log(F.when(F.col("spend") > 0, F.col("spend"))).alias("log_spend"),
    )
    history = materialize(history, "spend-history")

    market_levels = _estimate_market_log_levels(history, n_quarters)
    level = F.median(F.col("log_spend") - F.lit(market_levels)[F.col("quarter")])
    last_spend = F.max_by("spend", "quarter")
    return history.groupBy("reg_ans").agg(
        last_spend.alias("last_spend"),
        F.coalesce(F.exp(level + market_levels[-1]), last_spend.cast("double")).alias(
            "forecast"
        ),
    )


def _estimate_market_log_levels(history: DataFrame, n_quarters: int) -> list[float]:
    """Return the market's log level for each past quarter, followed by the target quarter."""
    previous_quarter = (
        Window.partitionBy("reg_ans").orderBy("quarter").rangeBetween(-1, -1)
    )
    change = F.col("log_spend") - F.max("log_spend").over(previous_quarter)
    changes = history.select("quarter", change.alias("change"))
    median_changes = dict(exact_median(changes, ["quarter"], "change").collect())

    seasonal_changes = [
        median_changes[quarter]
        for quarter in range(n_quarters, 0, -4)
        if quarter in median_changes
    ]
    median_changes[n_quarters] = fmean(seasonal_changes) if seasonal_changes else 0.0
    return list(
        accumulate(
            median_changes.get(quarter, 0.0) for quarter in range(n_quarters + 1)
        )
    )


def forecast_errors(
    forecasts: DataFrame,
    ledger: DataFrame,
    target: date,
    category: str = MEDICAL_CLAIMS,
) -> DataFrame:
    """Return the median relative error of the forecast and of a naive last-spend baseline.

    Both are measured on the ``n_insurers`` whose actual spend in the target quarter is positive.
    """
    in_target_quarter = F.col("data_ref").between(
        quarter_start(F.lit(target)), quarter_end(F.lit(target))
    )
    actuals = quarterly_spend(ledger.filter(in_target_quarter), category).filter(
        F.col("spend") > 0
    )
    errors = [
        F.percentile_approx(F.abs(ratio(F.col(name), F.col("spend")) - 1), 0.5).alias(
            f"{name}_error"
        )
        for name in ("forecast", "last_spend")
    ]
    return forecasts.join(actuals, "reg_ans").agg(
        F.count("*").alias("n_insurers"), *errors
    )
