"""Daily demand forecast per SKU, to replace the trailing mean in reorder planning.

Reorder planning adds forecasts up, so they must give the right volume; a
median of mostly empty days would be nearer on each single day and order
nothing. The forecast is therefore a mean of recent days. How far back it
looks is learned for each SKU: the window whose mean had the least squared
error on the last days before the forecast. Everything is a ``groupBy`` over
units per SKU and day, at most 118 rows for a SKU whatever the volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON = 28
#: Days that a mean may cover, the preferred ones first where errors are equal.
WINDOWS = (30, 56, 90)


def demand_forecast(ledger: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """SKU, forecast_date and units for each of the ``horizon`` days after the last sale date.

    SKUs with a ledger row in the last 90 days are forecast; rows without a SKU are left out.
    """
    ledger = ledger.where(F.col("SKU").isNotNull())
    end = ledger.agg(F.max("date_created")).first()[0]
    if end is None:
        return ledger.sparkSession.createDataFrame([], "SKU string, forecast_date date, units double")
    ago = F.date_diff(F.lit(end), "date_created")
    daily = (ledger.where(ago < max(WINDOWS) + horizon).groupBy("SKU", ago.alias("ago"))
             .agg(F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("units")))

    def total(first: int, days: int, value=F.col("units")):
        return F.sum(F.when(F.col("ago").between(first, first + days - 1), value).otherwise(0.0))

    sums = daily.groupBy("SKU").agg(
        F.min("ago").alias("latest"), total(0, horizon).alias("sold"),
        *[total(0, n).alias(f"now{n}") for n in WINDOWS], *[total(horizon, n).alias(f"then{n}") for n in WINDOWS])
    # Over the last days a constant m errs by the sum of (units - m)^2; what does not depend on m is left out.
    tried = F.array(*[
        F.struct((horizon * (F.col(f"then{n}") / n) ** 2 - 2 * F.col("sold") * F.col(f"then{n}") / n).alias("error"),
                 F.lit(i).alias("rank"), (F.col(f"now{n}") / n).alias("mean")) for i, n in enumerate(WINDOWS)])
    days = F.sequence(F.lit(end + dt.timedelta(days=1)), F.lit(end + dt.timedelta(days=horizon)))
    best = sums.where(F.col("latest") < max(WINDOWS)).select("SKU", F.array_min(tried).alias("best"))
    return best.select("SKU", F.explode(days).alias("forecast_date"), F.greatest("best.mean", F.lit(0.0)).alias("units"))
