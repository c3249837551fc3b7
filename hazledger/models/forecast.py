"""Top-down forecast of daily hazmat picks per warehouse, used to schedule trained staff.

A single warehouse's daily series is too noisy to show seasonality, so weekly and yearly seasonality are estimated
across the whole network. The network forecast is then allocated to warehouses by their recent share of picks.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, lit, posexplode, try_divide

from hazledger.operators.grouping import summarize
from hazledger.operators.joins import join_null_safe
from hazledger.sources.scratch import materialize

# All windows are whole weeks, so every weekday is equally represented.
YEAR_DAYS = 364
GROWTH_DAYS = 182
SEASON_DAYS = 21
RECENT_DAYS = 28
SHARE_HALF_LIFE_DAYS = 91


def forecast_network_picks(
    history: Mapping[date, int], start: date, days: int
) -> list[float]:
    """Forecast picks for `days` days from `start`, given earlier daily counts. Days missing from `history` count as 0.

    A day's level is the mean of the same weeks a year ago, scaled by year-over-year growth. Without enough
    prior-year data, it is the mean of the last four weeks. The level is then multiplied by a day-of-week factor.
    """
    if not history:
        return [0.0] * days
    history_days = (start - min(history)).days

    def mean_picks(start_offset: int, length: int) -> float:
        return fmean(
            history.get(start + timedelta(start_offset + i), 0) for i in range(length)
        )

    yoy_days = min(GROWTH_DAYS, (history_days - YEAR_DAYS) // 7 * 7)
    prior_year_mean = (
        mean_picks(-YEAR_DAYS - yoy_days, yoy_days) if yoy_days >= RECENT_DAYS else 0
    )
    if prior_year_mean:
        growth = mean_picks(-yoy_days, yoy_days) / prior_year_mean
        levels = [
            growth * mean_picks(offset - YEAR_DAYS - SEASON_DAYS // 2, SEASON_DAYS)
            for offset in range(days)
        ]
    else:
        recent_days = min(RECENT_DAYS, history_days)
        levels = [mean_picks(-recent_days, recent_days)] * days

    by_weekday = [
        sum(picks for day, picks in history.items() if day.weekday() == weekday)
        for weekday in range(7)
    ]
    factors = (
        [7 * picks / sum(by_weekday) for picks in by_weekday]
        if history_days >= RECENT_DAYS
        else [1.0] * 7
    )
    return [
        level * factors[(start.weekday() + offset) % 7]
        for offset, level in enumerate(levels)
    ]


def forecast_picks(shipping: DataFrame, start: date, days: int = 28) -> DataFrame:
    """Forecast `days` days from `start` for every warehouse with earlier picks, using only data before `start`.

    The result includes the actual picks, where `shipping` has them, and a seasonal naive baseline that repeats
    the last week before `start`. Only the network-level series, one row per day, is collected to the driver.
    """
    if not 1 <= days <= YEAR_DAYS - SEASON_DAYS:
        raise ValueError(
            f"days must be from 1 to {YEAR_DAYS - SEASON_DAYS}, got {days}"
        )
    daily = summarize(shipping, "Warehouse", "start_date", picks="count(*)")
    daily = materialize(
        daily.withColumn("ahead", datediff("start_date", lit(start))), "daily-picks"
    )
    history = daily.where("ahead < 0").selectExpr(
        "*", f"picks * pow(2, ahead / {SHARE_HALF_LIFE_DAYS}) AS weight"
    )

    series = summarize(
        history, "start_date", picks="sum(picks)", ahead="max(ahead)"
    ).collect()
    network_forecast = forecast_network_picks(
        {row.start_date: row.picks for row in series}, start, days
    )
    total_weight = sum(
        row.picks * 2 ** (row.ahead / SHARE_HALF_LIFE_DAYS) for row in sorted(series)
    )

    shares = history.groupBy("Warehouse").agg(
        try_divide(F.sum("weight"), lit(total_weight)).alias("share")
    )
    df = shares.select("*", posexplode(lit(network_forecast)).alias("ahead", "network"))
    actuals = daily.selectExpr("Warehouse", "ahead", "picks AS actual")
    df = join_null_safe(df, actuals, ["Warehouse", "ahead"], "left")
    last_week = history.where("ahead >= -7").selectExpr(
        "Warehouse", "ahead + 7 AS weekday", "picks AS baseline"
    )
    df = join_null_safe(
        df.selectExpr("*", "ahead % 7 AS weekday"),
        last_week,
        ["Warehouse", "weekday"],
        "left",
    )
    return df.selectExpr(
        "Warehouse",
        f"date_add(DATE '{start}', ahead) AS start_date",
        "coalesce(actual, 0) AS actual_picks",
        "coalesce(baseline, 0) AS baseline_picks",
        "round(share * network, 4) AS forecast_picks",
    )
