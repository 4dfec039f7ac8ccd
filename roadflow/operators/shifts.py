"""Lasting shifts in a link's usual speed."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.calendar import dow

#: Days with readings in a period at least.
SHORTEST_PERIOD = 7
#: Weight of a further period: so many times the day-to-day variance and the logarithm of the number of days.
PENALTY = 3.0

SHIFTS = "link_id long, first_day date, last_day date, days long, usual_speed double, change double"


def day_deviations(hourly: DataFrame) -> DataFrame:
    """Per link and date with points, how much faster they were on average than usual at their weekday and hour.

    hourly has link_id, ds and y. mean_y is the mean of all points of the link.
    """
    usual = hourly.groupBy("link_id", dow("ds").alias("dow"), F.hour("ds").alias("hour")).agg(F.avg("y").alias("usual"))
    mean = hourly.groupBy("link_id").agg(F.avg("y").alias("mean_y"))
    points = hourly.withColumn("dow", dow("ds")).withColumn("hour", F.hour("ds")).join(usual, ["link_id", "dow", "hour"])
    days = points.groupBy("link_id", F.to_date("ds").alias("day")).agg(F.round(F.avg(F.col("y") - F.col("usual")), 6).alias("value"))
    return days.join(mean, "link_id")


def best_periods(values: np.ndarray, shortest: int = SHORTEST_PERIOD, penalty: float = PENALTY) -> list[int]:
    """Where the periods begin that fit a series best.

    Squared differences from each period's mean and the penalty of each period
    add up to the least. Ties go to fewer, then earlier cuts. From the last
    value back, the best periods of the rest are known for every beginning.
    """
    n = len(values)
    if n < 2 * shortest:
        return [0]
    price = penalty * np.mean(np.diff(values) ** 2) / 2 * np.log(n)
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0], np.cumsum(x)]) for x in (centred, centred**2))
    even = 1e-9 * (squares[-1] + price) + 1e-12
    cost, cuts, following = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.full(n + 1, n)
    cost[n] = 0
    for first in range(n - shortest, -1, -1):
        ends = np.arange(first + shortest, n + 1)
        own = squares[ends] - squares[first] - (sums[ends] - sums[first]) ** 2 / (ends - first)
        total = own + price + cost[ends]
        best = np.flatnonzero(total <= total.min() + even)
        end = ends[best[np.argmin(cuts[ends[best]])]]
        cost[first], cuts[first], following[first] = total[end - ends[0]], cuts[end] + 1, end
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def _periods(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("day", ignore_index=True)
    starts = best_periods(days["value"].to_numpy())
    rows = []
    for first, end in zip(starts, [*starts[1:], len(days)]):
        own = days.iloc[first:end]
        rows.append((own["link_id"].iloc[0], own["day"].iloc[0], own["day"].iloc[-1], end - first, own["mean_y"].iloc[0] + own["value"].mean()))
    out = pd.DataFrame(rows, columns=["link_id", "first_day", "last_day", "days", "usual_speed"])
    return out.assign(change=out["usual_speed"].diff())


def speed_shifts(hourly: DataFrame) -> DataFrame:
    """The periods between lasting shifts in each link's usual speed, from its hourly medians.

    A task holds one value per day of a link. The result has the first and last
    day of each period, its number of days with points, the usual speed, and by
    how much that changed from the period before.
    """
    return day_deviations(hourly).groupBy("link_id").applyInPandas(_periods, SHIFTS)
