"""Stored history: series, outlier fences, calendar slices, histograms, pages, summaries.

Per-link quantiles come from one aggregation over the history whose result
has a row per link; rows are then checked against them through a join on
``link_id``, never through a percentile window that would sort each link's
whole series in one task.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.calendar import dow, hour_start, month_name, to_datetime, ts_literal
from roadflow.operators.quantiles import DEFAULT_ACCURACY, approx_quantile, interpolated_quantile, median
from roadflow.operators.ranking import first_by_time

DEFAULT_SINCE = "2021-01-01 00:00:00"
DEFAULT_K = 1.5
HISTORY_COLUMNS = ("id_measurement", "link_id", "speed", "travel_time", "measurement_date")


def link_series(history: DataFrame, since=DEFAULT_SINCE, link_ids=None) -> DataFrame:
    """Rows of the chosen links (all when None) with measurement_date > since, no upper bound."""
    rows = history
    if since is not None:
        rows = rows.filter(F.col("measurement_date") > ts_literal(to_datetime(since)))
    if link_ids is not None:
        rows = rows.filter(F.col("link_id").isin([int(i) for i in link_ids]))
    return rows


def iqr_fences(series: DataFrame, k: float = DEFAULT_K) -> DataFrame:
    """Per link: interpolated q1 and q3 of its whole series and the fences k x IQR beyond them."""
    q = series.groupBy("link_id").agg(
        interpolated_quantile("speed", 0.25).alias("q1"),
        interpolated_quantile("speed", 0.75).alias("q3"),
    )
    return fences_beyond(q, k)


def fences_beyond(q: DataFrame, k: float) -> DataFrame:
    """Quartiles with the fences k x IQR beyond them."""
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        *[c for c in q.columns if c not in ("q1", "q3")],
        "q1",
        "q3",
        iqr.alias("iqr"),
        (F.col("q1") - F.lit(k) * iqr).alias("lower"),
        (F.col("q3") + F.lit(k) * iqr).alias("upper"),
    )


def approx_iqr_fences(series: DataFrame, k: float = DEFAULT_K, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Fences from sketch quartiles (rank error n / accuracy); n is exact."""
    q = series.groupBy("link_id").agg(
        F.count(F.lit(1)).alias("n"),
        approx_quantile("speed", 0.25, accuracy).alias("q1"),
        approx_quantile("speed", 0.75, accuracy).alias("q3"),
    )
    return fences_beyond(q, k).select("link_id", "n", "q1", "q3", "lower", "upper")


def remove_outliers(series: DataFrame, fences: DataFrame) -> DataFrame:
    """Rows strictly inside their link's fences; a link with zero IQR loses every row.

    The fences have one row per link. Read from a stored table, their size is
    known when the join is planned: small ones are broadcast, and the series
    stays where it is.
    """
    f = fences.select("link_id", "lower", "upper")
    kept = series.join(f, "link_id").filter((F.col("speed") > F.col("lower")) & (F.col("speed") < F.col("upper")))
    return kept.select(*series.columns)


def with_calendar(df: DataFrame) -> DataFrame:
    ts = F.col("measurement_date")
    return df.withColumn("year", F.year(ts)).withColumn("month_name", month_name(ts)).withColumn("hour", F.hour(ts))


def calendar_slice(rows: DataFrame, year: int | None = None, month: str | None = None, hour: int | None = None) -> DataFrame:
    """Rows whose year, full month name and clock hour equal the given parameters.

    Year and month become a time range too, so the scan can skip row groups
    and date partitions outside it.
    """
    ts = F.col("measurement_date")
    out = with_calendar(rows)
    if year is not None:
        out = out.filter(F.col("year") == int(year))
        out = out.filter((ts >= ts_literal(dt.datetime(int(year), 1, 1))) & (ts < ts_literal(dt.datetime(int(year) + 1, 1, 1))))
    if month is not None:
        out = out.filter(F.col("month_name") == F.lit(month))
    if hour is not None:
        out = out.filter(F.col("hour") == int(hour))
    return out


def speed_histogram(rows: DataFrame, width: float = 5.0) -> DataFrame:
    """Readings per link in left-closed bins starting at floor(speed / width) x width."""
    bin_start = (F.floor(F.col("speed") / F.lit(float(width))) * F.lit(float(width))).cast("double")
    return rows.groupBy("link_id", bin_start.alias("bin_start")).agg(F.count(F.lit(1)).alias("readings"))


def history_page(rows: DataFrame, link_id: int = 1, page: int = 1, size: int = 15) -> DataFrame:
    """Page ``page`` of one link's rows, newest first, ``size`` rows per page.

    Only the clock hours that hold the page are sorted, however deep it lies.
    """
    order = [F.col("measurement_date").desc(), F.col("id_measurement").desc()]
    found = first_by_time(
        rows.filter(F.col("link_id") == int(link_id)), int(size), order, descending=True, offset=(int(page) - 1) * int(size), rank_col="seq"
    )
    return found.select(
        F.col("seq").cast("int").alias("seq"),
        *HISTORY_COLUMNS,
        F.date_format("measurement_date", "yyyy-MM-dd HH:mm:ss").alias("measurement_text"),
    )


def hourly_median(rows: DataFrame, since=None) -> DataFrame:
    """Median speed per link and clock hour with readings, as (link_id, ds, y, readings)."""
    if since is not None:
        rows = rows.filter(F.col("measurement_date") > ts_literal(to_datetime(since)))
    return rows.groupBy("link_id", hour_start("measurement_date").alias("ds")).agg(
        median("speed").alias("y"), F.count(F.lit(1)).alias("readings")
    )


def approx_hourly_median(rows: DataFrame, since=None, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Hourly median from a quantile sketch, for histories too large for exact medians."""
    if since is not None:
        rows = rows.filter(F.col("measurement_date") > ts_literal(to_datetime(since)))
    return rows.groupBy("link_id", hour_start("measurement_date").alias("ds")).agg(
        approx_quantile("speed", 0.5, accuracy).alias("y"), F.count(F.lit(1)).alias("readings")
    )


def step_changes(series: DataFrame) -> DataFrame:
    """First differences of each link's (ds, y) series in time order, with their sign.

    The window holds one link's hourly series, at most 24 rows per day of
    history, whatever the number of raw readings.
    """
    w = Window.partitionBy("link_id").orderBy("ds")
    dy = F.col("y") - F.lag("y").over(w)
    out = series.select("link_id", "ds", "y", dy.alias("dy"))
    return out.withColumn("direction", F.signum("dy").cast("int"))


def weekly_profile(rows: DataFrame) -> DataFrame:
    """Per (link, weekday with Sunday 0, hour): count, mean and median speed."""
    ts = F.col("measurement_date")
    return rows.groupBy("link_id", dow(ts).alias("dow"), F.hour(ts).alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("speed").alias("speed_mean"), median("speed").alias("speed_median")
    )


def daily_link_summary(rows: DataFrame) -> DataFrame:
    """Per link and calendar date: count, speed min/mean/median/max, first and last reading."""
    return rows.groupBy("link_id", F.to_date("measurement_date").alias("reading_date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("speed").alias("speed_min"),
        F.avg("speed").alias("speed_mean"),
        median("speed").alias("speed_median"),
        F.max("speed").alias("speed_max"),
        F.min("measurement_date").alias("first_reading"),
        F.max("measurement_date").alias("last_reading"),
    )


def borough_daily_speed(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Per borough and date: readings, distinct links and mean speed; unknown links left out."""
    joined = rows.join(links.select("link_id", "borough"), "link_id")
    return joined.groupBy("borough", F.to_date("measurement_date").alias("reading_date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.countDistinct("link_id").alias("links"),
        F.avg("speed").alias("speed_mean"),
    )


def slice_summary(asked: DataFrame, series: DataFrame, kept: DataFrame, sliced: DataFrame, fences: DataFrame) -> DataFrame:
    """Per asked link_id: rows before and after outlier removal and after slicing, fences, sliced speed stats.

    A link without readings has a row of zeros and nulls.
    """
    before = series.groupBy("link_id").agg(F.count(F.lit(1)).alias("readings"))
    after = kept.groupBy("link_id").agg(F.count(F.lit(1)).alias("kept"))
    cut = sliced.groupBy("link_id").agg(
        F.count(F.lit(1)).alias("sliced"),
        F.min("speed").alias("speed_min"),
        F.avg("speed").alias("speed_mean"),
        F.max("speed").alias("speed_max"),
    )
    out = (
        asked.join(before, "link_id", "left")
        .join(after, "link_id", "left")
        .join(cut, "link_id", "left")
        .join(fences.select("link_id", "lower", "upper"), "link_id", "left")
    )
    return out.select(
        "link_id",
        F.coalesce("readings", F.lit(0)).alias("readings"),
        F.coalesce("kept", F.lit(0)).cast("bigint").alias("kept"),
        F.coalesce("sliced", F.lit(0)).cast("bigint").alias("sliced"),
        "lower",
        "upper",
        "speed_min",
        "speed_mean",
        "speed_max",
    )


def hour_coverage(rows: DataFrame) -> DataFrame:
    """Per link and date: readings, clock hours with readings, and the longest run of quiet hours.

    The set of hours of one link and day has at most 24 elements, so the run
    is found with array functions on that set, after a grouped aggregate.
    """
    day = rows.groupBy("link_id", F.to_date("measurement_date").alias("reading_date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.array_sort(F.collect_set(F.hour("measurement_date"))).alias("hours"),
    )
    edges = F.concat(F.array(F.lit(-1)), F.col("hours"), F.array(F.lit(24)))
    gaps = F.transform(F.sequence(F.lit(1), F.size(edges) - 1), lambda i: edges[i] - edges[i - 1] - 1)
    return day.select(
        "link_id",
        "reading_date",
        "readings",
        F.size("hours").cast("int").alias("hours_with_readings"),
        F.array_max(gaps).cast("int").alias("longest_quiet_hours"),
    )
