"""Live congestion: trailing readings, live statistics, slot baselines, classes.

A link's live median speed over the trailing window is compared with the
quartiles of its stored speeds for the same weekday and clock hour over the
last weeks. All links are classified at once; the only shuffles are the
aggregations on ``link_id`` and the join of the two per-link results.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.calendar import dow, hour_slot_label, hour_start, to_datetime, ts_literal
from roadflow.operators.quantiles import discrete_quantile, median
from roadflow.operators.ranking import first_by_time
from roadflow.operators.readings import one_per_reading

VERY_HEAVY = "Very heavy traffic"
HEAVY = "Heavy traffic"
FLUID = "Fluid traffic"

# Map style per class: colour, line width, marker size; grey and thin when unclassified.
CLASS_COLORS = {
    VERY_HEAVY: "rgb(244, 93, 1)",
    HEAVY: "rgb(45, 125, 210)",
    FLUID: "rgb(151, 204, 4)",
}
UNCLASSIFIED_COLOR = "grey"
CLASSIFIED_WIDTH, UNCLASSIFIED_WIDTH = 3.5, 1.5
CLASSIFIED_SIZE, UNCLASSIFIED_SIZE = 10, 5

KMH_PER_MPH = 1.609344

DEFAULT_AS_OF = "2022-02-16 18:30:00"
DEFAULT_HOURS = 2
DEFAULT_DAYS_AGO = 14
LOOKBACK_CHOICES = (7, 14, 21, 30, 60)


def trailing(readings: DataFrame, as_of, hours: int = DEFAULT_HOURS) -> DataFrame:
    """Readings with as_of - hours < measurement_date <= as_of."""
    end = to_datetime(as_of)
    start = end - dt.timedelta(hours=hours)
    ts = F.col("measurement_date")
    return readings.filter((ts > ts_literal(start)) & (ts <= ts_literal(end)))


def trailing_readings(clean: DataFrame, as_of, hours: int = DEFAULT_HOURS) -> DataFrame:
    """Clean readings of the trailing window, one per link and reading time."""
    return one_per_reading(trailing(clean, as_of, hours))


def live_stats(window_readings: DataFrame, links: DataFrame) -> DataFrame:
    """Per link with readings and a dimension row: borough, latest time, speed min/mean/median/max."""
    dim = links.select("link_id", "borough")
    return (
        window_readings.join(dim, "link_id")
        .groupBy("link_id", "borough")
        .agg(
            F.max("measurement_date").alias("last_observation"),
            F.min("speed").alias("speed_min"),
            F.avg("speed").alias("speed_mean"),
            median("speed").alias("speed_median"),
            F.max("speed").alias("speed_max"),
        )
    )


def slot_ranges(as_of, days_ago: int = DEFAULT_DAYS_AGO) -> tuple[dt.datetime, dt.datetime, list]:
    """Time ranges holding the rows of as_of's weekday-hour slot in the lookback.

    Rows count when strictly after midnight of (as_of's date - days_ago days),
    at or before as_of, on as_of's weekday and in its clock hour. That is a
    union of one-hour ranges, one per matching day, which Parquet scans can
    use to skip row groups and date partitions.
    """
    end = to_datetime(as_of)
    lower = dt.datetime.combine(end.date() - dt.timedelta(days=days_ago), dt.time())
    slot = end.replace(minute=0, second=0, microsecond=0)
    ranges = []
    while slot + dt.timedelta(hours=1) > lower:
        ranges.append((slot, slot + dt.timedelta(hours=1)))
        slot -= dt.timedelta(days=7)
    return lower, end, ranges


def in_slot(as_of, days_ago: int = DEFAULT_DAYS_AGO, column: str = "measurement_date") -> Column:
    """Predicate selecting the slot rows of :func:`slot_ranges`."""
    lower, end, ranges = slot_ranges(as_of, days_ago)
    ts = F.col(column)
    any_range = F.lit(False)
    for start, stop in ranges:
        any_range = any_range | ((ts >= ts_literal(start)) & (ts < ts_literal(stop)))
    return (ts > ts_literal(lower)) & (ts <= ts_literal(end)) & any_range


def baseline_aggregates() -> list:
    return [
        F.count(F.lit(1)).alias("readings"),
        F.avg("speed").alias("avg_speed"),
        discrete_quantile("speed", 0.25).alias("q1"),
        discrete_quantile("speed", 0.5).alias("q2"),
        discrete_quantile("speed", 0.75).alias("q3"),
    ]


def slot_baseline(history: DataFrame, as_of, days_ago: int = DEFAULT_DAYS_AGO) -> DataFrame:
    """Per link: count, mean and discrete quartiles of its slot rows, repeats included."""
    return history.filter(in_slot(as_of, days_ago)).groupBy("link_id").agg(*baseline_aggregates())


def congestion_class(speed: Column, q1: Column, q3: Column) -> Column:
    """Class of a median speed against the quartiles; NULL without a baseline."""
    return (
        F.when(q1.isNull() | q3.isNull(), F.lit(None).cast("string"))
        .when(speed < q1, VERY_HEAVY)
        .when(speed <= q3, HEAVY)
        .when(speed > q3, FLUID)
    )


def classify(stats: DataFrame, baseline: DataFrame) -> DataFrame:
    """Live statistics with the link's quartiles and class; links without baseline stay, unclassified."""
    joined = stats.join(baseline.select("link_id", "q1", "q3"), "link_id", "left")
    return joined.withColumn("traffic", congestion_class(F.col("speed_median"), F.col("q1"), F.col("q3")))


STATUS_COLUMNS = (
    "link_id",
    "borough",
    "last_observation",
    "speed_min",
    "speed_mean",
    "speed_median",
    "speed_max",
    "q1",
    "q3",
    "traffic",
)


def live_congestion(
    clean: DataFrame,
    links: DataFrame,
    history: DataFrame,
    as_of=DEFAULT_AS_OF,
    hours: int = DEFAULT_HOURS,
    days_ago: int = DEFAULT_DAYS_AGO,
    baseline: DataFrame | None = None,
) -> DataFrame:
    """Classified live status of every link with live readings.

    ``baseline`` may be a slot baseline computed earlier for the same as_of
    slot (see :class:`roadflow.plans.congestion.CongestionRefresher`).
    """
    stats = live_stats(trailing_readings(clean, as_of, hours), links)
    if baseline is None:
        baseline = slot_baseline(history, as_of, days_ago)
    return classify(stats, baseline).select(*STATUS_COLUMNS)


def filter_status(status: DataFrame, borough: str | None = None, traffic: str | None = None) -> DataFrame:
    """Optional exact-equality filters on borough and class, ANDed."""
    if borough is not None:
        status = status.filter(F.col("borough") == F.lit(borough))
    if traffic is not None:
        status = status.filter(F.col("traffic") == F.lit(traffic))
    return status


def to_kmh(mph: Column) -> Column:
    """mph to whole km/h, halves rounded to even."""
    return F.bround(mph * KMH_PER_MPH, 0)


def network_kpis(status: DataFrame) -> DataFrame:
    """One row: least min, rounded mean of means and greatest max in km/h, link count, latest time."""
    return status.agg(
        F.min(to_kmh(F.col("speed_min"))).alias("min_kmh"),
        F.bround(F.avg(to_kmh(F.col("speed_mean"))), 0).alias("mean_kmh"),
        F.max(to_kmh(F.col("speed_max"))).alias("max_kmh"),
        F.count(F.lit(1)).alias("links"),
        F.max("last_observation").alias("last_observation"),
    )


def extreme_links(status: DataFrame) -> DataFrame:
    """The slowest (least km/h min) and fastest (greatest km/h max) link; ties to the smallest id."""
    slowest = F.min(F.struct(to_kmh(F.col("speed_min")).alias("k"), F.col("link_id"), F.col("borough")))
    fastest = F.min(F.struct((-to_kmh(F.col("speed_max"))).alias("k"), F.col("link_id"), F.col("borough")))
    both = status.agg(slowest.alias("s"), fastest.alias("f"))
    rows = both.select(
        F.explode(
            F.array(
                F.struct(F.lit("slowest").alias("which"), F.col("s.link_id").alias("link_id"), F.col("s.borough").alias("borough"), F.col("s.k").alias("kmh")),
                F.struct(F.lit("fastest").alias("which"), F.col("f.link_id").alias("link_id"), F.col("f.borough").alias("borough"), (-F.col("f.k")).alias("kmh")),
            )
        ).alias("r")
    ).select("r.*")
    return rows.filter(F.col("link_id").isNotNull())


def class_style(traffic: Column) -> list:
    """Colour, line width and marker size columns for a class column."""
    color = F.coalesce(
        F.create_map(*[x for k, v in CLASS_COLORS.items() for x in (F.lit(k), F.lit(v))])[traffic],
        F.lit(UNCLASSIFIED_COLOR),
    )
    classified = traffic.isNotNull()
    return [
        color.alias("color"),
        F.when(classified, CLASSIFIED_WIDTH).otherwise(UNCLASSIFIED_WIDTH).alias("line_width"),
        F.when(classified, CLASSIFIED_SIZE).otherwise(UNCLASSIFIED_SIZE).cast("int").alias("marker_size"),
    ]


def network_status(links: DataFrame, status: DataFrame) -> DataFrame:
    """Every dimension link with its class (NULL when absent or filtered out) and map style."""
    joined = links.select("link_id", "borough", "encoded_poly_line").join(
        status.select("link_id", "traffic"), "link_id", "left"
    )
    return joined.select("link_id", "borough", "encoded_poly_line", "traffic", *class_style(F.col("traffic")))


def congestion_by_borough(status: DataFrame) -> DataFrame:
    """Links per (borough, class), NULL class included, with the mean median speed in km/h."""
    return status.groupBy("borough", "traffic").agg(
        F.count(F.lit(1)).alias("links"),
        F.avg(F.col("speed_median") * KMH_PER_MPH).alias("median_kmh_mean"),
    )


def newest(window_readings: DataFrame, n: int = 50_000) -> DataFrame:
    """The n newest readings (ties to the smaller link), numbered from 1 as recency.

    Selected hour by hour (:func:`first_by_time`): no task ranks more than
    one hour of readings, however large n is.
    """
    order = [F.col("measurement_date").desc(), F.col("link_id").asc()]
    top = first_by_time(window_readings, n, order, descending=True, rank_col="recency")
    return top.select(F.col("recency").cast("int").alias("recency"), "link_id", "speed", "travel_time", "measurement_date")


def slot_baselines_all(history: DataFrame, as_of_day, days_ago: int = DEFAULT_DAYS_AGO) -> DataFrame:
    """Baselines of all 168 weekday-hour slots as of a day, one row per (link, dow, hour)."""
    day = to_datetime(as_of_day).date()
    lower = dt.datetime.combine(day - dt.timedelta(days=days_ago), dt.time())
    upper = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
    ts = F.col("measurement_date")
    rows = history.filter((ts > ts_literal(lower)) & (ts < ts_literal(upper)))
    return (
        rows.withColumn("dow", dow(ts))
        .withColumn("hour", F.hour(ts))
        .groupBy("link_id", "dow", "hour")
        .agg(*baseline_aggregates())
    )


def congestion_day_replay(
    clean: DataFrame,
    links: DataFrame,
    history: DataFrame,
    day="2022-02-16",
    hours: int = DEFAULT_HOURS,
    days_ago: int = DEFAULT_DAYS_AGO,
) -> DataFrame:
    """Live congestion at every whole hour of a day, as one plan.

    Each live reading is copied to the ``hours`` whole-hour as_of values whose
    trailing window holds it, and each history row belongs to at most one
    as_of of the day (the one in its own clock hour), so both sides group by
    (as_of, link_id) without a cross join or a loop over hours.
    """
    d = to_datetime(day).date()
    day_start = dt.datetime.combine(d, dt.time())
    day_end = day_start + dt.timedelta(hours=23)
    ts = F.col("measurement_date")

    live = clean.filter((ts > ts_literal(day_start - dt.timedelta(hours=hours))) & (ts <= ts_literal(day_end)))
    hs = hour_start(ts)
    whole = hs == ts
    first = F.when(whole, hs).otherwise(hs + F.expr("INTERVAL 1 HOUR"))
    last = first + F.make_dt_interval(F.lit(0), F.lit(hours - 1))
    live = live.withColumn("as_of", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))))
    live = live.filter(F.to_date("as_of") == F.lit(d))
    live = live.groupBy("as_of", "link_id", "measurement_date").agg(F.min("speed").alias("speed"))
    stats = (
        live.join(links.select("link_id", "borough"), "link_id")
        .groupBy("as_of", "link_id", "borough")
        .agg(median("speed").alias("speed_median"))
    )

    lower = dt.datetime.combine(d - dt.timedelta(days=days_ago), dt.time())
    hist = history.filter((ts > ts_literal(lower)) & (ts <= ts_literal(day_end)) & (dow(ts) == (d.isoweekday() % 7)))
    hist = hist.withColumn("as_of", F.make_timestamp_ntz(F.lit(d.year), F.lit(d.month), F.lit(d.day), F.hour(ts), F.lit(0), F.lit(0)))
    hist = hist.filter(ts <= F.col("as_of"))
    base = hist.groupBy("as_of", "link_id").agg(
        discrete_quantile("speed", 0.25).alias("q1"), discrete_quantile("speed", 0.75).alias("q3")
    )
    out = stats.join(base, ["as_of", "link_id"], "left")
    out = out.withColumn("traffic", congestion_class(F.col("speed_median"), F.col("q1"), F.col("q3")))
    return out.select("as_of", "link_id", "borough", "speed_median", "q1", "q3", "traffic")


def hours_with_baseline(history: DataFrame, days_ago: int = DEFAULT_DAYS_AGO) -> DataFrame:
    """Every (link_id, ds) hour with readings: its median y, and q1 and q2 of its slot baseline at the hour's end.

    A reading counts in its own hour and in the same hour of the following
    weeks, so it is copied to each of them, and one aggregation on
    (link_id, ds) gives both the median and the baseline.
    """
    ts, weeks = F.col("measurement_date"), days_ago // 7
    rows = history.select("link_id", "speed", "measurement_date", F.explode(F.sequence(F.lit(0), F.lit(weeks))).alias("week"))
    # The lookback starts right after midnight: a reading at midnight itself is too old for its last whole week.
    too_old = (F.col("week") * 7 == days_ago) & (ts == F.to_date(ts).cast("timestamp_ntz"))
    rows = rows.select(
        "link_id",
        (hour_start(ts) + F.make_dt_interval(F.col("week") * 7)).alias("ds"),
        F.when(F.col("week") == 0, F.col("speed")).alias("own"),
        F.when(~too_old, F.col("speed")).alias("slot"),
    )
    hours = rows.groupBy("link_id", "ds").agg(median("own").alias("y"), discrete_quantile("slot", 0.25).alias("q1"), discrete_quantile("slot", 0.5).alias("q2"))
    return hours.filter(F.col("y").isNotNull())


def congestion_episodes(history: DataFrame, days_ago: int = DEFAULT_DAYS_AGO) -> DataFrame:
    """Longest unbroken runs of hours with very heavy traffic, one row per link and run.

    Hours of a run keep the same distance to their position among the link's
    congested hours. The window holds hours of one link, not readings.
    """
    congested = hours_with_baseline(history, days_ago).filter(F.col("y") < F.col("q1"))
    position = F.row_number().over(Window.partitionBy("link_id").orderBy("ds"))
    runs = congested.withColumn("run", F.col("ds") - F.make_dt_interval(F.lit(0), position)).groupBy("link_id", "run")
    return runs.agg(
        F.min("ds").alias("started"),
        (F.max("ds") + F.expr("INTERVAL 1 HOUR")).alias("ended"),
        F.count(F.lit(1)).alias("hours"),
        F.min("y").alias("worst_speed"),
        F.avg("q2").alias("usual_speed"),
    ).drop("run")


def dashboard_documents(network: DataFrame, status: DataFrame, cleaned: DataFrame) -> DataFrame:
    """One JSON object per link: shape, class, colour, km/h, and the cleaned readings in each clock hour.

    ``network`` is the result of :func:`network_status`, ``status`` the
    classified links and ``cleaned`` the history without outliers.
    """
    by_hour = cleaned.groupBy("link_id", F.hour("measurement_date").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    by_hour = by_hour.groupBy("link_id").agg(F.map_from_entries(F.collect_list(F.struct("hour", "n"))).alias("by_hour"))
    speeds = status.select("link_id", to_kmh(F.col("speed_median")).cast("long").alias("kmh"))
    rows = network.join(speeds, "link_id", "left").join(by_hour, "link_id", "left")
    slots = F.transform(
        F.sequence(F.lit(0), F.lit(23)),
        lambda h: F.struct(hour_slot_label(h).alias("slot"), F.coalesce(F.col("by_hour")[h], F.lit(0)).alias("readings")),
    )
    members = rows.select("link_id", "borough", "encoded_poly_line", "traffic", "color", "kmh", slots.alias("hours"))
    return members.select("link_id", F.to_json(F.struct(*members.columns), {"ignoreNullFields": "false"}).alias("document"))


KMH = "km/h"


def kpi_labels(status: DataFrame) -> DataFrame:
    """The live page's six texts from classified links: three speeds with unit and three captions.

    One aggregation gives the km/h figures of :func:`network_kpis` and the
    slowest and fastest links of :func:`extreme_links`; captions name where
    they were taken and how many links the mean covers.
    """
    one = status.agg(
        F.min(to_kmh(F.col("speed_min"))).alias("min_kmh"),
        F.bround(F.avg(to_kmh(F.col("speed_mean"))), 0).alias("mean_kmh"),
        F.max(to_kmh(F.col("speed_max"))).alias("max_kmh"),
        F.count(F.lit(1)).alias("links"),
        F.min(F.struct(to_kmh(F.col("speed_min")).alias("k"), F.col("link_id"), F.col("borough"))).alias("s"),
        F.min(F.struct((-to_kmh(F.col("speed_max"))).alias("k"), F.col("link_id"), F.col("borough"))).alias("f"),
    )

    def speed(c):
        return F.when(F.col(c).isNotNull(), F.format_string(f"%s {KMH}", F.col(c).cast("string")))

    def taken(c):
        return F.when(F.col(f"{c}.link_id").isNotNull(), F.format_string("on link %s, %s", F.col(f"{c}.link_id").cast("string"), F.col(f"{c}.borough")))

    return one.select(
        speed("min_kmh").alias("min_label"),
        speed("mean_kmh").alias("mean_label"),
        speed("max_kmh").alias("max_label"),
        taken("s").alias("slowest_caption"),
        F.format_string("mean of %s links", F.col("links").cast("string")).alias("links_caption"),
        taken("f").alias("fastest_caption"),
    )
