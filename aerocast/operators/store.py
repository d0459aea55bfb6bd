"""Reports over the feature store: counts, latest times, series previews,
the model-input scan, a consistency audit and per-station percentiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerocast.functions import calendar
from aerocast.functions.features import interaction_columns, is_missing, live_calendar_columns
from aerocast.schemas import FEATURES, INTERACTIONS

PRODUCTS = [name for name, _, _ in INTERACTIONS]
PREVIEW_COLUMNS = ["id", "date", "pm1", "pm10", "pm25", "rh", "temp"]


def row_count(store: DataFrame) -> DataFrame:
    """Rows per station (null is its own group): all rows, dated rows,
    distinct dates and the date range.  One hash aggregate, combined
    map-side, so a hot station costs no more than a cold one."""
    return store.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("date").alias("dated_rows"),
        F.count_distinct("date").alias("distinct_dates"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def latest_timestamp(store: DataFrame) -> DataFrame:
    """Newest reading time of every named station and its midnight."""
    latest = store.filter(F.col("location_id").isNotNull()).groupBy("location_id").agg(
        F.max("date").alias("latest")
    )
    return latest.select("location_id", "latest", calendar.day_floor(F.col("latest")).alias("latest_day"))


def _dated(store: DataFrame) -> DataFrame:
    return store.filter(F.col("location_id").isNotNull() & F.col("date").isNotNull())


def series_head(store: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` readings of each station in (date, id) order.

    ``row_number() <= n`` is planned with a partial group limit before the
    shuffle, so each task forwards at most ``n`` rows per station.
    """
    w = Window.partitionBy("location_id").orderBy("date", "id")
    return (
        _dated(store)
        .withColumn("position", F.row_number().over(w))
        .filter(F.col("position") <= n)
        .select("location_id", F.col("position").cast("int"), *PREVIEW_COLUMNS)
    )


def series_tail(store: DataFrame, n: int = 5) -> DataFrame:
    """Last ``n`` readings of each station, numbered oldest first."""
    back = Window.partitionBy("location_id").orderBy(F.desc("date"), F.desc("id"))
    last = (
        _dated(store)
        .withColumn("_from_end", F.row_number().over(back))
        .filter(F.col("_from_end") <= n)
    )
    fwd = Window.partitionBy("location_id").orderBy("date", "id")
    return last.select(
        "location_id", F.row_number().over(fwd).cast("int").alias("position"), *PREVIEW_COLUMNS
    )


def feature_scan(store: DataFrame) -> DataFrame:
    """Keys and the 13 model inputs of every stored row, weekend flag as 0/1."""
    cols = [F.col(c).cast("int").alias(c) if c == "is_weekend" else F.col(c) for c in FEATURES]
    return store.select("id", "location_id", "date", *cols)


def _product_ok(stored, left, right):
    expected = F.col(left) * F.col(right)
    exp_missing = is_missing(expected)
    got_missing = is_missing(F.col(stored))
    close = F.abs(F.col(stored) - expected) <= F.lit(1e-9) * F.greatest(
        F.abs(F.col(stored)), F.abs(expected)
    )
    return F.when(got_missing | exp_missing, got_missing & exp_missing).otherwise(close)


def feature_audit(store: DataFrame) -> DataFrame:
    """Check every stored row against its own date and measures.

    ``weekday_convention`` names the convention ``day_of_week`` follows
    (``sunday1`` live, ``monday0`` history); ``calendar_ok`` requires hour,
    month, a recognised weekday and the weekend flag to agree with the date;
    ``products_ok`` requires the four products to equal their factors'
    product within 1e-9 relative.
    """
    date = F.col("date")
    dow = F.col("day_of_week")
    convention = (
        F.when(dow == calendar.weekday_sunday1(date), F.lit("sunday1"))
        .when(dow == calendar.weekday_monday0(date), F.lit("monday0"))
    )
    weekend = F.dayofweek(date).isin(1, 7)
    calendar_ok = (
        date.isNotNull()
        & F.coalesce(F.col("hour") == calendar.hour_of(date), F.lit(False))
        & F.coalesce(F.col("month") == calendar.month_of(date), F.lit(False))
        & F.col("weekday_convention").isNotNull()
        & F.coalesce(F.col("is_weekend") == weekend, F.lit(False))
    )
    products = F.lit(True)
    for name, a, b in INTERACTIONS:
        products = products & _product_ok(name, a, b)
    return store.withColumn("weekday_convention", convention).select(
        "id", "weekday_convention", calendar_ok.alias("calendar_ok"), products.alias("products_ok")
    )


def _differs(stored: Column, computed: Column) -> Column:
    """Whether two numbers differ by more than rounding; null equals only null
    and NaN only NaN."""
    far = F.abs(stored - computed) > F.lit(1e-9) * F.greatest(F.abs(stored), F.abs(computed))
    return (
        F.when(stored.isNull() | computed.isNull(), stored.isNull() != computed.isNull())
        .when(F.isnan(stored) | F.isnan(computed), F.isnan(stored) != F.isnan(computed))
        .otherwise(far)
    )


def without_key(store: DataFrame) -> DataFrame:
    """Stored rows that name no reading: station or date is missing."""
    return store.filter(F.col("location_id").isNull() | F.col("date").isNull())


def repaired(store: DataFrame) -> DataFrame:
    """Each reading once, the row with the greatest id, with calendar fields
    and products worked out anew in the live convention; ``changed`` tells
    whether any of them was stored otherwise.

    Rows are picked by an aggregate that combines before the shuffle, so a
    reading stored very often costs no more than any other.
    """
    measures = ["id", "location_id", "date", *FEATURES[:5], "created_at"]
    derived = FEATURES[5:]
    newest = _dated(store).groupBy("location_id", "date").agg(F.max_by(F.struct(*measures[3:-1], *derived, "id", "created_at"), "id").alias("_row"))
    rows = newest.select("location_id", "date", "_row.*")
    fresh = rows.select(
        *measures, F.struct(*derived).alias("_stored"), *live_calendar_columns(F.col("date")), *interaction_columns()
    )
    changed = F.lit(False)
    for name in derived:
        was = F.col("_stored").getField(name)
        changed = changed | (_differs(was, F.col(name)) if name in PRODUCTS else ~was.eqNullSafe(F.col(name)))
    return fresh.select(*measures[:-1], *derived, "created_at", changed.alias("changed"))


def pm25_quantiles(store: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per-station median, 90th and 99th percentile of PM2.5, each an actual
    stored value within 1/accuracy of its rank.  The sketch is merged
    map-side, so no station's values are ever gathered in one place."""
    valid = F.col("pm25").isNotNull() & ~F.isnan("pm25")
    q = F.percentile_approx(F.when(valid, F.col("pm25")), [0.5, 0.9, 0.99], accuracy)
    agg = store.filter(F.col("location_id").isNotNull()).groupBy("location_id").agg(
        F.count_if(valid).alias("n"), q.alias("_q")
    )
    return agg.select(
        "location_id",
        "n",
        F.get("_q", 0).alias("p50"),
        F.get("_q", 1).alias("p90"),
        F.get("_q", 2).alias("p99"),
    )


def daily_station_summary(store: DataFrame) -> DataFrame:
    """Per station and day: readings, distinct five-minute slots covered
    (of 288), their share, and mean, minimum and maximum PM2.5 over present,
    non-NaN values.  One hash aggregate, combined map-side."""
    dated = _dated(store)
    slot = F.hour("date") * 12 + F.floor(F.minute("date") / 5)
    valid = F.when(F.col("pm25").isNotNull() & ~F.isnan("pm25"), F.col("pm25"))
    agg = dated.groupBy("location_id", calendar.day_floor(F.col("date")).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct(slot).alias("slots_covered"),
        F.avg(valid).alias("pm25_mean"),
        F.min(valid).alias("pm25_min"),
        F.max(valid).alias("pm25_max"),
    )
    return agg.select(
        "location_id", "day", "readings", "slots_covered",
        (F.col("slots_covered") / F.lit(288.0)).alias("coverage"),
        "pm25_mean", "pm25_min", "pm25_max",
    )


def hourly_profile(store: DataFrame) -> DataFrame:
    """Diurnal PM2.5 profile: per station and hour of day, the number of
    present, non-NaN PM2.5 readings and their mean, from stored dates."""
    valid = F.col("pm25").isNotNull() & ~F.isnan("pm25")
    return (
        _dated(store)
        .filter(valid)
        .groupBy("location_id", calendar.hour_of(F.col("date")).alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg("pm25").alias("pm25_mean"))
    )
