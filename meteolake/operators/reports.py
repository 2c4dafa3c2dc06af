"""Per-place reports over the place register and the stored facts.

The reports keep every place, as a left outer join would. They are built as an inner
join (where Spark may broadcast the register when its measured size allows) plus the
places without facts, found by an anti-join against the facts' distinct place ids. A
plain left join would make the register the preserved side, which Spark never
broadcasts, forcing a full shuffle of the fact table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions import day_label

MEASURE_COLUMNS = ["temperature_max", "temperature_min", "precipitation_sum", "wind_speed_max"]


def places_with_facts(locations: DataFrame, facts: DataFrame, place_cols: list[str], fact_cols: list[str]) -> DataFrame:
    """Every place joined to each of its facts; a place without facts gives one row with
    null fact columns. Facts of unknown places are left out."""
    places = locations.select("location_id", *place_cols)
    matched = places.join(facts.select("location_id", *fact_cols), "location_id")
    fact_places = facts.select("location_id").where(F.col("location_id").isNotNull()).distinct()
    bare = places.join(fact_places, "location_id", "left_anti").select(
        "location_id", *place_cols, *[F.lit(None).cast(facts.schema[c].dataType).alias(c) for c in fact_cols]
    )
    return matched.unionByName(bare)


def _labelled(locations: DataFrame, facts: DataFrame) -> DataFrame:
    joined = places_with_facts(locations, facts, ["city", "state_name"], ["weatherdate", *MEASURE_COLUMNS])
    return joined.select(
        "location_id", "city", "state_name", day_label(F.col("weatherdate")).alias("weatherday"), *MEASURE_COLUMNS
    )


REPORT_COLUMNS = ["city", "state_name", "weatherday", *MEASURE_COLUMNS]


def daily_report(locations: DataFrame, facts: DataFrame) -> DataFrame:
    """Every place with its facts, the day as 'MM-dd-yyyy' text, exact duplicate rows
    merged (nulls and NaN equal), ordered by that text with null days last."""
    # Equal rows are dealt to one task first. Otherwise each scan task would hold all different rows of
    # its part of the facts in memory, only to send nearly as many on.
    rows = _labelled(locations, facts).select(*REPORT_COLUMNS).repartition(*REPORT_COLUMNS).distinct()
    # Ties of the label may come in any order; sorting on the other columns too lets the
    # range partitioner split a label holding many rows (one busy day, or the null label
    # of all places without facts) across tasks instead of sending it to one.
    tie_breaks = [F.col(c).asc_nulls_last() for c in REPORT_COLUMNS if c != "weatherday"]
    return rows.orderBy(F.col("weatherday").asc_nulls_last(), *tie_breaks)


def temperature_report(locations: DataFrame, facts: DataFrame) -> DataFrame:
    """City, state and both temperatures per place and fact; duplicates kept, no order."""
    joined = places_with_facts(locations, facts, ["city", "state_name"], ["temperature_max", "temperature_min"])
    return joined.select("city", "state_name", "temperature_max", "temperature_min")


def report_day_order(locations: DataFrame, facts: DataFrame) -> DataFrame:
    """Position of each distinct day label of the daily report in its text order, the
    null label last. Labels are bounded by the calendar (one per day), so ranking them in
    one window is small whatever the fact volume."""
    labels = _labelled(locations, facts).select("weatherday").distinct()
    order = Window.orderBy(F.col("weatherday").asc_nulls_last())
    return labels.select("weatherday", F.row_number().over(order).cast("int").alias("position"))


def day_labels(facts: DataFrame) -> DataFrame:
    """Each stored fact's day as 'MM-dd-yyyy'."""
    return facts.select("weather_id", day_label(F.col("weatherdate")).alias("weatherday"))


def locations_without_facts(locations: DataFrame, facts: DataFrame) -> DataFrame:
    """Registered places with no stored fact."""
    fact_places = facts.select("location_id").where(F.col("location_id").isNotNull()).distinct()
    return locations.select("location_id", "city", "state_name").join(fact_places, "location_id", "left_anti")


def same_label_facts(facts: DataFrame) -> DataFrame:
    """Places and calendar days holding more than one fact, with the distinct times.
    Times are collected only for the groups already counted as repeated."""
    dated = facts.select("location_id", F.to_date("weatherdate").alias("day"), "weatherdate")
    counts = dated.groupBy("location_id", "day").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    times = dated.join(counts.select("location_id", "day"), ["location_id", "day"], "left_semi").groupBy(
        "location_id", "day"
    ).agg(F.sort_array(F.collect_set("weatherdate")).alias("times"))
    return counts.join(times, ["location_id", "day"]).select("location_id", "day", "n", "times")


def duplicate_locations(locations: DataFrame) -> DataFrame:
    """Exact (city, state_name, country) registered under more than one id."""
    key = ["city", "state_name", "country"]
    counts = locations.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    ids = locations.join(counts.select(*key), key, "left_semi").groupBy(*key).agg(
        F.sort_array(F.collect_list("location_id")).alias("location_ids")
    )
    return counts.join(ids, key).select(*key, "n", "location_ids")


def location_coverage(locations: DataFrame, facts: DataFrame) -> DataFrame:
    """Per place: stored facts and first and last stored calendar day. Facts are reduced
    to one row per place map-side before meeting the register."""
    per_place = facts.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("n_facts"),
        F.min(F.to_date("weatherdate")).alias("first_day"),
        F.max(F.to_date("weatherdate")).alias("last_day"),
    )
    return locations.select("location_id", "city").join(per_place, "location_id", "left").select(
        "location_id", "city", F.coalesce("n_facts", F.lit(0)).alias("n_facts"), "first_day", "last_day"
    )


def monthly_place_summary(locations: DataFrame, facts: DataFrame) -> DataFrame:
    """Per registered place and calendar month of its stored facts: facts, distinct days,
    average high and low, total precipitation (NaN for a missing value is left out) and
    the highest wind, as a dashboard feed. Facts are summed per place and month map-side
    before meeting the register; facts of unknown places are left out."""
    precipitation = F.when(~F.isnan("precipitation_sum"), F.col("precipitation_sum"))
    per_month = facts.groupBy("location_id", F.date_format(F.to_date("weatherdate"), "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("n_facts"),
        F.count_distinct(F.to_date("weatherdate")).alias("n_days"),
        F.avg("temperature_max").alias("avg_temperature_max"),
        F.avg("temperature_min").alias("avg_temperature_min"),
        F.sum(precipitation).alias("total_precipitation"),
        F.max("wind_speed_max").alias("max_wind_speed"),
    )
    return locations.select("location_id", "city", "state_name").join(per_month, "location_id").select(
        "location_id", "city", "state_name", "month", "n_facts", "n_days", "avg_temperature_max",
        "avg_temperature_min", "total_precipitation", "max_wind_speed",
    )


def merged_report_rows(locations: DataFrame, facts: DataFrame) -> DataFrame:
    """Daily-report tuples produced by more than one distinct place."""
    tuples = _labelled(locations, facts).select(*REPORT_COLUMNS, "location_id").distinct()
    counted = tuples.groupBy(*REPORT_COLUMNS).agg(F.count(F.lit(1)).alias("n_locations"))
    return counted.where(F.col("n_locations") > 1)


def place_daily_facts(
    locations: DataFrame, facts: DataFrame, location_id: int, start: dt.date, days: int = 7
) -> DataFrame:
    """One place's facts from `start` midnight for `days` days, with day labels, in day
    order. The place and time filters reach the Parquet scan."""
    begin = dt.datetime.combine(start, dt.time())
    end = begin + dt.timedelta(days=days)
    window = facts.where(
        (F.col("location_id") == F.lit(location_id))
        & (F.col("weatherdate") >= F.lit(begin).cast("timestamp_ntz"))
        & (F.col("weatherdate") < F.lit(end).cast("timestamp_ntz"))
    )
    place = locations.where(F.col("location_id") == F.lit(location_id)).select("location_id", "city", "state_name")
    joined = window.join(place, "location_id")
    return joined.select(
        "weather_id", "city", "state_name", "weatherdate", day_label(F.col("weatherdate")).alias("weatherday"),
        *MEASURE_COLUMNS,
    ).orderBy("weatherdate", "weather_id")


# Reference SQL for DuckDB.
_JOINED_SQL = """
joined AS (SELECT l.location_id, l.city, l.state_name, strftime(w.weatherdate, '%m-%d-%Y') AS weatherday,
                  w.temperature_max, w.temperature_min, w.precipitation_sum, w.wind_speed_max
           FROM locations l LEFT JOIN weather_daily w ON l.location_id = w.location_id)
"""

DAILY_REPORT_SQL = f"""
WITH {_JOINED_SQL}
SELECT DISTINCT city, state_name, weatherday, temperature_max, temperature_min, precipitation_sum, wind_speed_max
FROM joined ORDER BY weatherday NULLS LAST
"""

TEMPERATURE_REPORT_SQL = """
SELECT l.city, l.state_name, w.temperature_max, w.temperature_min
FROM locations l LEFT JOIN weather_daily w ON l.location_id = w.location_id
"""

REPORT_DAY_ORDER_SQL = f"""
WITH {_JOINED_SQL}, labels AS (SELECT DISTINCT weatherday FROM joined)
SELECT weatherday, CAST(row_number() OVER (ORDER BY weatherday NULLS LAST) AS INTEGER) AS position FROM labels
"""

DAY_LABELS_SQL = "SELECT weather_id, strftime(weatherdate, '%m-%d-%Y') AS weatherday FROM weather_daily"

LOCATIONS_WITHOUT_FACTS_SQL = """
SELECT location_id, city, state_name FROM locations l
WHERE NOT EXISTS (SELECT 1 FROM weather_daily w WHERE w.location_id = l.location_id)
"""

SAME_LABEL_FACTS_SQL = """
SELECT location_id, CAST(weatherdate AS DATE) AS day, count(*) AS n, list_sort(list(DISTINCT weatherdate)) AS times
FROM weather_daily GROUP BY location_id, CAST(weatherdate AS DATE) HAVING count(*) > 1
"""

DUPLICATE_LOCATIONS_SQL = """
SELECT city, state_name, country, count(*) AS n, list_sort(list(location_id)) AS location_ids
FROM locations GROUP BY city, state_name, country HAVING count(*) > 1
"""

LOCATION_COVERAGE_SQL = """
SELECT l.location_id, l.city, count(w.location_id) AS n_facts,
       min(CAST(w.weatherdate AS DATE)) AS first_day, max(CAST(w.weatherdate AS DATE)) AS last_day
FROM locations l LEFT JOIN weather_daily w ON l.location_id = w.location_id
GROUP BY l.location_id, l.city
"""

# NaN is tested as text here: DuckDB can fold a numeric NaN test away using Parquet
# min/max statistics, which leave NaN out.
MONTHLY_PLACE_SUMMARY_SQL = """
SELECT l.location_id, l.city, l.state_name, strftime(w.weatherdate, '%Y-%m') AS month, count(*) AS n_facts,
       count(DISTINCT CAST(w.weatherdate AS DATE)) AS n_days,
       avg(w.temperature_max) AS avg_temperature_max, avg(w.temperature_min) AS avg_temperature_min,
       sum(CASE WHEN CAST(w.precipitation_sum AS VARCHAR) = 'nan' THEN NULL ELSE w.precipitation_sum END) AS total_precipitation,
       max(w.wind_speed_max) AS max_wind_speed
FROM weather_daily w JOIN locations l ON l.location_id = w.location_id
GROUP BY l.location_id, l.city, l.state_name, strftime(w.weatherdate, '%Y-%m')
"""

MERGED_REPORT_ROWS_SQL = f"""
WITH {_JOINED_SQL}
SELECT city, state_name, weatherday, temperature_max, temperature_min, precipitation_sum, wind_speed_max,
       count(DISTINCT location_id) AS n_locations
FROM joined GROUP BY ALL HAVING count(DISTINCT location_id) > 1
"""


def place_daily_facts_sql(location_id: int, start: dt.date, days: int = 7) -> str:
    """Reference SQL for DuckDB of :func:`place_daily_facts`."""
    return f"""
SELECT w.weather_id, l.city, l.state_name, w.weatherdate, strftime(w.weatherdate, '%m-%d-%Y') AS weatherday,
       w.temperature_max, w.temperature_min, w.precipitation_sum, w.wind_speed_max
FROM weather_daily w JOIN locations l ON l.location_id = w.location_id
WHERE w.location_id = {int(location_id)}
  AND w.weatherdate >= TIMESTAMP '{start.isoformat()} 00:00:00'
  AND w.weatherdate < TIMESTAMP '{start.isoformat()} 00:00:00' + INTERVAL {int(days)} DAY
ORDER BY w.weatherdate, w.weather_id
"""
