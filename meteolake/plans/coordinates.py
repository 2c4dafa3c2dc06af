"""Give places their right coordinates, and replace the facts that belong to the wrong spot."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.plans.backfill import BackfillResult, fetch_days, without_stored_days
from meteolake.plans.runs import logged_run, now
from meteolake.session import in_small_partitions
from meteolake.sources.transport import Fetch
from meteolake.sources.warehouse import Warehouse, fact_month

REASON = "wrong_coordinates"


@dataclass
class CorrectionResult:
    """Per listed place its coordinates, the number of facts removed, and their first and last
    day; and what was fetched in their place."""

    places: DataFrame
    refetched: BackfillResult


def move_places(warehouse: Warehouse, corrections: DataFrame, batch_id: int, corrected_at: dt.datetime) -> DataFrame:
    """Correct the register and take the moved places' facts out, in one step, and return a row per listed
    place. `corrected_places` then keeps rows of runs before `batch_id` from being loaded for them."""
    locations = warehouse.read("locations")
    listed = corrections.select("location_id", F.col("lat").alias("new_lat"), F.col("long").alias("new_long"))
    listed = locations.select("location_id", "lat", "long").join(listed, "location_id")
    listed = listed.withColumn("moves", ~(F.col("lat").eqNullSafe(F.col("new_lat")) & F.col("long").eqNullSafe(F.col("new_long"))))
    listed = listed.checkpoint(eager=True)
    moved = listed.where("moves").select("location_id", "new_lat", "new_long")

    day = F.to_date("weatherdate")
    counts = warehouse.read("weather_daily").join(moved, "location_id", "left_semi").groupBy("location_id", fact_month(F.col("weatherdate")).alias("month"))
    counts = counts.agg(F.count("*").alias("facts"), F.min(day).alias("first"), F.max(day).alias("last")).checkpoint(eager=True)
    months = [row.month for row in counts.select("month").distinct().collect()]

    if not moved.isEmpty():
        when = F.lit(corrected_at).cast("timestamp_ntz")
        register = locations.join(moved.withColumn("moves", F.lit(True)), "location_id", "left").withColumns(
            {"lat": F.when(F.col("moves"), F.col("new_lat")).otherwise(F.col("lat")), "long": F.when(F.col("moves"), F.col("new_long")).otherwise(F.col("long"))}
        )
        ledger = moved.select("location_id", F.lit(batch_id).cast("long").alias("first_run"), when.alias("corrected_at"))
        published = {
            "locations": (warehouse.write_version("locations", register), None),
            "corrected_places": (warehouse.write_version("corrected_places", warehouse.read("corrected_places").unionByName(ledger)), None),
        }
        if months:
            kept = warehouse.read_stored("weather_daily", months=months).join(moved, "location_id", "left_anti")
            gone = warehouse.read("weather_daily", months=months).join(moved, "location_id", "left_semi")
            gone = gone.withColumns({"reason": F.lit(REASON), "removed_at": when})
            published["weather_daily"] = (warehouse.write_version("weather_daily", kept), months)
            published["removed_facts"] = (warehouse.write_version("removed_facts", warehouse.read("removed_facts", months=months).unionByName(gone)), months)
        warehouse.publish(published)

    per_place = counts.groupBy("location_id").agg(F.sum("facts").alias("facts"), F.min("first").alias("first_day"), F.max("last").alias("last_day"))
    return listed.join(per_place, "location_id", "left").select(
        "location_id", F.col("new_lat").alias("lat"), F.col("new_long").alias("long"), F.coalesce("facts", F.lit(0)).alias("facts_removed"), "first_day", "last_day"
    )


@in_small_partitions
def correct_place_coordinates(
    warehouse: Warehouse, corrections: DataFrame, fetch: Fetch, batch_id: int, root: str, longest_days: int = 16, load_time: dt.datetime | None = None
) -> CorrectionResult:
    """Give the places in `corrections` (location_id, lat, long) these coordinates, move the facts fetched for the
    wrong ones to `removed_facts`, and fetch their days again as the run `batch_id`.

    `batch_id` must be later than all runs that asked for the wrong coordinates: no document of
    an earlier run is loaded for these places again. Places that have the listed coordinates
    already are left alone, and ids without a place are ignored; an id listed twice raises
    ValueError. If the job stops, readers see the state before or after the correction, and
    calling it again fetches the removed days that are still lacking."""
    warehouse.create_tables()
    if not corrections.groupBy("location_id").count().where("count > 1").isEmpty():
        raise ValueError("a place is listed more than once")
    corrected_at = load_time or now()
    with logged_run(warehouse, "coordinate_correction") as run:
        places = move_places(warehouse, corrections, batch_id, corrected_at).checkpoint(eager=True)
        run.rows_updated = places.agg(F.coalesce(F.sum("facts_removed"), F.lit(0))).first()[0]
    removed = warehouse.read("removed_facts").where(F.col("reason") == REASON).join(places, "location_id", "left_semi")
    days = removed.select("location_id", F.to_date("weatherdate").alias("day")).distinct()
    lacking = without_stored_days(warehouse, days, batch_id)
    return CorrectionResult(places, fetch_days(warehouse, lacking, fetch, batch_id, root, "coordinate_refetch", longest_days, load_time))
