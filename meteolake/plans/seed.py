"""Add submitted places to the register.

A request is rejected when a required value is missing or a name is longer than its
limit after removing trailing spaces; a name longer only because of trailing spaces is
cut to the limit, as a VARCHAR column would store it. Text is otherwise kept as given.
Accepted places get new ids above every stored id, increasing with the request number.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.operators.constraints import length_violations, place_required_violations
from meteolake.operators.ids import assign_consecutive_ids
from meteolake.schemas import TEXT_LIMITS
from meteolake.session import checkpoint_dir
from meteolake.sources.warehouse import Warehouse

SEEDED_COLUMNS = ["request_no", "location_id", "city", "state_name", "country", "lat", "long"]


@dataclass
class SeedResult:
    accepted: DataFrame
    rejected: DataFrame


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Each failing (request, column) with the reason: 'missing' or 'too_long'."""
    missing = place_required_violations(requests).withColumn("reason", F.lit("missing"))
    too_long = length_violations(requests).select("request_no", "column_name", F.lit("too_long").alias("reason"))
    return missing.unionByName(too_long)


def accepted_requests(requests: DataFrame) -> DataFrame:
    """Requests with no violation, names cut to their limit where only trailing spaces
    exceed it."""
    complete = [F.col(c).isNotNull() for c in (*TEXT_LIMITS, "lat", "long")]
    fitting = [F.char_length(F.rtrim(c)) <= n for c, n in TEXT_LIMITS.items()]
    return requests.where(reduce(and_, complete + fitting)).select(
        "request_no",
        *[
            F.when(F.char_length(c) > n, F.substring(c, 1, n)).otherwise(F.col(c)).alias(c)
            for c, n in TEXT_LIMITS.items()
        ],
        "lat",
        "long",
    )


def seed_locations(spark: SparkSession, requests: DataFrame, warehouse: Warehouse) -> SeedResult:
    """Create the register if absent, append the accepted requests with new ids, and
    return them with the rejected ones. Places already registered are added again:
    the register has no natural key."""
    checkpoint_dir(spark)
    warehouse.create_tables()
    accepted = accepted_requests(requests).checkpoint(eager=True)
    first_id = warehouse.reserve_ids("locations", accepted.count())
    numbered = assign_consecutive_ids(accepted, ["request_no"], first_id, "location_id").select(*SEEDED_COLUMNS)
    warehouse.append("locations", numbered)
    return SeedResult(accepted=numbered, rejected=rejected_requests(requests))


# Reference SQL for DuckDB of the accepted requests (new ids left out, since their
# values are the register's choice).
ACCEPTED_PLACES_SQL = """
SELECT request_no,
       CASE WHEN length(city) > 50 THEN substring(city, 1, 50) ELSE city END AS city,
       CASE WHEN length(state_name) > 50 THEN substring(state_name, 1, 50) ELSE state_name END AS state_name,
       CASE WHEN length(country) > 50 THEN substring(country, 1, 50) ELSE country END AS country,
       lat, long
FROM place_requests
WHERE city IS NOT NULL AND state_name IS NOT NULL AND country IS NOT NULL AND lat IS NOT NULL AND long IS NOT NULL
  AND length(rtrim(city, ' ')) <= 50 AND length(rtrim(state_name, ' ')) <= 50 AND length(rtrim(country, ' ')) <= 50
"""
