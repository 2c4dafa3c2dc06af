"""Register checks and backfill requests on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from meteolake.operators.gaps import backfill_requests
from meteolake.operators.register import match_place_requests, place_coordinate_checks

PLACE = "city string, state_name string, country string, lat double, long double"


def test_requests_are_matched_whatever_their_blanks_and_accents(spark):
    locations = spark.createDataFrame(
        [(9, "Årdal", "Vest", "Norland", 1.0, 2.0), (4, "årdal ", "Vest", "Norland", 1.0, 2.0)], f"location_id long, {PLACE}"
    )
    requests = spark.createDataFrame(
        [
            (1, "\tÅrdal", "VEST", "Norland\n", 1.0, 2.0),
            (2, "Årdal", "Vest", "Norland", 1.0, 2.5),
            (3, "ÅRDAL", "Vest", "Norland", 1.0, 2.5),
            (4, None, "Vest", "Norland", 1.0, 2.5),
        ],
        f"request_no long, {PLACE}",
    )
    found = match_place_requests(requests, locations).orderBy("request_no").collect()
    assert [tuple(r) for r in found] == [(1, "registered", 4, 1), (2, "new", None, 2), (3, "repeated", None, 2)]


def test_coordinates_out_of_range_or_on_the_other_side(spark):
    rows = [
        (1, "A", 10.0, -5.0), (2, "A", 10.0, -6.0), (3, "A", 10.0, 5.0), (4, "A", 91.0, 0.0), (5, "A", float("nan"), 181.0),
        (6, "B", 90.0, 180.0), (7, "B", -90.0, -180.0), (8, None, 1.0, 1.0), (9, None, 1.0, -1.0), (10, None, None, None),
        (11, None, 1.0, 1.0),
    ]
    found = place_coordinate_checks(spark.createDataFrame(rows, "seed_no long, country string, lat double, long double")).collect()
    assert sorted((r.seed_no, r.problem) for r in found) == [
        (3, "longitude_sign"), (4, "latitude_range"), (5, "latitude_range"), (5, "longitude_range"),
    ]


def test_backfill_covers_each_hole_once(spark):
    locations = spark.createDataFrame([(1, 1.0, 2.0), (2, 3.0, 4.0), (3, 5.0, 6.0)], "location_id long, lat double, long double")
    day = lambda d, hour=0: dt.datetime(2026, 3, d, hour)
    stored = [(1, day(2)), (1, day(2, 14)), (1, day(5)), (8, day(1)), (8, day(6)), *[(3, day(d, 23)) for d in range(1, 7)]]
    facts = spark.createDataFrame(stored, "location_id long, weatherdate timestamp_ntz")
    found = {(r.location_id, r.latitude, r.start_date.day, r.end_date.day) for r in backfill_requests(facts, locations).collect()}
    assert found == {(1, 1.0, 1, 1), (1, 1.0, 3, 4), (1, 1.0, 6, 6), (2, 3.0, 1, 6)}
    assert backfill_requests(facts.limit(0), locations).collect() == []
