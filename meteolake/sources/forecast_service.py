"""The forecast service as a Spark data source, read run by run.

A run falls due every few hours and asks for every place. The source can be read in batch, for
a fixed range of runs, or as a stream, whose offset is the next run: what a checkpoint calls
done is never asked for again. Rows have the layout of stored fetch attempts, failed ones
included, so one place's error doesn't stop a run."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow.parquet as pq
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from meteolake.schemas import RAW_SCHEMA
from meteolake.sources.responses import located
from meteolake.sources.transport import Fetch

RUN_FORMAT = "%Y%m%d%H"
PLACE_COLUMNS = ["location_id", "city", "lat", "long"]


def run_time(batch_id: int) -> dt.datetime:
    """The time of a run named yyyymmddhh."""
    return dt.datetime.strptime(str(batch_id), RUN_FORMAT)


def run_after(batch_id: int, hours: int) -> int:
    return int((run_time(batch_id) + dt.timedelta(hours=hours)).strftime(RUN_FORMAT))


@dataclass
class PlacesOfRun(InputPartition):
    """One file of places, to be asked for in one run."""

    batch_id: int
    places: str


class _Runs:
    """What both readers share: the runs of a range, and the fetches of one partition."""

    def __init__(self, fetch: Fetch, place_files: list[str], options: dict[str, str]):
        self.fetch, self.place_files = fetch, place_files
        self.first_run, self.last_run = int(options["first_run"]), int(options["last_run"])
        self.hours, self.days = int(options.get("hours", 6)), int(options.get("days", 7))

    def split(self, run: int, end: int) -> list[PlacesOfRun]:
        """A partition for each run from `run` up to, but without, `end`, and each file of places."""
        parts = []
        while run < end:
            parts += [PlacesOfRun(run, file) for file in self.place_files]
            run = run_after(run, self.hours)
        return parts

    def end(self) -> int:
        """The first run after the last one due."""
        run = self.first_run
        while run <= self.last_run:
            run = run_after(run, self.hours)
        return run

    def rows(self, part: PlacesOfRun) -> Iterator[tuple]:
        start = run_time(part.batch_id).date()
        end = start + dt.timedelta(days=self.days - 1)
        files, path = located(part.places)
        with files.open_input_file(path) as file:
            for batch in pq.ParquetFile(file).iter_batches(columns=PLACE_COLUMNS):
                for place in batch.to_pylist():
                    status = body = error = None
                    asked = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                    try:
                        body = json.dumps(self.fetch(place["lat"], place["long"], start, end), ensure_ascii=False)
                        status = 200
                    except Exception as failure:
                        error = f"{type(failure).__name__}: {failure}"
                    yield (*[place[c] for c in PLACE_COLUMNS], part.batch_id, asked, status, body, error)


class _BatchReader(DataSourceReader):
    def __init__(self, runs: _Runs):
        self.runs = runs

    def partitions(self) -> list[PlacesOfRun]:
        return self.runs.split(self.runs.first_run, self.runs.end())

    def read(self, partition: PlacesOfRun) -> Iterator[tuple]:
        return self.runs.rows(partition)


class _StreamReader(DataSourceStreamReader):
    def __init__(self, runs: _Runs):
        self.runs = runs

    def initialOffset(self) -> dict:
        return {"next_run": self.runs.first_run}

    def latestOffset(self) -> dict:
        return {"next_run": self.runs.end()}

    def partitions(self, start: dict, end: dict) -> list[PlacesOfRun]:
        return self.runs.split(start["next_run"], end["next_run"])

    def read(self, partition: PlacesOfRun) -> Iterator[tuple]:
        return self.runs.rows(partition)


def forecast_service(fetch: Fetch, place_files: list[str]) -> type[DataSource]:
    """A data source named `forecast_service` that asks `fetch` for the places in `place_files`,
    Parquet files with location_id, city, lat and long; each is one task of a run.

    Options: `first_run` and `last_run` (yyyymmddhh), `hours` between runs (6) and `days` asked
    for, beginning with the run's own (7). A stream begins with `first_run` only if its
    checkpoint is new, so `first_run` must stay the same when it is started again."""

    class ForecastService(DataSource):
        @classmethod
        def name(cls) -> str:
            return "forecast_service"

        def schema(self) -> StructType:
            return RAW_SCHEMA

        def reader(self, schema: StructType) -> DataSourceReader:
            return _BatchReader(_Runs(fetch, place_files, self.options))

        def streamReader(self, schema: StructType) -> DataSourceStreamReader:
            return _StreamReader(_Runs(fetch, place_files, self.options))

    return ForecastService
