"""Data sources for the daily pipeline's extract step."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tollgate.errors import ExtractFailed
from tollgate.sources.endpoint import Endpoint
from tollgate.sources.feed import Landings, fetch_responses, land_responses
from tollgate.sources.zones import RAW, land_raw, overwrite_date_partitions


class Extract(Protocol):
    """Interface for sources that write records to the raw zone."""

    def land(
        self, spark: SparkSession, root: str, run_dates: Sequence[str]
    ) -> Landings:
        """Overwrite the given dates' raw partitions and return each date's row count or error."""


@dataclass(frozen=True)
class LiveFeed:
    """Reads the live feed over multiple connections.

    An extract overwrites the whole table, so it must not be truncated. If the feed exceeds the
    endpoint's `max_rows`, the extract fails and nothing is written to the raw zone.
    """

    endpoint: Endpoint
    connections: int = 8

    def land(
        self, spark: SparkSession, root: str, run_dates: Sequence[str]
    ) -> Landings:
        landings: Landings = {}
        for run_date in run_dates:
            try:
                landings |= land_responses(
                    self._fetch_whole(spark, run_date), root, [run_date]
                )
            except ExtractFailed as exc:
                landings[run_date] = exc
        return landings

    def _fetch_whole(self, spark: SparkSession, run_date: str) -> DataFrame:
        max_rows = self.endpoint.max_rows
        if max_rows is None:
            return fetch_responses(spark, self.endpoint, run_date, self.connections)
        overfetch_endpoint = replace(self.endpoint, max_rows=max_rows + 1)
        responses_df = fetch_responses(
            spark, overfetch_endpoint, run_date, self.connections
        )
        if (responses_df.agg(F.sum("received")).first()[0] or 0) > max_rows:
            raise ExtractFailed(f"the feed has more than {max_rows} records")
        return responses_df


@dataclass(frozen=True)
class ResponseLogSource:
    """Replays previously fetched feed responses."""

    responses: DataFrame

    def land(
        self, spark: SparkSession, root: str, run_dates: Sequence[str]
    ) -> Landings:
        return land_responses(self.responses, root, run_dates)


@dataclass(frozen=True)
class DataFrameSource:
    """Reads raw records from a DataFrame, filtering by `run_date` if that column exists."""

    records: DataFrame

    def land(
        self, spark: SparkSession, root: str, run_dates: Sequence[str]
    ) -> Landings:
        if "run_date" not in self.records.columns:
            return {
                run_date: land_raw(self.records, root, run_date)
                for run_date in run_dates
            }
        filtered_df = self.records.filter(F.col("run_date").isin(*run_dates))
        # Observations do not support grouping. approx_top_k is approximate only when the distinct
        # values exceed its capacity, so tracking every requested date gives exact counts.
        max_items_tracked = F.lit(len(run_dates) + 1)
        counts = F.call_function(
            "approx_top_k", F.col("run_date"), max_items_tracked, max_items_tracked
        ).alias("counts")
        observation = Observation()
        overwrite_date_partitions(
            filtered_df.observe(observation, counts), root, RAW, "json", run_dates
        )
        return dict.fromkeys(run_dates, 0) | dict(observation.get["counts"])
