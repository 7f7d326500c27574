"""Exactly-once streaming ingestion into the raw and refined zones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tollgate.feeds.incidents import INCIDENTS
from tollgate.feeds.spec import FeedSpec
from tollgate.operators.cleanse import refine
from tollgate.sources.zones import RAW, REFINED, parse_raw_lines
from tollgate.streaming.job import StreamJob, aggregate_and_flag_new_keys, write_batch

DAMAGED_LINES = "damaged_lines"


class _ZoneJob(StreamJob):
    def __init__(
        self, spark: SparkSession, root: str, feed: FeedSpec = INCIDENTS
    ) -> None:
        super().__init__(spark, root)
        self.feed = feed

    def _add(self, df: DataFrame, zone: str, file_format: str, batch_id: int) -> None:
        write_batch(df, f"{self.root}/{zone}", batch_id, "run_date", file_format)


class LandNewRecords(_ZoneJob):
    """Deduplicates the live feed into the raw zone, partitioned by arrival date.

    Deduplication state never expires, since a record can be redelivered at any time.
    """

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        run_date = F.date_format(F.min("received_at"), "yyyyMMdd").alias("run_date")
        deduped = (
            aggregate_and_flag_new_keys(stream, list(self.feed.raw_fields), run_date)
            .filter("is_new")
            .drop("is_new")
        )
        return {
            "new_records": deduped.writeStream.outputMode("update").foreachBatch(
                self._land
            )
        }

    def _land(self, records: DataFrame, batch_id: int) -> None:
        self._add(records, RAW, "json", batch_id)


class RefineRawFiles(_ZoneJob):
    """Refines incoming raw files and quarantines corrupt lines verbatim, with their run date."""

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        records = parse_raw_lines(stream, self.feed.raw_fields)
        refined = refine(
            records, self.feed.refinement, keep=["run_date", "corrupt_text"]
        )
        return {"refined_files": refined.writeStream.foreachBatch(self._route)}

    def _route(self, batch: DataFrame, batch_id: int) -> None:
        is_corrupt = F.isnotnull("corrupt_text")
        batch.persist()
        try:
            self._add(
                batch.filter(~is_corrupt).drop("corrupt_text"),
                REFINED,
                "parquet",
                batch_id,
            )
            corrupt_lines = batch.filter(is_corrupt).select("run_date", "corrupt_text")
            self._add(corrupt_lines, DAMAGED_LINES, "parquet", batch_id)
        finally:
            batch.unpersist()
