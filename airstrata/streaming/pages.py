"""Streaming ingestion of API pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, zeroifnull

from airstrata.ingest.pages import with_record_count
from airstrata.operators.dedup import deduplicate_and_sum
from airstrata.schemas import BIGINT, columns
from airstrata.sources.inputs import API_PAGES
from airstrata.storage.lakehouse import Lakehouse
from airstrata.storage.tables import Table, TableSpec
from airstrata.streaming.job import StreamJob

GOOD_PAGES = TableSpec(
    "landed_pages", columns(API_PAGES, records=BIGINT), monthly_by="load_ts"
)
REJECTED_PAGES = TableSpec("rejected_pages", API_PAGES, monthly_by="load_ts")


class PageIngestJob(StreamJob):
    """Writes each request exactly once, as either a valid or a rejected page.

    Requests are deduplicated against the target tables, so duplicates are dropped however late they
    arrive. Duplicates share a load timestamp, so only IDs in the batch's time range are read.
    """

    name = "page_intake"
    schema = API_PAGES

    def __init__(self, lake: Lakehouse, inbox: str) -> None:
        super().__init__(lake, inbox)
        self.good = Table(lake, GOOD_PAGES)
        self.rejected = Table(lake, REJECTED_PAGES)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        pages_df = with_record_count(batch_df)
        span = self.good.time_span(batch_df)
        is_valid = col("records").isNotNull()
        for table, predicate in ((self.good, is_valid), (self.rejected, ~is_valid)):
            deduplicated_df = deduplicate_and_sum(
                pages_df.where(predicate), ["request_id"]
            )
            table.insert_new(deduplicated_df, ["request_id"], span)

    def result(self) -> DataFrame:
        """Return counts of valid pages, rejected pages and records per location and window."""
        pages_df = self.good.read().unionByName(
            self.rejected.read(), allowMissingColumns=True
        )
        return pages_df.groupBy("location_id", "window_start").agg(
            count("records").alias("good_pages"),
            count_if(col("records").isNull()).alias("rejected_pages"),
            zeroifnull(F.sum("records")).alias("records"),
            F.max("load_ts").alias("last_load_ts"),
        )
