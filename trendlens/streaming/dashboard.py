"""Keep a standing warehouse and its dashboard up to date while search pages land.

The stream writes the same tables as the scheduled jobs, so both can be used on one
warehouse, one after the other: a stream for fresh trends during the day, say, and jobs that
erase accounts or audit documents at night. They must not write at the same time.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from trendlens import schemas
from trendlens.operators import trends as TR
from trendlens.plans import pipelines as PL
from trendlens.plans.upkeep import recount_late_posts
from trendlens.plans.warehouse import Warehouse


class DashboardStream:
    """Merges each micro-batch of pages into the posts, recounts the documents that it affects and exports the dashboard.

    A micro-batch costs a scan of the stored post keys and a rewrite of the dates that it
    touches, whatever its size, so take in pages every few minutes rather than every second.
    A batch that was stopped halfway is taken again from the checkpoint. That is safe: a table
    that was being replaced is finished first, and merging known pages again changes nothing.
    """

    def __init__(self, wh: Warehouse, countries: DataFrame, stop_words: DataFrame, days: int = 2, k: int = 10):
        self.wh, self.countries, self.stop_words = wh, countries, stop_words
        self.days, self.k = days, k

    def latest_day(self) -> str | None:
        """The newest date with a word document, from the catalog alone."""
        self.wh.recover("token_counts")
        return max((d for d in self.wh.partitions("token_counts") if PL._valid_iso(d)), default=None)

    def process(self, pages: DataFrame, batch_id: int) -> None:
        recount_late_posts(self.wh, pages, self.stop_words, label=f"stream-{batch_id}")
        day = self.latest_day()
        if day is not None:
            PL.build_dashboard(self.wh, self.countries, day, self.days, self.k)

    def start(self, landing: str, max_files_per_trigger: int | None = None, every: str | None = None) -> StreamingQuery:
        """Take in the pages of a landing folder, oldest file first: all there are, or on and on ``every`` so often."""
        reader = self.wh.spark.readStream.schema(schemas.SEARCH_PAGES).format("parquet")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        writer = (reader.load(landing).writeStream.foreachBatch(self.process)
                  .option("checkpointLocation", self.wh.path("_dashboard_stream")))
        return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()

    def dashboard(self) -> DataFrame:
        """Each country's top words with its coordinates, as last exported; no rows before the first document."""
        day = self.latest_day() or _dt.date.today()
        return TR.dashboard_from_docs(self.wh.read("token_counts"), self.countries, day, self.days, self.k)
