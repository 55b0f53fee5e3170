"""A stream into a standing warehouse: stops, restarts and what the scheduled jobs make of the same pages."""

import os

import pytest
from pyspark.sql import functions as F

from tests.test_upkeep import _bag, _stores
from trendlens.plans import pipelines, upkeep
from trendlens.plans.warehouse import Warehouse
from trendlens.session import new_run_dir
from trendlens.sources.sinks import CSV_NAME, dashboard_csv_lines, read_csv_lines
from trendlens.sources.tables import read_table
from trendlens.streaming.dashboard import DashboardStream


def test_stream_equals_scheduled_jobs_after_a_stop(spark, data_root, monkeypatch):
    pages, countries, stops = (read_table(spark, f"{data_root}/sf0.001", t) for t in ("search_pages", "countries", "stop_words"))
    cut = F.lit("2024-03-11").cast("timestamp_ntz")
    # The later pages land last, and bring posts of days that are already counted.
    parts = [pages.where(F.col("fetched_at") < cut), pages.where(F.col("fetched_at") >= cut)]
    assert all(not part.isEmpty() for part in parts)
    landing = new_run_dir(spark, "landing")

    planned = Warehouse(spark, new_run_dir(spark, "planned"))
    streamed = Warehouse(spark, new_run_dir(spark, "streamed"))
    stream = DashboardStream(streamed, countries, stops)
    assert stream.dashboard().isEmpty()
    for number, part in enumerate(parts):
        upkeep.recount_late_posts(planned, part, stops)
        part.coalesce(1).write.parquet(f"{landing}/part={number}")
        if number == 1:
            with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped by the test"):
                def stop(*args, **kwargs):
                    raise RuntimeError("stopped by the test")
                # The posts are merged and noted by then, but not counted.
                patch.setattr(upkeep, "recount_noted", stop)
                stream.start(f"{landing}/*").awaitTermination()
            assert _stores(streamed)[0] == _stores(planned)[0]
            assert _stores(streamed)[1] != _stores(planned)[1]
        # A new stream object goes on from the checkpoint in the warehouse.
        stream = DashboardStream(streamed, countries, stops)
        stream.start(f"{landing}/*").awaitTermination()
        assert _stores(streamed) == _stores(planned)

    rows = stream.dashboard()
    day = max(d for d in planned.partitions("token_counts") if d)
    assert _bag(rows) == _bag(pipelines.build_dashboard(planned, countries, day)) != {}
    assert _bag(read_csv_lines(spark, streamed.path("exports", "dashboard", CSV_NAME))) == _bag(dashboard_csv_lines(rows))
    # Each batch keeps what it rejected.
    assert len([f for f in os.listdir(streamed.path("quarantine")) if f.startswith("stream-")]) == 2
