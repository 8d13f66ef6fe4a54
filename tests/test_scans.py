"""Feed scans keep every row, and a streamed read returns the same multiset as the batch read."""

from __future__ import annotations

from gamestream.plans import feeds, tables
from gamestream.session import run_dir
from gamestream.streaming.runner import run_available
from tests.conftest import tables_dir


def test_scans_keep_every_row_and_stream_equals_batch(spark):
    d = tables_dir("odd")
    for job, loader, name in ((feeds.scan_tv_feed, tables.tv_polls, "tv"), (feeds.scan_export_feed, tables.export_polls, "export")):
        batch = job(spark, d)
        assert batch.count() == spark.read.parquet(f"{d}/{name}_polls.parquet").count()
        out = run_dir(spark, f"scan-{name}")
        run_available(loader(spark, d, streaming=True).writeStream.format("parquet")
                      .option("path", f"{out}/rows").option("checkpointLocation", f"{out}/ck"))
        streamed = spark.read.parquet(f"{out}/rows")
        assert streamed.count() == batch.count()
        assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
