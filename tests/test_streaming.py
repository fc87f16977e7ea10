"""Streaming jobs stopped and restarted from their saved progress."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from immolens.functions import run_id
from immolens.operators import history as H
from immolens.operators import parse as PJ
from immolens.session import new_output_dir
from immolens.sources.sinks import RUN_PARTITION
from immolens.streaming import seen_range as SR
from immolens.streaming import snapshot as SS
from tests.builders import listing, log_frame

RUN1, RUN2, RUN3 = (f"2018-09-0{d}T08:00:00.000+0200" for d in (1, 4, 7))


def test_seen_range_stream_survives_a_restart_and_late_files(spark):
    out = new_output_dir(spark, "stream-test")
    source, table, checkpoint = f"{out}/log", f"{out}/ranges", f"{out}/checkpoint"

    def arrive(rows):
        df = log_frame(spark, rows).withColumn(RUN_PARTITION, run_id("part"))
        df.write.mode("append").partitionBy(RUN_PARTITION).parquet(source)

    first = [listing(1, RUN2), listing(2, RUN2), listing(None, RUN2)]
    later = [listing(1, RUN3), listing(3, RUN3)]
    late = [listing(1, RUN1), listing(2, RUN1)]
    arrive(first)
    SR.start_seen_range(spark, source, table, checkpoint).awaitTermination()
    arrive(later)
    arrive(late)
    SR.start_seen_range(spark, source, table, checkpoint).awaitTermination()
    SR.start_seen_range(spark, source, table, checkpoint).awaitTermination()
    got = sorted(SR.read_seen_range(spark, table).collect(), key=lambda r: (r.list_id is None, r.list_id))
    expected = sorted(H.seen_range(log_frame(spark, first + later + late)).collect(),
                      key=lambda r: (r.list_id is None, r.list_id))
    assert [tuple(r) for r in got] == [tuple(r) for r in expected]
    assert got[0].first_seen == dt.datetime(2018, 9, 1, 6, 0)


def test_snapshot_stream_appends_each_row_once(spark):
    out = new_output_dir(spark, "stream-append")
    source, log, quarantine, checkpoint = (f"{out}/{p}" for p in ["raw", "log", "q", "cp"])
    # Raw listing texts made up for the test; two are bad.
    batch1 = [(RUN1, '{"list_id":1}'), (RUN1, '{"list_id":"2"}'), (RUN1, '{"list_id":1}')]
    batch2 = [(RUN2, '{"list_id":3}'), (RUN2, None)]
    spark.createDataFrame(batch1, "part string, json string").write.mode("append").parquet(source)
    SS.start_snapshot_append(spark, source, log, quarantine, checkpoint).awaitTermination()
    spark.createDataFrame(batch2, "part string, json string").write.mode("append").parquet(source)
    SS.start_snapshot_append(spark, source, log, quarantine, checkpoint).awaitTermination()
    SS.start_snapshot_append(spark, source, log, quarantine, checkpoint).awaitTermination()
    rows = sorted((r.list_id, r.part) for r in SS.read_stream_log(spark, log).collect())
    assert rows == [(1, RUN1), (1, RUN1), (3, RUN2)]
    bad = sorted((r.part, r.json or "") for r in SS.read_quarantine(spark, quarantine).collect())
    assert bad == [(RUN1, '{"list_id":"2"}'), (RUN2, "")]
    raw = spark.createDataFrame(batch1 + batch2, "part string, json string")
    assert PJ.good_rows(PJ.parse_listing_texts(raw)).filter(F.col("list_id").isNotNull()).count() == 3
