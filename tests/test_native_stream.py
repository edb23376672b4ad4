"""Plain Structured Streaming hourly counts: one-hour watermark across restarts."""

import tempfile
from datetime import datetime, timezone

from pyspark.sql import types as T

from startide.streaming.feed import native_hourly_counts

SCHEMA = T.StructType([T.StructField("event_id", T.LongType()), T.StructField("ts", T.TimestampType()),
                       T.StructField("repo_name", T.StringType()), T.StructField("actor_login", T.StringType()),
                       T.StructField("arrived_at", T.TimestampType())])


def at(h, m):
    return datetime(2024, 1, 15, h, m, tzinfo=timezone.utc)


def test_windows_close_after_the_watermark_and_late_rows_drop(spark):
    landing, out, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("land-", "out-", "ckpt-"))
    runs = [[at(0, 10), at(1, 59)], [at(2, 0)], [at(0, 20), at(4, 0)]]
    emitted = []
    for i, times in enumerate(runs):
        rows = [(i * 10 + j, t, "a/x", "u", t) for j, t in enumerate(times)]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(SCHEMA).parquet(landing)
        q = (native_hourly_counts(stream).writeStream.outputMode("append").format("parquet")
             .option("path", out).option("checkpointLocation", ckpt).trigger(availableNow=True).start())
        q.awaitTermination()
        seen = sorted((r.hour.hour, r["count"]) for r in spark.read.parquet(out).collect())
        emitted.append([x for x in seen if x not in sum(emitted, [])])
    assert emitted == [[], [(0, 1)], [(1, 1), (2, 1)]]
