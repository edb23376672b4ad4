"""Declared schemas of every input table and of the hourly store. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# Download log of hourly archives: one row per attempt.
ARCHIVE_FETCHES = T.StructType([
    T.StructField("fetch_id", T.LongType(), False),
    T.StructField("archive", T.StringType(), False),
    T.StructField("hour", T.TimestampType(), False),
    T.StructField("attempted_at", T.TimestampType(), False),
    T.StructField("http_status", T.IntegerType(), True),
    T.StructField("error", T.StringType(), True),
    T.StructField("bytes", T.LongType(), True),
    T.StructField("gzip_complete", T.BooleanType(), True),
])

# Landed archive bodies: one row per text line of a body.
ARCHIVE_LINES = T.StructType([
    T.StructField("fetch_id", T.LongType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("archive", T.StringType(), False),
    T.StructField("line", T.StringType(), False),
])

# The hourly store: star counts per hour and repository.
HOURLY = T.StructType([
    T.StructField("hour", T.TimestampType(), False),
    T.StructField("repo_name", T.StringType(), False),
    T.StructField("count", T.LongType(), False),
])

# The stored layout adds the partition columns derived from ``hour``.
HOURLY_PARTITIONED = T.StructType(HOURLY.fields + [
    T.StructField("day", T.DateType(), False),
    T.StructField("hr", T.IntegerType(), False),
])

# A merged week adds its Monday.
WEEKLY = T.StructType(HOURLY.fields + [T.StructField("week", T.DateType(), False)])

# Live feed of single star events, at-least-once delivery.
STAR_FEED = T.StructType([
    T.StructField("event_id", T.LongType(), False),
    T.StructField("ts", T.TimestampType(), False),
    T.StructField("repo_name", T.StringType(), True),
    T.StructField("actor_login", T.StringType(), False),
    T.StructField("arrived_at", T.TimestampType(), False),
])

# Metadata lookups of repository names.
REPO_LOOKUPS = T.StructType([
    T.StructField("lookup_id", T.LongType(), False),
    T.StructField("repo_name", T.StringType(), False),
    T.StructField("looked_up_at", T.TimestampType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("created_at", T.StringType(), True),
    T.StructField("stargazer_count", T.LongType(), True),
])

# Calls to text models asking for a repository summary.
MODEL_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType(), False),
    T.StructField("model", T.StringType(), False),
    T.StructField("repo_name", T.StringType(), False),
    T.StructField("requested_at", T.TimestampType(), False),
    T.StructField("reply", T.StringType(), True),
    T.StructField("error", T.StringType(), True),
])

# Models to try for a summary, preferred first.
MODEL_CHAIN = T.StructType([
    T.StructField("position", T.IntegerType(), False),
    T.StructField("model", T.StringType(), False),
])

TABLES = {
    "archive_fetches": ARCHIVE_FETCHES,
    "archive_lines": ARCHIVE_LINES,
    "hour_store": HOURLY,
    "star_feed": STAR_FEED,
    "repo_lookups": REPO_LOOKUPS,
    "model_replies": MODEL_REPLIES,
    "model_chain": MODEL_CHAIN,
}

# The fields of an event line that the jobs read. Values stay variants so that a
# field of the wrong JSON type (a number where a string belongs) can be told apart.
EVENT_LINE = T.StructType([
    T.StructField("id", T.VariantType(), True),
    T.StructField("type", T.VariantType(), True),
    T.StructField("actor", T.VariantType(), True),
    T.StructField("repo", T.VariantType(), True),
])
