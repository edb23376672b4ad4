"""The hourly store on shared storage, and dated snapshots of results.

Layout: Parquet (zstd) partitioned by ``day=yyyy-MM-dd/hr=H``; one folder per stored
hour. Writes use dynamic partition overwrite, so a retried write replaces the hours it
carries instead of adding to them, and hours not in the write are untouched. Readers
only look at folders of that layout, so stray files in the store are ignored.

Old hours can be merged: ``<store>-weeks/week=yyyy-MM-dd`` then holds a whole week's rows.
A week's set appears whole, and from then on readers take its hours from there alone, while
their old folders are removed; so every hour is read once at any time.

Wrong hours are corrected beside the store too: ``<store>-repairs/repair=N/day=.../hr=...``
holds the new rows. A repair appears whole, and readers take each hour from its latest one.
"""

from __future__ import annotations

import re
import uuid
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from startide.functions.columns import HOUR_LABEL_FORMAT
from startide.functions.time import collect_times, monday, to_utc
from startide.schemas import HOURLY, HOURLY_PARTITIONED, REPO_LOOKUPS, WEEKLY

PARTITION_DIR = re.compile(r"^day=(\d{4}-\d{2}-\d{2})$")
HOUR_DIR = re.compile(r"^hr=(\d{1,2})$")
WEEK_DIR = re.compile(r"^week=(\d{4}-\d{2}-\d{2})$")
REPAIR_DIR = re.compile(r"^repair=(\d+)$")
MADE: set[str] = set()  # stores that this run created; folders of others are never removed
FINISHED = "_finished"  # in a week's folder once the hour folders it replaces are gone


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored hours as ``hour, repo_name, count, day, hr``; empty when nothing is stored.

    The store is read from its root with the declared schema, so partition values come
    from the ``day=/hr=`` folder names; only ``*.parquet`` files are read.
    """
    hourly = _hour_folders(spark, path)
    if merged_weeks(spark, path):
        if twice := replaced_hours(spark, path):
            hourly = hourly.where(~F.col("hour").isin(twice))
        hourly = hourly.unionByName(with_partitions(read_weeks(spark, path)))
    repaired = repaired_hours(spark, path)
    if not repaired:
        return hourly
    latest = F.lit(False)
    for repair in set(repaired.values()):
        latest |= (F.col("repair") == repair) & F.col("hour").isin([h for h, r in repaired.items() if r == repair])
    rows = (spark.read.schema(T.StructType([*HOURLY_PARTITIONED, T.StructField("repair", T.IntegerType())]))
            .option("basePath", _repairs(path)).option("pathGlobFilter", "*.parquet").parquet(_repairs(path)))
    return hourly.where(~F.col("hour").isin(list(repaired))).unionByName(rows.where(latest).drop("repair"))


def _hour_folders(spark: SparkSession, path: str) -> DataFrame:
    if not _exists(spark, path):
        return spark.createDataFrame([], HOURLY_PARTITIONED)
    return (spark.read.schema(HOURLY_PARTITIONED).option("basePath", path)
            .option("pathGlobFilter", "*.parquet").parquet(path))


def register_view(spark: SparkSession, path: str, name: str = "hourly") -> DataFrame:
    """Offer the store to SQL as a view of ``hour, repo_name, count``; call again to see hours stored since."""
    rows = read_store(spark, path).select(*HOURLY.fieldNames())
    rows.createOrReplaceTempView(name)
    return rows


def _weeks(path: str) -> str:
    return f"{path.rstrip('/')}-weeks"


def merged_weeks(spark: SparkSession, path: str) -> dict[date, bool]:
    """The weeks that have a set of their own, and whether their old hour folders are gone."""
    fs, root = _fs(spark, _weeks(path))
    found = [f.getPath() for f in fs.listStatus(root)] if fs.exists(root) else []
    return {date.fromisoformat(p.getName()[5:]): _exists(spark, f"{p.toString()}/{FINISHED}")
            for p in found if WEEK_DIR.match(p.getName())}


def read_weeks(spark: SparkSession, path: str) -> DataFrame:
    """The rows of merged weeks, with the ``week`` (its Monday) that holds them."""
    return (spark.read.schema(WEEKLY).option("basePath", _weeks(path)).option("pathGlobFilter", "*.parquet")
            .parquet(_weeks(path)))


def merge_weeks(spark: SparkSession, path: str, until) -> list[date]:
    """Write a set of files for each week that ended by ``until`` and has none yet; return those weeks.

    Hours added to a merged week later stay in their own folders. Large weeks get several
    files. ``drop_merged_hours`` then removes the hour folders.
    """
    known = list(merged_weeks(spark, path))
    rows = _hour_folders(spark, path).withColumn("week", F.date_trunc("week", "hour").cast("date"))
    rows = rows.where((F.col("day") < F.lit(monday(until).date())) & ~F.col("week").isin(known))
    hidden = f"{_weeks(path)}/_merging-{uuid.uuid4().hex}"
    rows.select(*WEEKLY.fieldNames()).hint("rebalance", "week").write.partitionBy("week").parquet(hidden)
    fs, written = _fs(spark, hidden)
    added = []
    for folder in fs.listStatus(written):
        name = folder.getPath().getName()
        if WEEK_DIR.match(name) and fs.rename(folder.getPath(), _fs(spark, f"{_weeks(path)}/{name}")[1]):
            added.append(date.fromisoformat(name[5:]))
    fs.delete(written, True)
    return sorted(added)


def replaced_hours(spark: SparkSession, path: str) -> list[datetime]:
    """Hours that a weekly set holds while their old folders may still be there."""
    unfinished = [week for week, finished in merged_weeks(spark, path).items() if not finished]
    if not unfinished:
        return []
    return collect_times(read_weeks(spark, path).where(F.col("week").isin(unfinished)).select("hour").distinct(), "hour")


def drop_merged_hours(spark: SparkSession, path: str) -> list[str]:
    """Remove the hour folders that weekly sets replace; return them.

    A store that another run created keeps its folders: remove those of ``replaced_hours``
    yourself, and call this again to note that they are gone.
    """
    unfinished = [week for week, finished in merged_weeks(spark, path).items() if not finished]
    removed = _drop_folders(spark, path, replaced_hours(spark, path))
    left = {monday(hour).date() for hour in replaced_hours(spark, path) if _exists(spark, _hour_folder(path, hour))}
    for week in set(unfinished) - left:
        fs, mark = _fs(spark, f"{_weeks(path)}/week={week}/{FINISHED}")
        fs.create(mark).close()
    return removed


def _repairs(path: str) -> str:
    return f"{path.rstrip('/')}-repairs"


def _folders(spark: SparkSession, path: str, name: re.Pattern) -> list[tuple[str, str]]:
    """The folders under ``path`` with such a name: what the name holds, and the folder's own path."""
    fs, root = _fs(spark, path)
    found = [f.getPath() for f in fs.listStatus(root)] if fs.exists(root) else []
    return [(match[1], p.toString()) for p in found if (match := name.match(p.getName()))]


def repaired_hours(spark: SparkSession, path: str) -> dict[datetime, int]:
    """Each hour that was replaced, with the number of the latest repair that did so."""
    return {to_utc(f"{day} {int(hour):02}:00:00"): repair
            for repair, folder in sorted((int(n), f) for n, f in _folders(spark, _repairs(path), REPAIR_DIR))
            for day, hours in _folders(spark, folder, PARTITION_DIR) for hour, _ in _folders(spark, hours, HOUR_DIR)}


def replace_hours(hourly: DataFrame, path: str) -> list[datetime]:
    """Replace stored hours whole, all at once; return them. Without rows nothing is written.

    Only another repair can change these hours again. One repair may run at a time.
    """
    spark = hourly.sparkSession
    hidden = f"{_repairs(path)}/_repairing-{uuid.uuid4().hex}"
    with_partitions(hourly).hint("rebalance", "day", "hr").write.partitionBy("day", "hr").parquet(hidden)
    fs, written = _fs(spark, hidden)
    if not _folders(spark, hidden, PARTITION_DIR):
        fs.delete(written, True)
        return []
    number = 1 + max((int(n) for n, _ in _folders(spark, _repairs(path), REPAIR_DIR)), default=0)
    if not fs.rename(written, _fs(spark, f"{_repairs(path)}/repair={number}")[1]):
        raise RuntimeError(f"repair {number} of {path} could not be put in place")
    return sorted(hour for hour, repair in repaired_hours(spark, path).items() if repair == number)


def read_lookups(spark: SparkSession, path: str) -> DataFrame:
    """Lookup outcomes appended to ``path`` so far; empty before the first."""
    return spark.read.schema(REPO_LOOKUPS).parquet(path) if _exists(spark, path) else spark.createDataFrame([], REPO_LOOKUPS)


def read_hour_files(spark: SparkSession, folder: str) -> DataFrame:
    """``hour, repo_name, count`` of a flat store: one Parquet file an hour, named ``yyyy-MM-dd-H.parquet``.

    The hour comes from the file name alone, zero-padded or not. Other files add no rows.
    """
    files = (spark.read.schema("repo_name string, count long")
             .option("pathGlobFilter", "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]-*.parquet").parquet(folder))
    label = F.regexp_extract("_metadata.file_name", r"^(\d{4}-\d{2}-\d{2}-\d{1,2})\.parquet$", 1)
    hour = F.try_to_timestamp(F.nullif(label, F.lit("")), F.lit(HOUR_LABEL_FORMAT))
    return files.select(hour.alias("hour"), "repo_name", "count").where(F.col("hour").isNotNull())


def with_partitions(hourly: DataFrame) -> DataFrame:
    return hourly.select("hour", "repo_name", "count",
                         F.to_date("hour").alias("day"), F.hour("hour").alias("hr"))


def write_hours(hourly: DataFrame, path: str) -> None:
    """Write whole hours into the store, replacing exactly the hour partitions written.

    Rows are clustered by hour first, so each hour lands as one file instead of one file
    per upstream task. The cluster count is explicit (a few per core), so adaptive
    execution cannot fold a large write into one task that writes every hour in turn.
    """
    rows = with_partitions(hourly.select(*[f.name for f in HOURLY.fields]))
    parts = max(1, hourly.sparkSession.sparkContext.defaultParallelism * 4)
    if not _exists(hourly.sparkSession, path):
        MADE.add(path.rstrip("/"))
    (rows.repartition(parts, "day", "hr")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", "zstd").partitionBy("day", "hr").parquet(path))


def seed_store(hourly: DataFrame, path: str) -> None:
    """Create a new store from an existing hourly table (an import, not an ingest run).

    The folder must not hold a store yet, so a plain append is safe and skips the
    per-partition replacement that ingest writes need.
    """
    rows = with_partitions(hourly.select(*[f.name for f in HOURLY.fields]))
    parts = max(1, hourly.sparkSession.sparkContext.defaultParallelism * 4)
    (rows.repartition(parts, "day", "hr").write.mode("errorifexists")
     .option("compression", "zstd").partitionBy("day", "hr").parquet(path))
    MADE.add(path.rstrip("/"))


def write_fetch_status(status: DataFrame, path: str, run_at) -> None:
    """Record the download outcome of each hour that a run wanted, beside the store; a rerun replaces its own."""
    status.coalesce(1).write.mode("overwrite").parquet(f"{path.rstrip('/')}-fetch-status/run_at={run_at:%Y-%m-%dT%H%M%S}")


def stored_hour_list(spark: SparkSession, path: str, days: list) -> DataFrame:
    """The distinct stored hours of the given days; only those days' folders are read."""
    return read_store(spark, path).where(F.col("day").isin(days)).select("hour").distinct()


def drop_hours(spark: SparkSession, path: str, hours: list) -> list[str]:
    """Remove the partition folders of the given expired hours from the store; return what was removed.

    Only folders of the store's own ``day=/hr=`` layout are touched; anything else in
    the store stays. A merged week goes when its last hour has expired. Only a store that
    this run created loses folders; of others nothing is removed.
    """
    removed = _drop_folders(spark, path, hours)
    repairs = [f for _, f in _folders(spark, _repairs(path), REPAIR_DIR)] if path.rstrip("/") in MADE else []
    for folder in (_hour_folder(repair, hour) for repair in repairs for hour in hours):
        fs, p = _fs(spark, folder)
        if fs.delete(p, True):
            removed.append(folder)
    for week in merged_weeks(spark, path) if hours and path.rstrip("/") in MADE else ():
        if to_utc(week) + timedelta(days=7, hours=-1) <= max(hours):
            fs, folder = _fs(spark, f"{_weeks(path)}/week={week}")
            if fs.delete(folder, True):
                removed.append(folder.toString())
    return removed


def _hour_folder(path: str, hour) -> str:
    return f"{path.rstrip('/')}/day={hour:%Y-%m-%d}/hr={hour.hour}"


def _drop_folders(spark: SparkSession, path: str, hours: list) -> list[str]:
    removed = []
    for h in hours if path.rstrip("/") in MADE else ():
        folder = _hour_folder(path, h)
        fs, p = _fs(spark, folder)
        if fs.exists(p) and fs.delete(p, True):
            removed.append(folder)
    return removed


def write_snapshot(df: DataFrame, root: str, name: str, report_date, files: int = 1) -> str:
    """Write a result as CSV with a header under ``root/name/report_date=D``, in up to ``files`` files.

    A rerun for the same date replaces that date's files; an empty result still gets a
    file with its header, so readers always find the column set.
    """
    target = f"{root.rstrip('/')}/{name}/report_date={report_date}"
    (df.coalesce(files).write.mode("overwrite").option("header", True)
     .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(target))
    return target


def read_snapshots(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    """All dated snapshots of ``name`` with their ``report_date``."""
    full = T.StructType(list(schema.fields) + [T.StructField("report_date", T.DateType(), True)])
    base = f"{root.rstrip('/')}/{name}"
    if not _exists(spark, base):
        return spark.createDataFrame([], full)
    return (spark.read.schema(full).option("header", True).option("escape", '"')
            .option("multiLine", True).option("basePath", base).csv(f"{base}/report_date=*"))


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Rows of the most recent ``report_date``; nothing when there is no snapshot."""
    newest = snapshots.agg(F.max("report_date").alias("report_date"))
    return snapshots.join(F.broadcast(newest), "report_date", "left_semi")
