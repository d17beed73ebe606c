"""Continuous versions of the weekly jobs, on Structured Streaming.

Each job reads its input folder as a file stream, handles every
micro-batch with ``foreachBatch`` and keeps its progress in a checkpoint
folder. Every batch writes idempotently (it replaces exactly the date or
bucket partitions it recomputes), so a batch replayed after a failure
rewrites the same rows and a restart neither loses nor repeats rows.
``trigger(availableNow=True)`` processes what has landed and stops;
without it the same code runs as a long-lived stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekdelta.catalog import CODE, DATE, FEEDS, SPINE, TABLE_COLUMNS, URL_COLUMNS
from weekdelta.operators import history as H
from weekdelta.operators import merge as M
from weekdelta.plans import ingest
from weekdelta.session import output_path
from weekdelta.sources import landing as L
from weekdelta.sources import report_io as IO
from weekdelta.sources.tables import declared_schema, read_snapshots, table_path

SIGNAL_SCHEMA = ("code string, name string, sector string, metric string, target_date string, "
                 "value decimal(38,12), prev_date string, prev_value decimal(38,12), direction string")
LOADED_SCHEMA = ("feed string, target_date string, code string, fields map<string,string>, "
                 "file_name string, landed_at timestamp, line_no bigint")
LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("landed_at", T.TimestampType()),
    T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())])
LANDED_SCHEMA = T.StructType([*LINES_SCHEMA, T.StructField("week", T.StringType())])


def _stream_source(spark, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a glob."""
    fs, jpath = IO._fs(spark, path)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return f"{parent}/{{{name}}}"
    return path


def _run(stream, fn, checkpoint: str, available_now: bool = True, max_files: int | None = None):
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _read_or_empty(spark, path, schema):
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:  # the table does not exist before its first batch
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


# ---------------------------------------------------------------- incremental signals

def incremental_signals(spark: SparkSession, root: str, out: str | None = None,
                        spine_path: str | None = None, max_files: int | None = None,
                        available_now: bool = True) -> DataFrame:
    """Signals of every newly arrived spine date against the previous spine date.

    ``spine_path`` (default ``<root>/listings.parquet``) is read as a stream of
    snapshot rows; the feeds under ``root`` are lookups. Each batch's dates, and
    the date after each of them, whose previous date may have changed, are
    recomputed from the spine landed so far and written as whole date
    partitions of the signals table. A placeholder row without metric lets a
    date without signals replace an earlier result.
    """
    out = out or output_path(spark, root, "incremental_signals")
    spine_path = spine_path or table_path(root, SPINE)
    feeds = {f: read_snapshots(spark, table_path(root, f), f) for f in FEEDS}
    stream = spark.readStream.schema(declared_schema(SPINE))
    if max_files:
        stream = stream.option("maxFilesPerTrigger", max_files)
    stream = stream.parquet(_stream_source(spark, spine_path))

    def handle(batch: DataFrame, _batch_id: int):
        new_dates = sorted(r[0] for r in batch.select(DATE).distinct().collect())
        if not new_dates:
            return
        spine = spark.read.schema(declared_schema(SPINE)).parquet(spine_path)
        seen = sorted(r[0] for r in spine.select(DATE).distinct().collect())
        prev = H.previous_date_map(seen)
        touched = sorted({*new_dates, *(d for d, p in prev.items() if p in new_dates)})
        wanted = sorted({*touched, *(prev[d] for d in touched if d in prev)})
        tables = dict(feeds, listings=spine.where(F.col(DATE).isin(wanted)))
        signals = H.history_signals(M.merged_panel(tables), seen, only_dates=touched)
        markers = spark.createDataFrame([(d,) for d in touched], "target_date string")
        IO.write_dated(signals.unionByName(markers, allowMissingColumns=True), out + "/signals")

    _run(stream, handle, out + "/_checkpoint", available_now)
    return _read_or_empty(spark, out + "/signals", SIGNAL_SCHEMA).where("metric is not null").select(
        "code", "name", "sector", "metric", "target_date", "value", "prev_date", "prev_value", "direction")


# ---------------------------------------------------------------- continuous loading

def ingest_weekly_stream(spark: SparkSession, root: str, out: str | None = None,
                         lines_path: str | None = None, max_files: int | None = None,
                         available_now: bool = True) -> DataFrame:
    """Load deliveries as they land, late and re-sent files included.

    Each batch appends its lines to the landed-lines table (one folder per
    batch, rewritten whole on replay, by the week in the file name), then
    recomputes the loaded rows of every date that the batch's files touch, from the
    lines landed so far for these weeks and in history files, and replaces those date partitions. A re-sent file
    that drops a code therefore removes the row, or lets another delivery's
    line win. The bad lines of the batch's deliveries go to its folder in ``quarantine``.
    """
    out = out or output_path(spark, root, "ingest_stream")
    lines_path = lines_path or f"{root.rstrip('/')}/feed_lines.parquet"
    stream = spark.readStream.schema(LINES_SCHEMA)
    if max_files:
        stream = stream.option("maxFilesPerTrigger", max_files)
    stream = stream.parquet(_stream_source(spark, lines_path))

    def handle(batch: DataFrame, batch_id: int):
        batch = batch.withColumn("week", L.weekly_date(F.col("file_name")))
        batch.write.mode("overwrite").partitionBy("week").parquet(f"{out}/landed/batch={batch_id:012d}")
        weeks = [r[0] for r in batch.select("week").distinct().collect()]
        if not weeks:
            return
        everything = spark.read.schema(LANDED_SCHEMA).parquet(f"{out}/landed")
        of_weeks = F.col("week").isin([w for w in weeks if w])
        landed = everything.where(of_weeks | F.col("week").isNull() if None in weeks else of_weeks)
        files = batch.select("file_name").distinct()
        arrived = batch.select(*L.DELIVERY).distinct()
        # A file's lines are judged by that file alone, so each is judged once and stored for all that follows.
        judged = L.judge_lines(landed.join(files, "file_name", "left_semi"))
        judged.write.mode("overwrite").parquet(f"{out}/judged/batch={batch_id:012d}")
        judged = spark.read.schema(judged.schema).parquet(f"{out}/judged/batch={batch_id:012d}")
        L.quarantine(judged.join(arrived, L.DELIVERY, "left_semi")) \
            .write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id:012d}")
        touched = sorted(r[0] for r in judged.where(F.col("feed").isNotNull() & F.col("reason").isNull())
                         .select(DATE).distinct().collect())
        if not touched:
            return
        others = everything.where(F.col("week").isNull() | F.col("week").isin(touched)).join(files, "file_name", "left_anti")
        relevant = L.latest_only(judged.unionByName(L.judge_lines(others))).where(F.col(DATE).isin(touched))
        # Rows are grouped where they are written: a date's rows make at most a file for each table.
        loaded = L.winning_rows(relevant.repartition(DATE, "feed")).sortWithinPartitions(DATE, "feed", CODE)
        markers = _partition_markers(spark, touched)
        IO.write_dated(loaded.unionByName(markers), f"{out}/loaded")
        current = spark.read.schema(LOADED_SCHEMA).parquet(f"{out}/loaded").where(F.col(DATE).isin(touched))
        for table in TABLE_COLUMNS:
            IO.write_dated(ingest.table_rows(current.where(F.col(CODE).isNotNull()), table),
                           f"{out}/{table}.parquet")

    _run(stream, handle, out + "/_checkpoint", available_now)
    return (_read_or_empty(spark, f"{out}/loaded", LOADED_SCHEMA)
            .where(F.col(CODE).isNotNull())
            .select("feed", DATE, CODE, "fields", "file_name", "landed_at", "line_no"))


def _partition_markers(spark, dates) -> DataFrame:
    """One placeholder row (code NULL) per recomputed date, so a date left without rows is still replaced."""
    return spark.createDataFrame([(None, d, None, None, None, None, None) for d in dates], LOADED_SCHEMA)


# ---------------------------------------------------------------- latest links upsert

def link_order():
    """Newest date first, then links and name ascending, NULLs last."""
    return [F.col(DATE).desc()] + [F.col(c).asc_nulls_last() for c in (*URL_COLUMNS, "name")]


def latest_links_upsert(spark: SparkSession, root: str, out: str | None = None,
                        spine_path: str | None = None,
                        max_files: int | None = None, available_now: bool = True) -> DataFrame:
    """A per-code table of current name and links, kept up batch by batch.

    A batch adds its best row per code in a folder of its own and leaves all
    others alone; reading picks each code's winner. That is the row with the
    greatest date (ties to the links, then the name, that sort first, NULLs
    last), so an older row never replaces a newer one, and a replayed batch
    rewrites the same folder.
    """
    out = out or output_path(spark, root, "latest_links")
    spine_path = spine_path or table_path(root, SPINE)
    columns = [CODE, DATE, "name", *URL_COLUMNS]
    stream = spark.readStream.schema(declared_schema(SPINE))
    if max_files:
        stream = stream.option("maxFilesPerTrigger", max_files)
    stream = stream.parquet(_stream_source(spark, spine_path))

    def best(rows: DataFrame) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(CODE).orderBy(*link_order()))
        return rows.select(*columns, place.alias("_place")).where("_place = 1").select(*columns)

    def handle(batch: DataFrame, batch_id: int):
        best(batch).write.mode("overwrite").parquet(f"{out}/table/batch={batch_id:012d}")

    _run(stream, handle, out + "/_checkpoint", available_now)
    return best(_read_or_empty(spark, out + "/table", ", ".join(f"{c} string" for c in columns)))
