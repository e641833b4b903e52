"""Structured Streaming jobs over the timing and pit-stop feeds.

Lap feed (``run_lap_stream``): each micro-batch is merged into a lap-state
table -- one current row per (raceId, driverId, lap) -- with the same
associative, idempotent rule as the batch jobs (latest arrival wins, then the
smallest lap time).  The table is partitioned by a hash bucket of raceId, so
each batch, once added, rebuilds only for the buckets of the races it touched
two derived tables: per-car race progress
and per-race ten-minute pace windows.  Because the merge is idempotent and
the stream's offsets are checkpointed, a stream stopped at any point and
restarted ends with the same tables, and replaying a batch changes nothing.

Silent cars (``run_silence_stream``): every crossing of the line is kept, and after each
batch the silences of the races that it touched are worked out anew.  So a silence is
reported while the race goes on, and a late row that disproves one removes it.

Late rows (``run_late_rows_stream``) are a stateless filter appended to a
quarantine table through the exactly-once file sink.

Pit stops (``run_pit_stream``): repeats of a stop are copies, so the merge
keeps one row per (raceId, driverId, stop).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitlane.functions.times import seconds_between
from pitlane.operators import laps, track
from pitlane.sources import sinks

LAP_SCHEMA = T.StructType([
    T.StructField("raceId", T.LongType()), T.StructField("driverId", T.LongType()),
    T.StructField("lap", T.IntegerType()), T.StructField("position", T.IntegerType()),
    T.StructField("time", T.StringType()), T.StructField("milliseconds", T.LongType()),
    T.StructField("crossed_at", T.TimestampType()), T.StructField("recorded_at", T.TimestampType()),
])

PIT_SCHEMA = T.StructType([
    T.StructField("raceId", T.LongType()), T.StructField("driverId", T.LongType()),
    T.StructField("stop", T.IntegerType()), T.StructField("lap", T.IntegerType()),
    T.StructField("time", T.StringType()), T.StructField("duration", T.StringType()),
    T.StructField("milliseconds", T.LongType()),
])


# A stream lists a path pattern's files anew for each batch, and looks inside folders that match it.
LAP_FEED, PIT_FEED = "lap_time[s].parquet", "pit_stop[s].parquet"

# Files per micro-batch by default, so a first run over a large backlog proceeds in bounded batches.
DEFAULT_FILES_PER_TRIGGER = 1000


def read_feed(spark: SparkSession, folder: str, file_glob: str, schema: T.StructType,
              max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """A streaming read of what matches ``file_glob`` in ``folder``: Parquet files, or folders of them."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{file_glob}")


def reduce_lap_state(rows: DataFrame) -> DataFrame:
    """One current row per lap from feed rows or earlier state rows (same shape in and out).

    Same rule as the batch reduction: latest arrival, then smallest time; the
    latest crossing is kept over every row the lap has had.
    """
    by_lap = Window.partitionBy(*laps.LAP_KEY, sinks.BUCKET)
    ranked = rows.select(
        *laps.LAP_KEY, sinks.BUCKET, "position", "time", "milliseconds", "crossed_at", "recorded_at",
        F.max("last_crossed_at").over(by_lap).alias("last_crossed_at"),
        F.row_number().over(by_lap.orderBy(*laps.latest_first("milliseconds"))).alias("_rank"))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def _as_current(state: DataFrame) -> DataFrame:
    return state.withColumnRenamed("milliseconds", "ms")


def read_lap_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current row of every lap that the stream has merged."""
    return sinks.read_merged(spark, f"{out_dir}/lap_state", reduce_lap_state)


DERIVED_TABLES = ("race_progress", "windowed_pace")


def lap_batch_merger(out_dir: str, buckets: int = 64, derived: tuple[str, ...] = DERIVED_TABLES):
    """The foreachBatch function: merge a batch into lap state, then rebuild derived tables per bucket."""
    state_path = f"{out_dir}/lap_state"

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("last_crossed_at", F.col("crossed_at"))
        touched = sinks.merge_into(rows, state_path, laps.LAP_KEY, reduce_lap_state, buckets,
                                   bucket_cols=["raceId"])
        if not touched or not derived:
            return
        spark = batch.sparkSession
        # Rebuild the derived tables for the touched buckets only; partition pruning on the
        # bucket column reads just what the batch changed.
        current = _as_current(sinks.read_merged(spark, state_path, reduce_lap_state, touched))
        if "race_progress" in derived:
            sinks.rewrite_buckets(laps.race_progress(current, [sinks.BUCKET]), f"{out_dir}/race_progress")
        if "windowed_pace" in derived:
            sinks.rewrite_buckets(laps.windowed_pace(current, along=[sinks.BUCKET]), f"{out_dir}/windowed_pace")

    return merge


def run_lap_stream(spark: SparkSession, folder: str, out_dir: str, file_glob: str = LAP_FEED,
                   max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER, buckets: int = 64,
                   derived: tuple[str, ...] = DERIVED_TABLES) -> str:
    """Run the lap merge stream over everything available, then stop; return ``out_dir``.

    ``derived`` names the per-bucket tables the stream keeps up to date besides the lap state.
    """
    feed = read_feed(spark, folder, file_glob, LAP_SCHEMA, max_files_per_trigger)
    query = (feed.writeStream.foreachBatch(lap_batch_merger(out_dir, buckets, derived))
             .option("checkpointLocation", f"{out_dir}/_checkpoints/lap_merge")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return out_dir


def late_rows(feed: DataFrame, limit_seconds: int = 3600) -> DataFrame:
    """Rows that reached the feed more than ``limit_seconds`` after the car crossed the line."""
    delay = seconds_between("recorded_at", "crossed_at")
    late = (F.unix_micros("recorded_at") - F.unix_micros("crossed_at")) > limit_seconds * 1000000
    return feed.where(late).select("raceId", "driverId", "lap", "crossed_at", "recorded_at",
                                   delay.alias("delay_seconds"))


def run_late_rows_stream(spark: SparkSession, folder: str, out_dir: str, file_glob: str = LAP_FEED,
                         max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> str:
    """Append late rows to a quarantine table with the exactly-once file sink; return its path."""
    path = f"{out_dir}/late_rows"
    feed = read_feed(spark, folder, file_glob, LAP_SCHEMA, max_files_per_trigger)
    query = (late_rows(feed).writeStream.format("parquet").option("path", path)
             .option("checkpointLocation", f"{out_dir}/_checkpoints/late_rows")
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    return path


PIT_KEY = ["raceId", "driverId", "stop"]


def reduce_pit_stops(rows: DataFrame) -> DataFrame:
    one = F.max(F.struct("lap", "time", "duration", "milliseconds")).alias("s")
    return rows.groupBy(*PIT_KEY, sinks.BUCKET).agg(one).select(*PIT_KEY, sinks.BUCKET, "s.*")


def read_pit_stops(spark: SparkSession, path: str) -> DataFrame:
    """The stops that the stream has merged, one row each."""
    return sinks.read_merged(spark, path, reduce_pit_stops)


def run_pit_stream(spark: SparkSession, folder: str, out_dir: str, file_glob: str = PIT_FEED,
                   max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER, buckets: int = 64) -> str:
    path = f"{out_dir}/pit_stops"
    feed = read_feed(spark, folder, file_glob, PIT_SCHEMA, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        sinks.merge_into(batch, path, PIT_KEY, reduce_pit_stops, buckets)

    query = (feed.writeStream.foreachBatch(merge)
             .option("checkpointLocation", f"{out_dir}/_checkpoints/pit_merge")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return path


CROSSING_KEY = ["raceId", "driverId", "crossed_at"]


def reduce_crossings(rows: DataFrame) -> DataFrame:
    """One row per car and crossing, with the highest lap reported for it."""
    return rows.groupBy(*CROSSING_KEY, sinks.BUCKET).agg(F.max("lap").alias("lap"))


def silence_batch_merger(out_dir: str, seconds: int = 180, buckets: int = 64):
    """The foreachBatch function: keep a batch's crossings, then replace the reports of the buckets that it touched."""
    path = f"{out_dir}/crossings"

    def merge(batch: DataFrame, batch_id: int) -> None:
        touched = sinks.merge_into(batch.select(*CROSSING_KEY, "lap"), path, CROSSING_KEY, reduce_crossings, buckets, bucket_cols=["raceId"])
        if touched:
            crossings = sinks.read_merged(batch.sparkSession, path, reduce_crossings, touched)
            # A row without a race for each touched bucket, so that one whose last silence was disproved is replaced too.
            marks = batch.sparkSession.createDataFrame([(b,) for b in touched], f"{sinks.BUCKET} int")
            sinks.rewrite_buckets(track.silences(crossings, seconds).unionByName(marks, allowMissingColumns=True), f"{out_dir}/silences")

    return merge


def read_silences(spark: SparkSession, out_dir: str) -> DataFrame:
    """The silences known so far."""
    return spark.read.parquet(f"{out_dir}/silences").where("raceId is not null")


def run_silence_stream(spark: SparkSession, folder: str, out_dir: str, file_glob: str = LAP_FEED,
                       max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER, seconds: int = 180, buckets: int = 64) -> str:
    """Report silent cars over everything available, then stop; a later run goes on from there.  Returns ``out_dir``."""
    feed = read_feed(spark, folder, file_glob, LAP_SCHEMA, max_files_per_trigger)
    query = (feed.writeStream.foreachBatch(silence_batch_merger(out_dir, seconds, buckets))
             .option("checkpointLocation", f"{out_dir}/_checkpoints/silences")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return out_dir
