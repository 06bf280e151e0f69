"""Like state, like counts and hourly toggle counts kept current over a stream.

The toggle log is read with Structured Streaming from a folder of Parquet
files. Each job is a built-in streaming aggregation in update mode:

* like state: a confirmed-toggle counter per ``(videoId, userId)`` in the
  state store; a pair is liked while its count is odd. Likes never expire, so
  there is no watermark and a late row is never dropped; the state is one
  counter per pair ever seen, kept on disk (see :data:`STATE_STORE`).
* like counts: the same pair counters; each micro-batch turns the pairs that
  changed into a per-talk change of likers and adds it to the stored counts.
* hourly counts: a counter per one-hour event-time window, again without a
  watermark, so rows arriving days late still land in their hour.

Every micro-batch is written by ``foreachBatch`` into its own
``batch_id=<n>`` folder of the sink, overwriting that folder, so a batch that
is replayed after a failure rewrites the same rows. Readers keep the latest row
per key. Every :data:`COMPACT_EVERY` batches the handler writes the whole
current table as that batch's folder and records it under ``_compacted``;
readers then only scan folders from the last compacted batch on, so reads do
not slow down as the stream ages. The checkpoint location holds offsets and
state, so a stopped query resumes where it left off without loss or double
counting.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

TOGGLE_SCHEMA = "event_id bigint, ts timestamp, videoId string, userId string, ok boolean"
PAIR = ["videoId", "userId"]
COMPACT_EVERY = 20
#: State grows with all pairs and events ever seen, so it lies on disk and takes a bounded part of memory.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_toggle_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The toggle log under ``path`` (Parquet files) as a streaming DataFrame."""
    reader = spark.readStream.schema(TOGGLE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _sink_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def _last_compacted(spark: SparkSession, sink: str, before: int | None) -> int:
    """The highest compacted batch id (below ``before`` when given), or 0."""
    fs, hpath = _fs(spark, f"{sink.rstrip('/')}/_compacted")
    if not fs.exists(hpath):
        return 0
    ids = [int(st.getPath().getName()) for st in fs.listStatus(hpath)]
    ids = [i for i in ids if before is None or i < before]
    return max(ids, default=0)


def read_latest(spark: SparkSession, sink: str, keys: list[str], schema: str, before: int | None = None) -> DataFrame:
    """The latest row per key across the sink's batch folders.

    Only folders from the last compacted batch on are read (partition
    pruning on ``batch_id``). ``before`` limits the read to batches with a
    smaller id (used while writing batch ``before`` so that a replay sees the
    same earlier state).
    """
    if not _sink_exists(spark, sink):
        return spark.createDataFrame([], schema)
    rows = spark.read.option("basePath", sink).parquet(sink)
    rows = rows.where(F.col("batch_id") >= F.lit(_last_compacted(spark, sink, before)))
    if before is not None:
        rows = rows.where(F.col("batch_id") < F.lit(before))
    values = [c.strip().split(" ")[0] for c in schema.split(",") if c.strip().split(" ")[0] not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])


def _write_batch(df: DataFrame, sink: str, batch_id: int, keys: list[str] | None = None, schema: str | None = None) -> None:
    """Writes one batch folder; every COMPACT_EVERY batches, the whole table.

    A compacting batch merges its rows over the latest rows of the earlier
    batches (its own rows win) and marks itself under ``_compacted``.
    """
    spark = df.sparkSession
    path = f"{sink.rstrip('/')}/batch_id={batch_id}"
    if keys and schema and batch_id > 0 and batch_id % COMPACT_EVERY == 0:
        earlier = read_latest(spark, sink, keys, schema, before=batch_id)
        df = earlier.join(df.select(*keys), keys, "left_anti").unionByName(df)
        df.write.mode("overwrite").parquet(path)
        spark.createDataFrame([(batch_id,)], "batch_id int").write.mode("overwrite").parquet(
            f"{sink.rstrip('/')}/_compacted/{batch_id}"
        )
    else:
        df.write.mode("overwrite").parquet(path)


def _start(
    frame: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, int], None],
    name: str,
) -> StreamingQuery:
    """Starts a stream with :data:`STATE_STORE`; one that resumes keeps the state store it began with."""
    writer = (
        frame.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .foreachBatch(handler)
        .trigger(availableNow=True)
    )
    # A stream takes over the session's settings when it starts; afterwards the session has its own again.
    conf = frame.sparkSession.conf
    own = {key: conf.get(key, None) for key in STATE_STORE}
    try:
        for key, value in STATE_STORE.items():
            conf.set(key, value)
        return writer.start()
    finally:
        for key, value in own.items():
            conf.unset(key) if value is None else conf.set(key, value)


def pair_counts(toggles: DataFrame, dedupe_within: str | None = None) -> DataFrame:
    """Streaming confirmed-toggle count per pair, with the current ``liked`` flag.

    With ``dedupe_within`` (for example ``"1 hour"``), repeated deliveries of
    an ``event_id`` within that event-time distance count once. Rows further
    behind the watermark than that are then dropped by Spark, which can leave
    their pair inverted, so it is off by default.
    """
    if dedupe_within:
        toggles = toggles.withWatermark("ts", dedupe_within).dropDuplicatesWithinWatermark(["event_id"])
    counts = toggles.where(F.col("ok")).groupBy(*PAIR).agg(F.count(F.lit(1)).alias("toggles"))
    return counts.select(*PAIR, ((F.col("toggles") % 2) == 1).alias("liked"))


LIKE_STATE_SCHEMA = "videoId string, userId string, liked boolean"


def run_like_state(toggles: DataFrame, checkpoint: str, sink: str, dedupe_within: str | None = None) -> StreamingQuery:
    """Starts the like-state stream; each batch emits the pairs that changed."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.select(*PAIR, "liked"), sink, batch_id, PAIR, LIKE_STATE_SCHEMA)

    return _start(pair_counts(toggles, dedupe_within), checkpoint, handle, "like_state")


def like_state(spark: SparkSession, sink: str) -> DataFrame:
    """Current ``(videoId, userId, liked)`` per pair written by :func:`run_like_state`."""
    return read_latest(spark, sink, PAIR, LIKE_STATE_SCHEMA)


LIKE_COUNT_SCHEMA = "videoId string, likers bigint"


def run_like_counts(toggles: DataFrame, checkpoint: str, sink: str) -> StreamingQuery:
    """Starts the like-count stream.

    Pair counters live in the state store. For the pairs that changed in a
    batch, the previous ``liked`` flag comes from the pair folder of the sink
    (earlier batches only), the per-talk change is summed map-side, and the
    new totals are written to the count folder.
    """
    pairs_sink = f"{sink.rstrip('/')}/pairs"
    counts_sink = f"{sink.rstrip('/')}/counts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = batch.select(*PAIR, "liked").persist()
        before = read_latest(spark, pairs_sink, PAIR, LIKE_STATE_SCHEMA, before=batch_id)
        before = before.join(changed.select(*PAIR), PAIR, "left_semi").withColumnRenamed("liked", "_was")
        step = changed.join(before, PAIR, "left").select(
            "videoId",
            (F.col("liked").cast("int") - F.coalesce(F.col("_was"), F.lit(False)).cast("int")).alias("_d"),
        )
        delta = step.groupBy("videoId").agg(F.sum("_d").cast("long").alias("_delta"))
        old = read_latest(spark, counts_sink, ["videoId"], LIKE_COUNT_SCHEMA, before=batch_id)
        old = old.join(delta.select("videoId"), "videoId", "left_semi")
        totals = delta.join(old, "videoId", "left").select(
            "videoId", (F.coalesce(F.col("likers"), F.lit(0)) + F.col("_delta")).cast("long").alias("likers")
        )
        _write_batch(totals, counts_sink, batch_id, ["videoId"], LIKE_COUNT_SCHEMA)
        _write_batch(changed, pairs_sink, batch_id, PAIR, LIKE_STATE_SCHEMA)
        changed.unpersist()

    return _start(pair_counts(toggles), checkpoint, handle, "like_counts")


def like_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Current likers per talk written by :func:`run_like_counts`."""
    return read_latest(spark, f"{sink.rstrip('/')}/counts", ["videoId"], LIKE_COUNT_SCHEMA)


HOURLY_SCHEMA = "window_start timestamp, window_end timestamp, toggles bigint, confirmed bigint"


def run_hourly_counts(toggles: DataFrame, checkpoint: str, sink: str) -> StreamingQuery:
    """Starts the per-hour toggle count stream (no watermark: late rows count)."""
    counts = toggles.groupBy(F.window("ts", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("toggles"), F.count_if(F.col("ok")).alias("confirmed")
    )
    rows = counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "toggles", "confirmed"
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, sink, batch_id, ["window_start"], HOURLY_SCHEMA)

    return _start(rows, checkpoint, handle, "hourly_toggles")


def hourly_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Current per-hour counts written by :func:`run_hourly_counts`."""
    return read_latest(spark, sink, ["window_start"], HOURLY_SCHEMA)


def run_to_end(query: StreamingQuery) -> None:
    """Waits for an ``availableNow`` query to process everything and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name} failed: {query.exception()}")


def stream_like_state(
    spark: SparkSession,
    toggle_path: str,
    work: str,
    max_files_per_trigger: int | None = None,
    dedupe_within: str | None = None,
) -> DataFrame:
    """Runs the like-state stream over ``toggle_path`` to its end; returns the state."""
    stream = read_toggle_stream(spark, toggle_path, max_files_per_trigger)
    run_to_end(run_like_state(stream, f"{work}/checkpoint", f"{work}/sink", dedupe_within))
    return like_state(spark, f"{work}/sink")


def stream_like_counts(spark: SparkSession, toggle_path: str, work: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Runs the like-count stream over ``toggle_path`` to its end; returns the counts."""
    stream = read_toggle_stream(spark, toggle_path, max_files_per_trigger)
    run_to_end(run_like_counts(stream, f"{work}/checkpoint", f"{work}/sink"))
    return like_counts(spark, f"{work}/sink")


def stream_hourly_counts(spark: SparkSession, toggle_path: str, work: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Runs the hourly toggle-count stream over ``toggle_path`` to its end; returns the counts."""
    stream = read_toggle_stream(spark, toggle_path, max_files_per_trigger)
    run_to_end(run_hourly_counts(stream, f"{work}/checkpoint", f"{work}/sink"))
    return hourly_counts(spark, f"{work}/sink")
