"""Raise an alarm when a sender has been silent for too long, and note when it is back.

Each micro-batch needs only when every sender was last heard before it, which is one small row per
sender. Time passes with the newest arrival of any sender. All files of a batch carry its number, so a
batch that is repeated after a crash replaces what it wrote and raises no alarm twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.dates import MICROS_PER_HOUR
from quayside.streaming.tables import versions

SILENT_HOURS = 24
HEARD = "broker_id long, last_heard timestamp, alarmed boolean"
ALARMS = "broker_id long, silent_from timestamp, resumed_at timestamp"


def _after(earlier: str | Column, later: Column, hours: int) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier) > F.lit(hours * MICROS_PER_HOUR)


def watch_batch(batch: DataFrame, batch_id: int, out_dir: str, hours: int = SILENT_HOURS) -> None:
    """Add one micro-batch, which must not hold rows older than those of the batches before.

    Writes ``alarms`` (silences that began or ended) and ``heard`` (when each broker was last heard, and whether
    an alarm is raised for it). The row without a broker only tells the time.
    """
    spark = batch.sparkSession
    # Within an hour nobody is silent, so the first and last arrival of each hour say it all.
    hour = F.floor(F.unix_micros("received_at") / F.lit(MICROS_PER_HOUR))
    spells = batch.groupBy("broker_id", hour.alias("hour")).agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    spells = spells.select("broker_id", "first", "last", F.lit(False).alias("alarmed"))
    before = [v for v in versions(spark, f"{out_dir}/heard", "batch_id=") if v < batch_id]
    if before:
        heard = spark.read.schema(HEARD).parquet(f"{out_dir}/heard/batch_id={before[-1]}")
        spells = spells.unionByName(heard.select("broker_id", F.col("last_heard").alias("first"), F.col("last_heard").alias("last"), "alarmed"))
    spells = spells.persist()
    try:
        now = F.lit(spells.agg(F.max("last")).first()[0]).cast("timestamp")
        in_time = Window.partitionBy("broker_id").orderBy("first", "last", F.desc("alarmed"))
        follows = spells.where("broker_id IS NOT NULL").withColumn("next", F.lead("first").over(in_time))
        ended = follows.where(_after("last", F.col("next"), hours))
        newest = spells.groupBy("broker_id").agg(F.max(F.struct("last", "alarmed")).alias("newest")).select("broker_id", F.col("newest.last").alias("last_heard"), "newest.alarmed")
        silent = F.col("broker_id").isNotNull() & _after("last_heard", now, hours)
        began = newest.where(silent & ~F.col("alarmed"))
        alarms = ended.select("broker_id", F.col("last").alias("silent_from"), F.col("next").alias("resumed_at")).unionByName(
            began.select("broker_id", F.col("last_heard").alias("silent_from"), F.lit(None).cast("timestamp").alias("resumed_at")))
        alarms.write.mode("overwrite").parquet(f"{out_dir}/alarms/batch_id={batch_id}")
        newest.withColumn("alarmed", silent).write.mode("overwrite").parquet(f"{out_dir}/heard/batch_id={batch_id}")
    finally:
        spells.unpersist()


def start_silence_watch(events: DataFrame, out_dir: str, checkpoint: str, hours: int = SILENT_HOURS) -> StreamingQuery:
    """Watch arriving events for brokers from whom none came for more than ``hours``; see :func:`watch_batch`."""
    return events.writeStream.foreachBatch(lambda df, bid: watch_batch(df, bid, out_dir, hours)).option("checkpointLocation", checkpoint).start()


def read_silences(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per silence: ``broker_id``, ``silent_from`` and ``resumed_at``, which is NULL while it lasts."""
    last = max(versions(spark, f"{out_dir}/heard", "batch_id="), default=-1)
    alarms = spark.read.schema(f"{ALARMS}, batch_id int").parquet(f"{out_dir}/alarms").where(F.col("batch_id") <= last)
    return alarms.groupBy("broker_id", "silent_from").agg(F.max("resumed_at").alias("resumed_at"))
