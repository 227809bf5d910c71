"""Streaming lakehouse gates and sensor alignment.

Gating a reading stream by (static) customers is a stream-static join and
stateless, so Spark's file sink with its checkpoint gives exactly-once output
across restarts. Aligning the two reading streams must keep every reading
joinable, so that a pair is produced whichever side arrives first and however
late. The readings are therefore kept in Parquet files in order of time, not in
the memory of a stateful join, and a batch reads only the earlier readings of
the days that it brings readings of.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.plans import lakehouse as lk
from strata.schemas import TRAINING_DDL
from strata.sources.tables import session_setting
from strata.streaming.sinks import batch_writer, read_committed

# Phone and device readings in one table; ``timestamp`` is the time of either.
ARRIVED_DDL = f"{TRAINING_DDL}, from_phone BOOLEAN, day BIGINT"
DAY_MS = 86_400_000


def _to_files(stream: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    return (
        stream.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .start()
    )


def start_accelerometer_trusted(
    readings_stream: DataFrame, trusted: DataFrame, path: str, checkpoint: str
) -> StreamingQuery:
    """Append phone readings of trusted customers (once per matching trusted
    record) to the Parquet table at ``path`` as they arrive."""
    return _to_files(lk.accelerometer_trusted(readings_stream, trusted), path, checkpoint)


def start_step_trainer_trusted(
    steps_stream: DataFrame, curated: DataFrame, path: str, checkpoint: str
) -> StreamingQuery:
    """Append device readings of curated customers' serials as they arrive."""
    return _to_files(lk.step_trainer_trusted(steps_stream, curated), path, checkpoint)


def _arrived(phone: DataFrame, device: DataFrame) -> DataFrame:
    """Readings of both kinds as one stream."""
    device = device.select(F.col("sensorReadingTime").alias("timestamp"), "distanceFromObject", F.lit(False).alias("from_phone"))
    both = phone.withColumn("from_phone", F.lit(True)).unionByName(device, allowMissingColumns=True)
    return both.withColumn("day", F.floor(F.col("timestamp") / DAY_MS))


def _new_pairs(arrived: DataFrame, batch_id: int) -> DataFrame:
    """The pairs of which at least one reading came with the batch."""
    new = arrived.where(F.col("batch_id") == batch_id)
    first, last = new.agg(F.min("timestamp"), F.max("timestamp")).first()
    # The range lets Spark skip files; the days drop most rows if one late reading widens it.
    earlier = arrived.where((F.col("batch_id") < batch_id) & F.col("timestamp").between(first, last))
    earlier = earlier.join(new.select("day").distinct(), "day", "left_semi").select(*new.columns)

    def pairs(phone: DataFrame, device: DataFrame) -> DataFrame:
        device = device.where("NOT from_phone").withColumnRenamed("timestamp", "sensorReadingTime")
        return lk.machine_learning_curated(phone.where("from_phone"), device)

    return pairs(new, new.unionByName(earlier)).unionByName(pairs(earlier, new))


def _pair_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps each batch's readings and then appends its
    pairs to the table at ``path``, both exactly once."""
    readings = f"{path}/readings"
    keep = batch_writer(readings, lambda batch, _: batch.repartitionByRange("timestamp").sortWithinPartitions("timestamp"))
    append = batch_writer(path)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Spark turns this off for streams; it merges small parts and splits frequent times.
        with session_setting(spark, "spark.sql.adaptive.enabled", "true"):
            keep(batch, batch_id)
            append(_new_pairs(read_committed(spark, readings, ARRIVED_DDL), batch_id), batch_id)

    return write


def start_sensor_alignment(
    readings_stream: DataFrame,
    steps_stream: DataFrame,
    trusted: DataFrame,
    curated: DataFrame,
    path: str,
    checkpoint: str,
) -> StreamingQuery:
    """Gate both reading streams, pair them on equal time, and append each
    pair once to the training table at ``path``; :func:`read_sensor_pairs` reads it."""
    phone = lk.accelerometer_trusted(readings_stream, trusted)
    device = lk.step_trainer_trusted(steps_stream, curated)
    return (
        _arrived(phone, device)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_pair_writer(path))
        .start()
    )


def read_sensor_pairs(spark: SparkSession, path: str) -> DataFrame:
    """The training table that :func:`start_sensor_alignment` appends to."""
    return read_committed(spark, path, TRAINING_DDL).drop("batch_id")


def read_table_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows committed by a file sink (its metadata log decides which files)."""
    return spark.read.schema(schema).parquet(path)
