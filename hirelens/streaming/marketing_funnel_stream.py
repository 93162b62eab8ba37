"""Channel funnel kept current as marketing rows arrive, late rows included."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirelens import schemas
from hirelens.operators.marketing import funnel_rates


def start(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the funnel stream over marketing rows arriving as Parquet files in ``landing``.

    Per-channel sums live in the streaming state store, one small row per channel. There
    is no watermark: a row reported weeks after its date still adds to its channel, and
    restated or re-sent rows count each time, as in the batch report. Every micro-batch
    writes the complete totals to ``<output>/totals/batch=<id>`` (a replay rewrites the
    same folder), and the checkpoint makes a restart continue from the committed state
    without losing or double-counting rows.
    """
    reader = spark.readStream.schema(schemas.MARKETING_LEADS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    totals = reader.parquet(landing).groupBy("channel").agg(
        F.sum("ad_spend_usd").alias("_spend"),
        F.sum("leads").alias("leads"),
        F.sum("qualified_leads").alias("qualified"),
        F.sum("client_meetings").alias("meetings"),
        F.sum("deals_closed").alias("deals"),
    )
    path = os.path.join(output, "totals")
    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(lambda df, batch_id: df.write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id}")))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def funnel(spark: SparkSession, output: str) -> DataFrame:
    """The current funnel per channel from the latest totals, most deals first."""
    written = spark.read.parquet(os.path.join(output, "totals"))
    last = written.agg(F.max("batch")).first()[0]
    latest = written.where(F.col("batch") == last).drop("batch")
    return funnel_rates(latest).orderBy(F.desc_nulls_last("deals"), "channel")
