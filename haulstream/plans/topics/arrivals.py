"""Late-arrival metrics, showing how many messages a fixed watermark delay would drop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstream.functions.times import micros_between
from haulstream.operators.lookup import lookup_join
from haulstream.operators.ordered import max_before, with_window_measures
from haulstream.sources.datasets import read_table
from haulstream.staging import materialize

# Maps each output count column to the lateness, in seconds, that a message must exceed to be counted.
LATENESS_THRESHOLDS_SECONDS = {
    "late_count": 0,
    "over_minute": 60,
    "over_hour": 3_600,
    "over_day": 86_400,
}


def arrival_lateness(messages: DataFrame) -> DataFrame:
    """Report the message count, late count per threshold and maximum lateness for each ``arrived_at`` date.

    Lateness is how far a message's ``msg_time`` lags the maximum among messages that arrived strictly earlier.
    """
    deduplicated = materialize(
        messages.select(
            "msg_partition", "msg_offset", "msg_time", "arrived_at"
        ).distinct()
    )
    arrivals = materialize(
        deduplicated.groupBy("arrived_at").agg(F.max("msg_time").alias("newest"))
    )
    watermarks = materialize(
        with_window_measures(
            arrivals, [], ["arrived_at"], front=max_before(F.col("newest"))
        ).drop("newest")
    )
    lateness_micros = F.greatest(
        micros_between(F.col("msg_time"), F.col("front")), F.lit(0)
    )
    by_date = lookup_join(deduplicated, watermarks, ["arrived_at"]).groupBy(
        F.col("arrived_at").cast("date").alias("arrival_date")
    )
    return by_date.agg(
        F.count("*").alias("message_count"),
        *[
            F.count_if(lateness_micros > seconds * 1_000_000).alias(name)
            for name, seconds in LATENESS_THRESHOLDS_SECONDS.items()
        ],
        (F.max(lateness_micros) / 1e6).alias("max_late_seconds"),
    )


def run_message_arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily late-arrival metrics for trip messages."""
    return arrival_lateness(read_table(spark, data_dir, "rollout_messages"))
