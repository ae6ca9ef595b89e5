"""Message retention, implemented by dropping expired partitions.

The `messages` table is partitioned by day of `archive_date`, and `daily_counts` holds statistics
for each partition. Expired partitions are dropped without being read. Only the partition that
contains the cutoff is read and rewritten, and only if some of its rows have expired.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, substring_index, when

from recordloom.catalog import job
from recordloom.functions.columns import holds, coalesce_zero
from recordloom.functions.times import TimestampLike, at
from recordloom.operators.execution import materialize, union_all
from recordloom.plans.messages.upkeep import filter_loaded_after
from recordloom.plans.periods import NOW
from recordloom.sources.store import Store
from recordloom.sources.tables import read_table

# Partition for messages with a null date. It sorts after every date, so it never expires.
UNDATED_PARTITION = "none"


def expire_messages(
    store: Store, new_messages: DataFrame, cutoff: datetime
) -> DataFrame:
    """Append new messages to the store and delete all messages archived before the cutoff.

    Returns `messages` counts grouped by `archive_day`, `doc_type` and `expired`.
    """
    day = col("archive_day")
    cutoff_day = cutoff.date().isoformat()
    partition_value = coalesce(
        col("archive_date").cast("date").cast("string"), lit(UNDATED_PARTITION)
    )
    candidates, existing_counts, rewrite_cutoff_day = (
        new_messages.withColumn("archive_day", partition_value),
        [],
        False,
    )
    if store.has("messages"):
        counts = store.read("daily_counts")
        rewrite_cutoff_day = not counts.filter(
            (day == cutoff_day) & (col("oldest") < at(cutoff))
        ).isEmpty()
        if rewrite_cutoff_day:
            candidates = candidates.unionByName(
                store.read("messages").filter(day == cutoff_day)
            )
            counts = counts.filter(day != cutoff_day)
        existing_counts = [counts.withColumn("expired", day < cutoff_day)]

    is_expired = holds(col("archive_date") < at(cutoff))
    candidate_counts = candidates.groupBy(
        "archive_day", "doc_type", is_expired.alias("expired")
    ).agg(
        count("*").alias("messages"),
        F.min("archive_date").alias("oldest"),
        F.max("message_id").alias("message_id"),
    )
    daily_counts = materialize(union_all([candidate_counts, *existing_counts]))

    def should_drop(partition: str) -> bool:
        return partition <= cutoff_day if rewrite_cutoff_day else partition < cutoff_day

    with store.transaction():
        store.exchange_partitions(
            "messages", "archive_day", should_drop, candidates.filter(~is_expired)
        )
        store.replace(
            "daily_counts", daily_counts.filter("NOT expired").drop("expired")
        )
        store.append(
            "intake", daily_counts.agg(F.max("message_id").alias("message_id"))
        )
    return daily_counts


@job
def comm_retention(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    now: TimestampLike = NOW,
    days: int = 180,
) -> DataFrame:
    """Apply the retention period to the `messages` table and report retained and expired counts.

    Each run covers the stored messages and those loaded into the source since the last run.
    """
    store = Store(spark, output)
    new_messages = read_table(spark, source, "comm_messages")
    if store.has("intake"):
        new_messages = filter_loaded_after(new_messages, store.read("intake"))
    daily_counts = expire_messages(
        store, new_messages, datetime.fromisoformat(str(now)) - timedelta(days=days)
    )

    month = substring_index("archive_day", "-", 2)
    is_expired = col("expired")
    return daily_counts.groupBy("doc_type", month.alias("archive_month")).agg(
        coalesce_zero(F.sum(when(is_expired, col("messages")))).alias("expired_rows"),
        coalesce_zero(F.sum(when(~is_expired, col("messages")))).alias("kept_rows"),
        F.min(when(~is_expired, col("oldest"))).alias("oldest_kept"),
    )
