"""Message ingestion from a topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, isnotnull, struct, to_json

from recordloom.catalog import job
from recordloom.functions import parsing
from recordloom.functions.arrays import array_length
from recordloom.functions.json import parse_object
from recordloom.operators.execution import cached, with_column_evaluated_once
from recordloom.operators.joins import join_dimension
from recordloom.operators.merging import MergeRule
from recordloom.sources.landing import FILE_ORDER, read_landing_lines
from recordloom.sources.store import Store
from recordloom.sources.topics import publish, subscribe
from recordloom.streaming.runner import AVAILABLE_NOW, Pace, run_stream

MESSAGE_SCHEMA = """
    _id string, taxonomy_identifier string, type string, constituent_identifier string,
    channel string, activity_at string, distribution array<struct<stype: string, opened: string>>
"""
MESSAGE_MERGE_RULE = MergeRule(["message_key"], order=FILE_ORDER, keep_first=True)


def publish_new_files(store: Store, lines: DataFrame, topic: str) -> None:
    """Publish lines from files not yet in `published_files`, keyed by file path and line number."""
    if store.has("published_files"):
        published = store.read("published_files")
        lines = join_dimension(
            lines, published, "file_path", spread_by="line_nbr", how="left_anti"
        )
    origin = to_json(struct(*FILE_ORDER)).alias("key")
    publish(lines.select(origin, col("line").alias("value")), topic)
    store.append("published_files", lines.filter("line_nbr = 1").select("file_path"))


def consume_messages(store: Store, topic: str, pace: Pace = AVAILABLE_NOW) -> None:
    """Store the first message per key in `messages`, and invalid messages in `quarantine`.

    Topics do not guarantee order across partitions, so messages are ordered by the file path and
    line number in the record key.
    """
    records = subscribe(store.spark, topic, pace.files_per_batch)
    origin = from_json("key", "file_path string, line_nbr int")
    parsed = with_column_evaluated_once(
        records, "message", parse_object("value", MESSAGE_SCHEMA)
    )
    is_valid = isnotnull("message.taxonomy_identifier")

    def process_batch(batch: DataFrame) -> None:
        with cached(batch) as cached_batch:
            messages = cached_batch.filter(is_valid).select(
                col("message.taxonomy_identifier").alias("message_key"),
                col("message._id").alias("old_id"),
                col("message.type").alias("doc_type"),
                "message.constituent_identifier",
                "message.channel",
                parsing.timestamp("message.activity_at").alias("activity_at"),
                "message.distribution",
                "origin.*",
            )
            store.merge("messages", messages, MESSAGE_MERGE_RULE)
            rejected = cached_batch.filter(~is_valid).select("origin.*", "value")
            store.merge("quarantine", rejected, MergeRule(rejected.columns))

    run_stream(parsed.withColumn("origin", origin), store, process_batch, pace)


@job
def comm_topic_ingest(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    topic: str | None = None,
) -> DataFrame:
    """Publish landed message files to a topic, then store its messages deduplicated by key.

    If `topic` is omitted, a folder in the output serves as a file-based topic.
    """
    store = Store(spark, output)
    topic = topic or f"{store.path}/topic"
    publish_new_files(store, read_landing_lines(spark, source, "comm_topic"), topic)
    consume_messages(store, topic, pace)
    messages = store.read("messages").withColumn(
        "distribution_count", array_length("distribution")
    )
    return messages.drop("distribution", *FILE_ORDER)
