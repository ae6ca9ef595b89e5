"""Message topics: `kafka://SERVERS/NAME`, or a Parquet folder that emulates a topic.

Messages have a string `key` and a string `value`. Kafka topics require Spark's Kafka connector.
"""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from recordloom.session import configure_session

_KAFKA_PREFIX = "kafka://"
_STRING_CAST_EXPRS = ("string(key) AS key", "string(value) AS value")


def publish(messages: DataFrame, topic: str) -> None:
    """Publish messages with at-least-once delivery."""
    writer = messages.selectExpr(*_STRING_CAST_EXPRS).write.mode("append")
    if topic.startswith(_KAFKA_PREFIX):
        writer.format("kafka").options(**kafka_options(topic, "topic")).save()
    else:
        writer.parquet(topic)


def subscribe(
    spark: SparkSession, topic: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream all messages in a topic, starting from the earliest offset."""
    reader = configure_session(spark).readStream
    if topic.startswith(_KAFKA_PREFIX):
        options = {**kafka_options(topic, "subscribe"), "startingOffsets": "earliest"}
        return (
            reader.format("kafka")
            .options(**options)
            .load()
            .selectExpr(*_STRING_CAST_EXPRS)
        )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.schema("key string, value string").parquet(topic)


def kafka_options(topic: str, topic_option: str) -> dict[str, str]:
    """Build Kafka connector options from a topic URL, with the topic name under `topic_option`."""
    url = urlsplit(topic)
    return {"kafka.bootstrap.servers": url.netloc, topic_option: url.path.lstrip("/")}
