"""Schema and parsing for change data capture (CDC) events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from recordloom.functions.json import parse_object
from recordloom.operators.execution import with_column_evaluated_once

EVENT_SCHEMA = """
    seq bigint, operation_type string, ns string, document_key string, full_document string,
    updated_fields string, cluster_time timestamp_ntz
"""
WRITE_OPERATIONS = ("insert", "update", "replace")


def parse_changed_documents(
    events: DataFrame, namespace: str, operations: Sequence[str], schema: str
) -> DataFrame:
    """Filter events by namespace and operation, and parse `full_document` into `document`.

    Events with a missing or malformed document are dropped.
    """
    filtered = events.filter(
        (col("ns") == namespace) & col("operation_type").isin(*operations)
    )
    parsed = with_column_evaluated_once(
        filtered, "document", parse_object("full_document", schema)
    )
    return parsed.filter("document IS NOT NULL")
