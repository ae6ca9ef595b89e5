"""Incremental refresh of materialized message views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from recordloom.catalog import job
from recordloom.operators.merging import MergeRule
from recordloom.operators.ordering import split_into_ranges
from recordloom.sources.store import TableLayout, Store
from recordloom.sources.tables import read_table

VIEW_MERGE_RULE = MergeRule(["view_name", "taxonomy_identifier"], order=["message_id"])
VIEW_LAYOUT = TableLayout(partition_by=["view_name"])


def read_view(store: Store, doc_type: str) -> DataFrame:
    """Read the materialized view for one message type. Partition pruning skips the other views."""
    return (
        store.read("views")
        .filter(col("view_name") == f"vw_{doc_type}")
        .drop("view_name")
    )


def refresh_views(store: Store, messages: DataFrame, refreshes: int = 1) -> None:
    """Upsert messages into the view for their `doc_type`, committing batches in load order.

    Each refresh is a single partitioned write, regardless of the number of types.
    """
    view_rows = messages.withColumn("view_name", concat(lit("vw_"), "doc_type"))
    batches = split_into_ranges(view_rows, "message_id", refreshes)
    for batch in batches if batches or store.has("views") else [view_rows]:
        store.merge("views", batch, VIEW_MERGE_RULE, VIEW_LAYOUT)


def filter_loaded_after(messages: DataFrame, processed: DataFrame) -> DataFrame:
    """Return the messages loaded after the highest `message_id` in `processed`."""
    last_id = processed.agg(F.max("message_id")).first()[0]
    return messages if last_id is None else messages.filter(col("message_id") > last_id)


@job
def comm_non_medicaid_view(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    refreshes: int = 3,
    view: str = "non_medicaid_messages",
) -> DataFrame:
    """Refresh the `vw_<doc_type>` materialized views of non-Medicaid messages.

    Each view is a partition of the `views` table and can be read with `read_view`. Only messages
    loaded since the last run are merged, in separately committed batches. The filtered source
    is also registered as a temporary view.
    """
    messages = read_table(spark, source, "comm_messages").filter("is_medicaid = 'N'")
    messages.createOrReplaceTempView(view)
    store = Store(spark, output)
    if store.has("views"):
        messages = filter_loaded_after(messages, store.read("views"))
    refresh_views(store, messages, refreshes)
    return store.read("views").select(
        "doc_type",
        "taxonomy_identifier",
        "message_id",
        "constituent_identifier",
        "activity",
        "last_updated_at",
    )
