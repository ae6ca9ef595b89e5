"""Paginated message history for selected recipients."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, col, desc, element_at, isnull, lit

from recordloom.catalog import job
from recordloom.functions.columns import floor_div
from recordloom.functions.search import has_all_words, has_any_word
from recordloom.functions.times import TimestampLike, at, epoch_micros
from recordloom.operators.execution import materialize_with_metrics
from recordloom.operators.filtering import with_matching_requests
from recordloom.operators.ordering import number_rows
from recordloom.operators.ranking import top_per_key
from recordloom.plans.messages.searches import HISTORY_FIELDS, RECENCY_ORDER
from recordloom.plans.periods import NOW
from recordloom.sources.tables import read_table


class HistoryRequest(NamedTuple):
    """A history query for one recipient, with an optional channel keyword and search terms.

    All search terms must appear in the same field.
    """

    recipient: str
    channel: str | None = None
    search: str = ""

    def matches(self) -> Column:
        """Return a predicate for the messages that match this request."""
        matches_recipient = col("constituent_identifier") == self.recipient
        matches_channel = (
            has_any_word("channel", self.channel) if self.channel else lit(True)
        )
        return (
            matches_recipient
            & matches_channel
            & has_all_words(HISTORY_FIELDS, self.search)
        )


STANDARD_REQUESTS = (
    HistoryRequest("17~5000000", channel="sms"),
    HistoryRequest("17~5000000", search="site"),
    HistoryRequest("17~5000101"),
)
_DISPLAY_COLUMNS = ("activity_at", "channel", "campaign_name", "activity")


@job
def comm_recipient_history(
    spark: SparkSession,
    source: str,
    *,
    requests: str | Sequence[HistoryRequest] = STANDARD_REQUESTS,
    since: TimestampLike | None = "2024-07-01",
    until: TimestampLike | None = NOW,
    page_size: int = 50,
    page: int | None = None,
) -> DataFrame:
    """Paginate messages for selected recipients, newest first, with total hits per request.

    `requests` is a single recipient or a list of `HistoryRequest`. `since` and `until` are
    inclusive, and either may be None; if both are, messages with a null timestamp are included
    and sort last. Returns all pages unless `page` is set. The recipient and time range filters
    are pushed down to the scan.
    """
    if page_size < 1 or not requests:
        raise ValueError("there must be a request, and room for a message on a page")
    if isinstance(requests, str):
        requests = [HistoryRequest(requests)]
    history_requests = [HistoryRequest(*request) for request in requests]
    recipient_filter = col("constituent_identifier").isin(
        [request.recipient for request in history_requests]
    )
    messages = read_table(spark, source, "comm_messages").filter(recipient_filter)
    if since is not None:
        messages = messages.filter(col("activity_at") >= at(since))
    if until is not None:
        messages = messages.filter(col("activity_at") <= at(until))

    filters = {
        str(number): request.matches()
        for number, request in enumerate(history_requests, start=1)
    }
    request_number = col("request_nbr").cast("int")
    hits, *hit_counts = materialize_with_metrics(
        with_matching_requests(messages, "request_nbr", filters).select(
            request_number, "message_id", *_DISPLAY_COLUMNS
        ),
        *[f"count_if(request_nbr = {number})" for number in filters],
    )
    if page is None:
        sort_keys = {
            "undated": isnull("activity_at"),
            "age": -epoch_micros("activity_at"),
            "load_age": bitwise_not("message_id"),
        }
        ranked_hits = number_rows(
            hits.withColumns(sort_keys), "request_nbr", sort_keys, "place"
        )
    else:
        sort_keys = [desc(name) for name in RECENCY_ORDER]
        top_hits = top_per_key(
            hits, "request_nbr", sort_keys, page * page_size, "place"
        )
        ranked_hits = top_hits.filter(col("place") > (page - 1) * page_size)
    row_offset = col("place") - 1
    return ranked_hits.select(
        "request_nbr",
        "message_id",
        (floor_div(row_offset, page_size) + 1).cast("int").alias("page_nbr"),
        (row_offset % page_size + 1).cast("int").alias("hit_nbr"),
        element_at(lit(hit_counts), request_number).cast("bigint").alias("total_hits"),
        *_DISPLAY_COLUMNS,
    )
