"""Message search and count queries. All stored versions of a message are included."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    count,
    desc,
    exists,
    explode,
    lit,
    map_from_arrays,
    size,
    when,
)

from recordloom.catalog import job
from recordloom.functions.arrays import matching_labels
from recordloom.functions.columns import to_name_list, coalesce_unknown
from recordloom.functions.search import (
    CompoundQuery,
    has_all_words,
    has_any_word,
    has_phrase,
    has_word_matching,
    has_word_prefix,
    text_fields,
)
from recordloom.functions.times import TimestampLike, at, epoch_micros, strictly_between
from recordloom.operators.execution import (
    materialize,
    union_all,
    with_column_evaluated_once,
)
from recordloom.operators.filtering import find, with_matching_requests
from recordloom.operators.nesting import with_page_numbers
from recordloom.operators.paging import filter_by_keys
from recordloom.operators.ranking import top_per_key
from recordloom.plans.periods import NOW
from recordloom.sources.landing import parse_json_records, read_landing_lines
from recordloom.sources.tables import read_table

RECENCY_ORDER = ("activity_at", "message_id")
HISTORY_FIELDS = ("vendor_name", "campaign_name", "content_topic", "activity", "job_id")
LOOKUP_FIELDS = (
    *RECENCY_ORDER,
    "taxonomy_identifier",
    "constituent_identifier",
    "channel",
    "campaign_name",
    "activity",
)
CAMPAIGN_FIELDS = (
    "campaign_name",
    "content_topic",
    "vendor_name",
    "channel",
    "job_id",
    "campaign_id",
)


def refill_notice_search() -> CompoundQuery:
    """Build the default compound query: emails from the last six months, boosting refill notices."""
    sent_at = col("activity_at")
    return CompoundQuery(
        must=[
            has_word_matching("cmnctn_identifier", "comt1.*"),
            (sent_at >= at("2024-11-25")) & (sent_at < at("2025-06-01")),
        ],
        filter=[has_any_word("channel", "email")],
        should=[
            has_any_word("content_topic", "refill café"),
            has_phrase("campaign_name", "follow up"),
            has_any_word(
                ["vendor_name", "campaign_name", "content_topic", "activity"], "notice"
            ),
        ],
    )


@job
def comm_constituent_search(
    spark: SparkSession,
    source: str,
    *,
    searches: str | Sequence[str] = ("", "site", "Screening reminder"),
    channel: str = "sms",
    since: TimestampLike = "2024-07-01",
    until: TimestampLike = NOW,
    limit: int = 50,
    recipients: str | Sequence[str] | None = None,
    page: int = 1,
) -> DataFrame:
    """Return a page of the latest hits and the total hit count per recipient and search text.

    `recipients` restricts the scan to those recipients. Each `page` holds the next `limit` hits.
    """
    recipient = col("constituent_identifier")
    recipient_filter = (
        recipient.isNotNull()
        if recipients is None
        else recipient.isin(to_name_list(recipients))
    )
    messages = read_table(spark, source, "comm_messages").filter(
        recipient_filter
        & col("activity_at").between(at(since), at(until))
        & has_any_word("channel", channel)
    )
    group_keys = ["search_text", "constituent_identifier"]
    clauses = {
        text: has_all_words(HISTORY_FIELDS, text) for text in to_name_list(searches)
    }
    hits = with_matching_requests(messages, "search_text", clauses).select(
        *group_keys, *RECENCY_ORDER
    )
    if recipients is None:
        hits = materialize(hits)
    return (
        top_per_key(
            hits, group_keys, list(map(desc, RECENCY_ORDER)), page * limit, "hit_nbr"
        )
        .filter(col("hit_nbr") > (page - 1) * limit)
        .join(hits.groupBy(*group_keys).agg(count("*").alias("total_hits")), group_keys)
        .select(*group_keys, "hit_nbr", "message_id", "activity_at", "total_hits")
    )


@job
def comm_key_lookup(
    spark: SparkSession,
    source: str,
    *,
    key: str = "constituent_identifier",
    keys: str | Sequence[str] | DataFrame | None = None,
    page_size: int | None = None,
    after: Sequence | None = None,
) -> DataFrame:
    """Look up stored messages whose `key` column is in `keys`, with optional pagination.

    `keys` is a list, applied as a scan filter, or a DataFrame of any size. It defaults to the keys
    in the landed topic files. Pages are sorted newest first and use keyset pagination, so deep
    pages cost no extra: pass the last row's `activity_at` and `message_id` as `after`.
    """
    messages = read_table(spark, source, "comm_messages")
    if keys is None:
        keys = parse_json_records(
            read_landing_lines(spark, source, "comm_topic"), f"`{key}` string"
        )
    matches = filter_by_keys(messages, key, keys, spread_by=["message_id"])
    order = [f"{name}:desc" for name in RECENCY_ORDER] if page_size else []
    return find(
        matches, fields=LOOKUP_FIELDS, order=order, limit=page_size, start_after=after
    )


@job
def comm_campaign_search(
    spark: SparkSession,
    source: str,
    *,
    prefix: str = "p02",
    since: TimestampLike = "2024-09-26",
    until: TimestampLike = "2025-05-30",
    channel: str | None = "email",
    vendors: str | None = "quillora dispatchery",
    page_size: int = 50,
    page: int | None = None,
) -> DataFrame:
    """Search campaign messages by word prefix and paginate the results, newest first.

    `channel` and `vendors` are optional lists of words. Returns all pages unless `page` is set.
    """
    hits = read_table(spark, source, "comm_messages")
    hits = hits.filter(col("activity_at").between(at(since), at(until)))
    for field, terms in (("channel", channel), ("vendor_name", vendors)):
        if terms:
            hits = hits.filter(has_any_word(field, terms))
    output_columns = ["activity_at", "campaign_id", "job_id"]
    hits = hits.filter(has_word_prefix(CAMPAIGN_FIELDS, prefix)).select(
        "message_id", *output_columns
    )

    sort_keys = {
        "age": -epoch_micros("activity_at"),
        "load_age": bitwise_not("message_id"),
    }
    if page is not None:
        hits = (
            hits.orderBy(*map(desc, RECENCY_ORDER))
            .offset((page - 1) * page_size)
            .limit(page_size)
        )
    keyed_hits = materialize(hits).withColumns(sort_keys)
    paged_hits = with_page_numbers(keyed_hits, [], list(sort_keys), page_size)
    if page is not None:
        paged_hits = paged_hits.withColumn("page_nbr", lit(page).cast("bigint"))
    return paged_hits.selectExpr(
        "message_id", "page_nbr", "page_row AS hit_nbr", *output_columns
    )


@job
def comm_compound_search(
    spark: SparkSession, source: str, *, search: CompoundQuery | None = None
) -> DataFrame:
    """Return messages that match a query's required clauses, scored by the clauses they match."""
    search = search or refill_notice_search()
    return (
        read_table(spark, source, "comm_messages")
        .filter(search.matches())
        .select("message_id", "cmnctn_identifier", search.score().alias("score"))
    )


@job
def comm_wildcard_search(
    spark: SparkSession, source: str, *, query: str = "refill notice"
) -> DataFrame:
    """Return messages that contain a query term in any text field, and the fields that matched."""
    messages = read_table(spark, source, "comm_messages")
    clauses = {
        path.replace("`", ""): has_any_word(path, query)
        for path in text_fields(messages.schema)
    }
    return (
        with_column_evaluated_once(messages, "matched_fields", matching_labels(clauses))
        .select("message_id", size("matched_fields").alias("score"), "matched_fields")
        .filter("score > 0")
    )


def _in_spring_period() -> Column:
    return strictly_between(
        "last_updated_at", at("2025-03-06 05:00"), at("2025-05-06 04:00")
    )


def _is_enable_vendor() -> Column:
    return col("vendor_name").startswith("enable")


def _is_channel(channel: str) -> Column:
    return col("channel") == channel


def _has_opened_delivery(delivery_type: str) -> Column:
    return exists(
        "distribution", lambda d: (d["stype"] == delivery_type) & (d["opened"] == "Y")
    )


# Filters for the named queries, which count either messages or deliveries by type.
MESSAGE_COUNT_FILTERS: dict[str, Callable[[], Column]] = {
    "identifier_prefix": lambda: col("cmnctn_identifier").startswith("COMT1")
    & _is_channel("Email"),
    "sms_period": lambda: _is_channel("SMS") & _in_spring_period(),
    "vendor_prefix": _is_enable_vendor,
    "sms_opened_email": lambda: _is_channel("SMS") & _has_opened_delivery("email"),
}
DELIVERY_COUNT_FILTERS: dict[str, Callable[[], Column]] = {
    "vendor_distribution": lambda: _is_enable_vendor() & _in_spring_period(),
}


@job
def comm_query_batch(
    spark: SparkSession,
    source: str,
    *,
    names: str | Sequence[str] = (*MESSAGE_COUNT_FILTERS, *DELIVERY_COUNT_FILTERS),
) -> DataFrame:
    """Run the named message and delivery count queries in a single scan."""
    groups = {}
    for name in to_name_list(names):
        if name in MESSAGE_COUNT_FILTERS:
            groups[name] = when(MESSAGE_COUNT_FILTERS[name](), lit(["all"]))
        elif name in DELIVERY_COUNT_FILTERS:
            groups[name] = when(
                DELIVERY_COUNT_FILTERS[name](), col("distribution.stype")
            )
        else:
            raise ValueError(f"no query is named {name}")
    groups_by_query = map_from_arrays(lit(list(groups)), array(*groups.values()))
    matches = (
        read_table(spark, source, "comm_messages")
        .select(explode(groups_by_query).alias("query_name", "groups"))
        .selectExpr("query_name", "explode(groups) AS group_value", "1L AS total")
    )
    message_query_names = lit(
        [name for name in groups if name in MESSAGE_COUNT_FILTERS]
    ).cast("array<string>")
    zero_counts = spark.tvf.explode(message_query_names).selectExpr(
        "col AS query_name", "'all' AS group_value", "0L AS total"
    )
    return (
        union_all([matches, zero_counts])
        .groupBy("query_name", coalesce_unknown("group_value").alias("group_value"))
        .agg(F.sum("total").alias("total"))
    )
