"""Parse headerless SKU rank and market segment feed files and apply them to cards."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat,
    count,
    expr,
    isnotnull,
    lit,
    size,
    struct,
    when,
)

from recordloom.catalog import job
from recordloom.functions import parsing
from recordloom.functions.arrays import array_length, coalesce_empty
from recordloom.functions.columns import floor_to, coalesce_zero
from recordloom.functions.times import TimestampLike, at
from recordloom.operators.execution import (
    materialize,
    materialize_with_metrics,
    union_all,
)
from recordloom.operators.joins import join_dimension
from recordloom.operators.merging import MergeRule
from recordloom.operators.nesting import embed_many
from recordloom.operators.ordering import with_running_sums
from recordloom.operators.ranking import first_per_key
from recordloom.plans.periods import NOW
from recordloom.sources.landing import (
    FILE_ORDER,
    parse_delimited_records,
    read_landing_lines,
    get_latest_records,
)
from recordloom.sources.store import Store
from recordloom.sources.tables import read_table


def _parse_code(text: Column) -> Column:
    return text


def _parse_integer_or_zero(text: Column) -> Column:
    return when(text == "", 0).otherwise(parsing.integer(text))


# Field parsers for each feed type, in the order the fields appear on a line.
LAYOUTS = {
    "sku_rank": {
        "card_nbr": parsing.digits,
        "rank_type_cd": _parse_code,
        "sku_nbr": parsing.integer,
        "sku_rank_nbr": parsing.integer,
        "sku_rank_score": parsing.number,
        "create_dttm": parsing.timestamp,
    },
    "market_segment": {
        "card_nbr": parsing.digits,
        "market_cd": _parse_code,
        "seg_id": parsing.integer,
        "ad_dt": parsing.date,
        "ad_version_cd": _parse_code,
        "latest_purch_dt": parsing.date,
        "earliest_purch_dt": parsing.date,
        "home_store_nbr": _parse_integer_or_zero,
        "tgt_geo_mkt_cd": _parse_code,
    },
}
RANK_FIELDS = list(LAYOUTS["sku_rank"])[1:]
SEGMENT_FIELDS = list(LAYOUTS["market_segment"])[1:]
CARD_MERGE_RULE = MergeRule(["card_nbr"])


def read_feed_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read all feed lines, with one struct column per layout that is null unless the line matches."""
    return parse_delimited_records(read_landing_lines(spark, source, *LAYOUTS), LAYOUTS)


def get_valid_lines(lines: DataFrame, kind: str) -> DataFrame:
    """Return the lines that match the `kind` layout, with its fields flattened into columns."""
    valid_lines = lines.filter((col("file_kind") == kind) & isnotnull(kind))
    return valid_lines.select(*FILE_ORDER, f"{kind}.*")


def get_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the file position and raw text of the lines that match no layout."""
    is_invalid = " AND ".join(f"{kind} IS NULL" for kind in LAYOUTS)
    return lines.filter(is_invalid).select(*FILE_ORDER, "line")


def apply_feeds(cards: DataFrame, lines: DataFrame, now: TimestampLike) -> DataFrame:
    """Overwrite segments, append new ranks, and set `updated_at` for the cards in the feeds.

    `cards` must include the audit columns `ranks_added` (a cumulative count) and `updated_at`.
    """
    segments = get_latest_records(
        get_valid_lines(lines, "market_segment"), "card_nbr"
    ).select("card_nbr", struct(*SEGMENT_FIELDS).alias("new_segment"))
    ranks = get_valid_lines(lines, "sku_rank").withColumn("rank", struct(*RANK_FIELDS))
    # Find existing ranks with a join: comparing arrays takes quadratic time on very long lists.
    join_keys = ["card_nbr", "rank"]
    existing_ranks = (
        cards.join(ranks.select("card_nbr").distinct(), "card_nbr", "left_semi")
        .selectExpr("card_nbr", "explode(sku_ranks) AS rank", "true AS held")
        .distinct()
    )
    enriched_cards = embed_many(
        cards.join(segments, "card_nbr", "left"),
        first_per_key(ranks, join_keys, FILE_ORDER).join(
            existing_ranks, join_keys, "left"
        ),
        "offered",
        key="card_nbr",
        child_key="card_nbr",
        item=expr("if(held, NULL, rank)"),
        order=FILE_ORDER,
    ).withColumn("added", array_compact("offered"))
    has_ranks = size("offered") > 0
    merged_ranks = concat(coalesce_empty("sku_ranks"), "added")
    is_in_feed = has_ranks | col("new_segment").isNotNull()
    updates = {
        "market_segment": coalesce("new_segment", "market_segment"),
        "sku_ranks": when(has_ranks, merged_ranks).otherwise(col("sku_ranks")),
        "ranks_added": col("ranks_added") + size("added"),
        "updated_at": when(is_in_feed, at(now)).otherwise(col("updated_at")),
    }
    return enriched_cards.withColumns(updates).select(*cards.columns)


def iter_file_batches(lines: DataFrame, lines_per_step: int) -> Iterator[DataFrame]:
    """Batch whole files in order, about `lines_per_step` lines each, one disk partition per batch."""
    line_counts = materialize(lines.groupBy("file_path").count())
    totals = with_running_sums(line_counts, [], "file_path", up_to={"total": "count"})
    steps = totals.selectExpr(
        "file_path", f"(total - count) DIV {lines_per_step:d} AS step"
    )
    steps, max_step = materialize_with_metrics(steps, "coalesce(max(step), -1)")
    staged = materialize(
        join_dimension(lines, steps, "file_path", spread_by="line_nbr"), "step"
    )
    batches = (
        staged.filter(col("step") == step).drop("step") for step in range(max_step + 1)
    )
    return (batch for batch in batches if not batch.isEmpty())


@job
def card_feed_load(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Load the feeds into `sku_rank` and `market_segment`, and invalid lines into `quarantine`."""
    lines = materialize(read_feed_lines(spark, source))
    tables = {kind: get_valid_lines(lines, kind) for kind in LAYOUTS}
    written = Store(spark, output).replace_all(
        {**tables, "quarantine": get_invalid_lines(lines)}
    )
    return union_all(written.values()).select(
        *FILE_ORDER,
        isnotnull("card_nbr").alias("is_valid"),
        "card_nbr",
        "sku_nbr",
        "sku_rank_nbr",
        "sku_rank_score",
        "create_dttm",
        "market_cd",
        "ad_dt",
        "home_store_nbr",
    )


@job
def card_profile_merge(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    ranks_per_page: int | None = None,
) -> DataFrame:
    """Join cards to their feed segments and ranks, and upsert them into `card_profiles`.

    If `ranks_per_page` is set, a card with more ranks than that is split across multiple rows.
    """
    lines = read_feed_lines(spark, source)
    segment = struct("market_cd", "seg_id", "home_store_nbr", "tgt_geo_mkt_cd")
    segments = get_latest_records(
        get_valid_lines(lines, "market_segment"), "card_nbr"
    ).select("card_nbr", segment.alias("market_segment"))
    cards = read_table(spark, source, "cards").select("card_nbr", "card_status")
    profiles = embed_many(
        cards.join(segments, "card_nbr", "left"),
        get_valid_lines(lines, "sku_rank"),
        "recommended_skus",
        key="card_nbr",
        child_key="card_nbr",
        item=struct("rank_type_cd", "sku_nbr", "sku_rank_nbr", "sku_rank_score"),
        order=FILE_ORDER,
        page_size=ranks_per_page,
    ).withColumn("profile_version", lit("1.1"))
    store = Store(spark, output)
    if store.has("card_profiles"):
        unmatched = store.read("card_profiles").join(cards, "card_nbr", "left_anti")
        profiles = union_all([profiles, unmatched])
    return store.replace("card_profiles", profiles)


@job
def card_file_update(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    now: TimestampLike = NOW,
    lines_per_step: int | None = None,
) -> DataFrame:
    """Incrementally update the stored `cards` from feed files not yet in `applied_files`.

    Each batch commits its cards, `quarantine` rows and checkpoint atomically, so an interrupted run
    can resume. A batch contains whole files, by default all pending ones. After the initial load,
    each batch shuffles and writes only the cards that its lines reference.
    """
    store = Store(spark, output)
    pending = read_landing_lines(spark, source, *LAYOUTS)
    if store.has("applied_files"):
        applied = store.read("applied_files")
        pending = join_dimension(
            pending, applied, "file_path", spread_by="line_nbr", how="left_anti"
        )
    audit_columns = {
        "ranks_added": lit(0),
        "updated_at": lit(None).cast("timestamp_ntz"),
    }
    cards = read_table(spark, source, "cards").withColumns(audit_columns)

    for batch in (
        iter_file_batches(pending, lines_per_step) if lines_per_step else [pending]
    ):
        lines = materialize(parse_delimited_records(batch, LAYOUTS))
        checkpoint = lines.filter("line_nbr = 1").select(
            "file_path", at(now).alias("applied_at")
        )
        with store.transaction():
            if store.has("cards"):
                matched = store.read(
                    "cards", matching=lines.select(_line_card_number()).distinct()
                )
                store.merge(
                    "cards",
                    apply_feeds(materialize(matched), lines, now),
                    CARD_MERGE_RULE,
                )
            else:
                store.replace("cards", apply_feeds(cards, lines, now))
            store.append_all(
                {"quarantine": get_invalid_lines(lines), "applied_files": checkpoint}
            )
    return (store.read("cards") if store.has("cards") else cards).select(
        "card_nbr",
        "market_segment.market_cd",
        "market_segment.home_store_nbr",
        array_length("sku_ranks").alias("rank_count"),
        "ranks_added",
        isnotnull("updated_at").alias("touched"),
    )


@job
def card_range_fanout(
    spark: SparkSession, source: str, *, width: int = 1_000_000
) -> DataFrame:
    """Compute the segment-rank join fan-out per card number range from row counts alone."""
    counts_per_card = (
        read_feed_lines(spark, source)
        .groupBy(_line_card_number())
        .agg(
            count("market_segment").alias("segments"), count("sku_rank").alias("ranks")
        )
    )
    range_start = floor_to(parsing.key_number("card_nbr") - 1, width)
    return (
        read_table(spark, source, "cards")
        .select("card_nbr", range_start.alias("range_start"))
        .filter("range_start IS NOT NULL")
        .join(counts_per_card, "card_nbr", "left")
        .groupBy("range_start")
        .agg(
            count("*").alias("card_count"),
            coalesce_zero(F.sum("segments")).alias("segment_lines"),
            coalesce_zero(F.sum("ranks")).alias("rank_lines"),
            coalesce_zero(expr("sum(segments * ranks)")).alias("joined_rows"),
        )
    )


def _line_card_number() -> Column:
    return coalesce(*[f"{kind}.card_nbr" for kind in LAYOUTS]).alias("card_nbr")
