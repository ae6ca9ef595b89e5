"""Repair the structure of chat conversations at minimum edit cost, with an audit trail."""

from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    posexplode,
    right,
    row_number,
    rtrim,
    sha2,
    spark_partition_id,
    struct,
    substring,
    transform,
    try_subtract,
    try_sum,
    upper,
    when,
)
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from recordloom.functions.arrays import collect_ordered_list
from recordloom.functions.columns import floor_div, coalesce_zero
from recordloom.llm.carrying import (
    PassthroughColumns,
    pack_passthrough,
    unpack_passthrough,
    text_or_empty,
)
from recordloom.llm.role_grammar import (
    ACCEPTED,
    ASSISTANT,
    DELETE,
    END,
    INSERT,
    KEEP,
    OTHER,
    START,
    SYSTEM,
    UNUSABLE,
    USER,
    EditCosts,
    best_parses,
    best_route,
    crossings,
    joined_crossings,
)
from recordloom.operators.execution import (
    materialize,
    materialize_with_metrics,
    required_partitions,
)
from recordloom.operators.joins import join_dimension
from recordloom.operators.ordering import number_rows, with_previous

DEFAULT_COSTS = EditCosts()
FAULTS = ("blank", "duplicate", "truncated")
# Additive metrics: sum them over a conversation's pages to get its totals.
METRIC_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
_VALID_TRANSITIONS = [SYSTEM + USER, USER + ASSISTANT, ASSISTANT + USER]
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SORT_COLUMNS = ["turn", "role", "text"]
_CROSSINGS_SCHEMA = "array<array<long>>"
_REPAIR_SCHEMA = (
    "struct<cost: long, audit: string, steps: array<struct<source: int, role: string>>>"
)


def repair_conversations(
    turns: DataFrame,
    key_cols: PassthroughColumns = ("conv_id",),
    costs: EditCosts = DEFAULT_COSTS,
    page_turns: int = 1_024,
) -> DataFrame:
    """Repair each conversation to an optional system turn, then alternating user/assistant turns.

    Rows are grouped by `key_cols` and ordered by `turn` (nulls first), with ties broken by `role`
    and `text`. Roles are identified by their first letter. A row is `blank` if it contains only
    whitespace, otherwise `duplicate` if its role and text appeared earlier, otherwise `truncated`
    unless it ends in one of `.!?`. Each row is kept, reassigned to user or assistant, or deleted.
    Blank and duplicate rows are always deleted, and empty turns may be inserted. Ties between
    minimum-cost repairs go to the audit string that sorts first in ASCII order.

    Returns one row per conversation with the key, `page_nbr`, `last_page`, counts of missing turn
    numbers (`gaps`), of rows with each fault and of `illegal` role transitions, the repair `cost`,
    an `audit` string of edit initials (Keep, Rerole, Delete, Insert), and the repaired `messages`,
    each with `turn` (null if inserted), `role` and `text`. Conversations longer than `page_turns`
    rows are split into pages, one output row each, and no task holds more than one page of such a
    conversation. The repair is still globally optimal: sum the metrics of the pages and
    concatenate their audits and messages.

    Null roles and texts are treated as empty, and rows with a null key form one conversation.
    Repeated rows count as duplicates. Texts are compared in full, regardless of length. Other
    columns are ignored whatever their names, and empty input produces empty output.
    """
    if page_turns < 2 or min(costs) < 1:
        raise ValueError(
            "a page needs room for two turns, and every cost must be positive"
        )
    role = coalesce(col("role").cast("string"), lit("")).alias("role")
    df = pack_passthrough(
        turns, key_cols, col("turn").cast("long"), role, text_or_empty()
    )
    sizes = df.groupBy("carried").agg(count("*").alias("size"))
    oversized_keys, max_size = materialize_with_metrics(
        sizes.where(col("size") > page_turns), "max(size)"
    )

    short_df = (
        join_dimension(
            df, oversized_keys, "carried", spread_by=_SORT_COLUMNS, how="left_anti"
        )
        if max_size
        else df
    )
    pages = _with_boundary_states(_paginate(_with_context(short_df), page_turns))
    if max_size:
        long_df = df.withColumn("origin", spark_partition_id())
        long_df = join_dimension(
            long_df,
            oversized_keys,
            "carried",
            spread_by=[*_SORT_COLUMNS, "origin"],
            how="inner",
        )
        long_pages = materialize(
            _paginate(_with_context_distributed(long_df), page_turns)
        )
        crossings_udf = _make_row_udf(
            lambda symbols: crossings(symbols, costs), _CROSSINGS_SCHEMA
        )
        segments = long_pages.select(
            "carried", "page", crossings_udf("symbols").alias("crossings")
        )
        boundary_states = _ends(
            segments, required_partitions(max_size, page_turns), page_turns
        )
        pages = pages.unionByName(long_pages.join(boundary_states, ["carried", "page"]))

    repair_udf = _make_row_udf(
        lambda *args: _repair_sequence(*args, costs), _REPAIR_SCHEMA, remember=4_096
    )
    return unpack_passthrough(
        pages.withColumn("repair", repair_udf("symbols", "entry", "exit")),
        (col("page") + 1).alias("page_nbr"),
        "last_page",
        "gaps",
        *FAULTS,
        "illegal",
        "repair.cost",
        "repair.audit",
        transform("repair.steps", _build_message).alias("messages"),
    )


def _with_context(df: DataFrame) -> DataFrame:
    """Add `position`, `previous`, `is_last` and `repeated`. All windows share one shuffle."""
    conversation_window = Window.partitionBy("carried")
    ordered_window = conversation_window.orderBy(*_SORT_COLUMNS)
    numbered_df = df.withColumns(
        {
            "position": row_number().over(ordered_window).cast("long"),
            "previous": lag(struct("turn", "role")).over(ordered_window),
            "is_last": lead(lit(False), default=True).over(ordered_window),
        }
    )
    duplicate_window = Window.partitionBy("carried", "role", "text").orderBy("position")
    return numbered_df.withColumn("repeated", row_number().over(duplicate_window) > 1)


def _with_context_distributed(df: DataFrame) -> DataFrame:
    """Add the same columns as `_with_context` for conversations too long for a single task."""
    sorted_df = materialize(
        df.orderBy("carried", *_SORT_COLUMNS, "origin").withColumn(
            "place", monotonically_increasing_id()
        )
    )
    first_occurrences = sorted_df.groupBy("carried", "role", sha2("text", 256)).agg(
        F.min("place").alias("place"), lit(False).alias("repeated")
    )
    turn_metadata = sorted_df.select("carried", "place", "turn", "role")
    positions = number_rows(turn_metadata, "carried", "place", "position")
    previous_turns = with_previous(
        turn_metadata, "carried", "place", ["turn", "role"], "previous"
    )
    return (
        sorted_df.join(positions.select("place", "position"), "place")
        .join(previous_turns.select("place", "previous"), "place")
        .join(first_occurrences.select("place", "repeated"), "place", "left")
        .fillna({"repeated": True})
        .withColumn("is_last", col("position") == col("size"))
    )


def _paginate(df: DataFrame, page_turns: int) -> DataFrame:
    """Group rows with context columns into pages, with metrics and `symbols` for the parser."""
    last_char = right(rtrim("text", lit(_WHITE_SPACE)), lit(1))
    fault = (
        when(last_char == "", "blank")
        .when(col("repeated"), "duplicate")
        .when(~last_char.isin(*".!?"), "truncated")
    )
    role_initial = substring("role", 1, 1)
    role_symbol = when(
        role_initial.isin(SYSTEM, USER, ASSISTANT), role_initial
    ).otherwise(OTHER)
    symbol = (
        when(isnull("fault"), role_symbol)
        .when(col("fault") == "truncated", upper(role_symbol))
        .otherwise(UNUSABLE)
    )
    transition = concat(substring("previous.role", 1, 1), role_initial)
    missing_turns = greatest(try_subtract("turn", "previous.turn") - 1, lit(0))
    pages = (
        df.withColumn("fault", fault)
        .groupBy("carried", floor_div(col("position") - 1, page_turns).alias("page"))
        .agg(
            collect_ordered_list(
                struct(*_SORT_COLUMNS, symbol.alias("symbol")), "position"
            ).alias("turns"),
            F.max("is_last").alias("last_page"),
            coalesce_zero(try_sum(missing_turns)).alias("gaps"),
            *[count_if(col("fault") == name).alias(name) for name in FAULTS],
            count_if(~transition.isin(_VALID_TRANSITIONS)).alias("illegal"),
        )
    )
    return pages.withColumn(
        "symbols", concat_ws("", "turns.symbol", when(col("last_page"), END))
    )


def _with_boundary_states(segments: DataFrame) -> DataFrame:
    """Add `entry` and `exit` states to segments that each cover a whole conversation."""
    return segments.withColumns({"entry": lit(START), "exit": lit(ACCEPTED)})


def _ends(segments: DataFrame, max_pages: int, fan_in: int) -> DataFrame:
    """Find the top-level parser states at which the optimal repair enters and exits each `page`.

    Each conversation has at most `max_pages` pages. Their crossings are merged by tree reduction,
    `fan_in` at a time, and the optimal route is then propagated back down to the pages.
    """
    parent = floor_div(col("page"), fan_in).alias("parent")
    parents = (
        segments.groupBy("carried", parent)
        .agg(collect_ordered_list("crossings", "page").alias("parts"))
        .withColumnRenamed("parent", "page")
    )
    if max_pages <= fan_in:
        parents = _with_boundary_states(parents)
    else:
        parents = materialize(parents)
        merged_crossings = _make_row_udf(joined_crossings, _CROSSINGS_SCHEMA)(
            "parts"
        ).alias("crossings")
        parent_states = _ends(
            parents.select("carried", "page", merged_crossings),
            required_partitions(max_pages, fan_in),
            fan_in,
        )
        parents = parents.join(parent_states, ["carried", "page"])
    route = _make_row_udf(best_route, _CROSSINGS_SCHEMA)("parts", "entry", "exit")
    return parents.select(
        "carried", "page", posexplode(route).alias("part", "taken")
    ).selectExpr(
        "carried",
        f"page * {fan_in:d} + part AS page",
        "taken[0] AS entry",
        "taken[1] AS exit",
    )


def _repair_sequence(
    symbols: str, entry_state: int, exit_state: int, costs: EditCosts
) -> tuple:
    """Return the cost, the audit string, and each message's source index and new role, if any."""
    parse = best_parses(symbols, entry_state, costs)[exit_state]
    source_indices = iter(range(len(symbols)))
    roles = iter(parse.roles)
    steps = []
    for edit in parse.audit:
        source_index = None if edit == INSERT else next(source_indices)
        if edit != DELETE:
            role_initial = next(roles)
            steps.append(
                (source_index, None if edit == KEEP else _ROLE_NAMES[role_initial])
            )
    return parse.cost, parse.audit, steps


def _build_message(step: Column) -> Column:
    source = get("turns", step["source"])
    return struct(
        source["turn"].alias("turn"),
        coalesce(step["role"], source["role"]).alias("role"),
        coalesce(source["text"], lit("")).alias("text"),
    )


def _make_row_udf(
    row_fn: Callable, return_type: str, remember: int = 0
) -> Callable[..., Column]:
    """Wrap a row-wise function as an Arrow UDF, with an optional LRU cache of size `remember`.

    Intended for small values; message texts never leave the JVM.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fn = lru_cache(remember)(row_fn) if remember else row_fn
        for batch in batches:
            yield pa.array([fn(*row.values()) for row in batch.to_pylist()], arrow_type)

    return lambda *columns: arrow_udf(map_batches, return_type)(struct(*columns))
