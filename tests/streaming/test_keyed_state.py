"""Tests for stateful streams backed by Spark's state store, using synthetic data."""

import json
import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, nullif

from recordloom.operators.execution import materialize, sample_about
from recordloom.sources.store import Store
from recordloom.sources.tables import stream_table
from recordloom.streaming.assembly import AssemblyPlan, claim_cdc_assembly
from recordloom.streaming.asset_state import asset_state_stream, follow_lane
from recordloom.streaming.changes import change_audit_log
from recordloom.streaming.claims import (
    UPDATE_SCHEMA,
    claim_change_history,
    claim_notice_suppression,
    history_entries,
)
from recordloom.streaming.keyed_state import (
    INPUT_BYTES_PER_GROUP,
    KEYS_PER_GROUP,
    MIN_GROUPS,
    plan_fold_groups,
    plan_key_groups,
    with_previous_rows,
)
from recordloom.streaming.runner import run_stream, with_adjacent_log_rows
from tests.tables import collect_dicts, make_rows, spoilt, collect_sorted_tuples, when

ORDERS_ASSEMBLY_PLAN = AssemblyPlan(
    "shop.raw", "order_id", ["state"], "items", "item_id", ["colour"]
)


def make_reading(
    reading_id: int, arrival_hour: int, event_day: int, **measures
) -> dict:
    timestamps = {
        "arrival_ts": when(f"2025-06-20 {arrival_hour:02d}:00"),
        "ts": when(f"2025-06-{event_day:02d}"),
    }
    return {
        "reading_id": reading_id,
        "device_id": "d",
        "measures": json.dumps(measures),
        **timestamps,
    }


def make_change_event(
    seq: int, operation: str = "update", key: str = "k", **document
) -> dict:
    metadata = {"ns": "shop.raw", "document_key": key, "operation_type": operation}
    return {
        "seq": seq,
        "full_document": json.dumps(document) if document else None,
    } | metadata


def stored_files(output: str) -> list[Path]:
    """Return the data files of every table except `lanes`, which is read once at stream startup."""
    tables = json.loads(max(Path(output, "manifests").glob("*.json")).read_text())[
        "tables"
    ]
    folders = [
        f["name"] for name in tables.keys() - {"lanes"} for f in tables[name]["folders"]
    ]
    return [
        file
        for name in folders
        for file in Path(output, "data", name).glob("*.parquet")
    ]


def fold_readings(
    batches: list[list[tuple]], initial_ts: int | None, settle_after: int | None
) -> tuple:
    """Return one lane's final state and partial result for `(arrival, id, ts, field)` readings."""
    initial_rows = [{"asset_id": "a", "asset": "", "updated_at": initial_ts}]
    state, partial_results = follow_lane(None, initial_rows, None, settle_after)
    for batch in batches:
        entries = [
            {
                "arrival": arrival,
                "reading_id": n,
                "ts": ts,
                "fields": {field: n},
                "own": True,
            }
            for arrival, n, ts, field in batch
        ]
        state, partial_results = follow_lane(
            json.loads(json.dumps(state)), entries, None, settle_after
        )
    return state, partial_results[0]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 9), st.integers(1, 9), st.sampled_from("xyz")),
        min_size=1,
    ),
    st.none() | st.integers(0, 9),
    st.integers(1, 4),
)
def test_lane_result_matches_sequential_processing(samples, initial_ts, num_batches):
    readings = [
        (arrival, n, ts, field) for n, (arrival, ts, field) in enumerate(samples)
    ]
    latest_ts = initial_ts or 0
    applied_count = 0
    expected_fields = {}
    for _, reading_id, ts, field in sorted(readings):
        if ts > latest_ts:
            latest_ts, applied_count, expected_fields[field] = (
                ts,
                applied_count + 1,
                reading_id,
            )
    _, result = fold_readings(
        [readings[n::num_batches] for n in range(num_batches)], initial_ts, None
    )
    updates = [entry for entry in result["measured"] if entry["ts"] > (initial_ts or 0)]
    assert {
        entry["field_name"]: entry["field_value"] for entry in updates
    } == expected_fields
    assert (result["applied"], result["received"]) == (applied_count, len(readings))


def test_settle_after_bounds_state_and_preserves_results_within_allowed_lateness():
    rng = random.Random(1)
    readings = [(n, n, n + rng.randrange(9), rng.choice("xyz")) for n in range(500)]
    readings.sort(key=lambda reading: reading[0] + rng.randrange(10))
    batches = [readings[start : start + 7] for start in range(0, len(readings), 7)]
    state, result = fold_readings(batches, 40, settle_after=10)
    assert len(state["advancing"]) <= 11
    assert result == fold_readings(batches, 40, None)[1]


def test_hot_device_is_salted_and_late_data_does_not_read_stored_tables(
    spark, source, output
):
    initial_state = make_rows("field_name field_value", ("mode", "idle"), ("x", "1"))
    source(
        assets=[
            {
                "asset_id": "a",
                "device_id": "d",
                "vendor": "v",
                "current_state": initial_state,
            }
        ]
    )
    source(
        assets=[{"asset_id": "b", "device_id": "d", "updated_at": when("2025-06-25")}]
    )
    hourly_readings = [
        make_reading(n, n, n, power=n, mode=f"m{n}" if n > 10 else None)
        for n in range(1, 21)
    ]
    asset_state_stream(
        spark, source(telemetry=hourly_readings), output=output, hot_devices=["d"]
    )
    assert collect_sorted_tuples(Store(spark, output).read("lanes")) == [("d", 16)]

    # This late reading is sixth in arrival order, and its newer event time supersedes all later arrivals.
    source_dir = source(telemetry=[make_reading(99, 5, 22, air_temp=1.5)])
    with spoilt(stored_files(output)):
        result_df = asset_state_stream(spark, source_dir, output=output)
    assert collect_sorted_tuples(result_df) == [
        ("a", when("2025-06-22"), 6, 15, "1.5", "5", "idle"),
        ("b", when("2025-06-25"), 0, 21, None, None, None),
    ]
    (asset,) = collect_dicts(
        Store(spark, output).read("assets").filter("asset_id = 'a'")
    )
    field_names = [entry["field_name"] for entry in asset["current_state"]]
    assert (asset["vendor"], field_names) == ("v", ["mode", "x", "air_temp", "power"])


def test_devices_share_state_rows_without_mixing_readings(spark, source, output):
    device_ids = [f"d{n:04d}" for n in range(2_000)]
    source(
        assets=[
            {"asset_id": device_id, "device_id": device_id} for device_id in device_ids
        ]
    )
    source(assets=[{"asset_id": "unequipped"}])
    readings = [
        make_reading(n, 2, 10, mode=device_id) | {"device_id": device_id}
        for n, device_id in enumerate(device_ids)
    ]
    edge_cases = [
        readings[0],
        readings[1] | {"device_id": None},
        readings[2] | {"measures": None},
    ]
    asset_state_stream(spark, source(telemetry=readings + edge_cases), output=output)

    earlier_arrivals = [
        make_reading(5_000 + n, 1, 11, power=n) | {"device_id": device_ids[1]}
        for n in range(600)
    ]
    assert collect_sorted_tuples(
        asset_state_stream(spark, source(telemetry=earlier_arrivals), output=output)
    ) == [
        (device_ids[0], when("2025-06-10"), 1, 1, None, None, device_ids[0]),
        (device_ids[1], when("2025-06-11"), 1, 600, None, "0", None),
        *[
            (device_id, when("2025-06-10"), 1, 0, None, None, device_id)
            for device_id in device_ids[2:]
        ],
        ("unequipped", None, 0, 0, None, None, None),
    ]
    assert (
        spark.read.format("statestore").load(f"{output}/position").count()
        < len(device_ids) / 10
    )


def test_hot_parent_is_chunked_and_batch_does_not_read_stored_tables(
    spark, source, output
):
    item_events = [
        make_change_event(n, order_id="hot", item_id=f"i{n:03d}", colour="red")
        for n in range(10, 210)
    ]
    initial_df = claim_cdc_assembly(
        spark,
        source(change_events=item_events),
        output=output,
        plan=ORDERS_ASSEMBLY_PLAN,
    )
    assert initial_df.count() == 0

    later_events = [
        make_change_event(301, order_id="hot", state="new"),
        make_change_event(300, order_id="hot", state="old"),
        make_change_event(302, order_id="hot", item_id="i010", colour="blue"),
        make_change_event(1, order_id="hot", item_id="i011", colour="outdated"),
        make_change_event(303, order_id="unknown", item_id="i"),
    ]
    with spoilt(stored_files(output)):
        assembled_df = claim_cdc_assembly(
            spark,
            source(change_events=later_events),
            output=output,
            plan=ORDERS_ASSEMBLY_PLAN,
        )
    assert collect_sorted_tuples(assembled_df, "order_id", "state", "items.colour") == [
        ("hot", "new", ["blue"] + ["red"] * 199)
    ]
    store = Store(spark, output)
    assert (
        max(len(chunk["items"]) for chunk in collect_dicts(store.read("documents")))
        < 50
    )
    assert store.read("raw_records").count() == 205
    assert collect_sorted_tuples(
        store.read("raw_records").filter("NOT processed"), "seq"
    ) == [(303,)]


def test_in_order_delete_resolves_document_without_log_lookup(
    spark, source, output, monkeypatch
):
    change_audit_log(
        spark,
        source(change_events=[make_change_event(1, a=1), make_change_event(2, a=2)]),
        output=output,
    )
    lookups, original_read = [], Store.read

    def spy(store, name, matching=None):
        lookups.extend([name] if matching else [])
        return original_read(store, name, matching)

    monkeypatch.setattr(Store, "read", spy)
    source_dir = source(
        change_events=[
            make_change_event(2, a=2),
            make_change_event(3),
            make_change_event(4, "delete"),
        ]
    )
    audit_df = change_audit_log(spark, source_dir, output=output)
    assert collect_sorted_tuples(audit_df, "seq", "logged_document")[2:] == [
        (3, "ERROR Missing document"),
        (4, '{"a": 2}'),
    ]
    assert not lookups


def test_each_update_is_compared_with_its_claim(spark, source, output):
    def process_updates(*rows: tuple) -> list[tuple]:
        updates = make_rows(
            "update_id claim_id sequence_id plan_id claim_status_text", *rows
        )
        history_df = claim_change_history(
            spark, source(claim_updates=updates), output=output
        )
        return collect_sorted_tuples(
            history_df, "update_id", "field_name", "old_value", "new_value"
        )

    initial_claims = [
        (1, "c", 0, "gone", None),
        (2, "c", 1, "p", None),
        (3, "new", 1, "p", "initiating"),
    ]
    source(
        claims=make_rows(
            "id claim_id sequence_id plan_id claim_status_text", *initial_claims
        )
    )
    first_batch = [
        (10, "c", 1, "q"),
        (30, "c", 2, "p"),
        (11, "new", 1, "r", "initiating"),
        (12, "no", 1),
    ]
    assert process_updates(*first_batch) == [
        (10, "plan_id", "p", "q"),
        (11, "plan_id", "p", "r"),
    ]
    assert process_updates(
        (20, "c", 7, None), (40, "new", 2, "s", "initiating"), first_batch[0]
    ) == [
        (10, "plan_id", "p", "q"),
        (20, "plan_id", "p", None),
        (20, "sequence_id", "2", "7"),
        (30, "sequence_id", "8", "2"),
        (40, "plan_id", "p", "s"),
    ]
    claims_df = Store(spark, output).read("claims")
    assert collect_sorted_tuples(claims_df, "claim_id", "sequence_id", "plan_id") == [
        ("c", 3, "p"),
        ("new", 3, "p"),
    ]


@pytest.mark.parametrize("claims", [1, 200])
def test_updates_are_sampled_only_when_claim_id_is_skewed(
    unbroadcast, source, monkeypatch, claims
):
    scanned_counts = []

    def spy(rows, size):
        scanned_counts.append(rows.count())
        return sample_about(rows, size)

    for module in ("joins", "ordering"):
        monkeypatch.setattr(f"recordloom.operators.{module}.sample_about", spy)
    source(
        claims=make_rows(
            "id claim_id sequence_id", *[(n, f"c{n}", 1) for n in range(claims)]
        )
    )
    updates = [(n, f"c{n % claims}", 0) for n in range(400)]
    source_dir = source(
        claim_updates=make_rows("update_id claim_id sequence_id", *updates)
    )
    history_df = claim_change_history(unbroadcast, source_dir)
    assert collect_sorted_tuples(history_df, "update_id", "old_value") == [
        (n, "1") for n in range(400)
    ]
    assert sum(scanned_counts) == (800 if claims == 1 else 0)


def test_history_join_prunes_untracked_claim_fields(spark):
    updates_df = spark.createDataFrame([], f"{UPDATE_SCHEMA}, fresh boolean")
    claims_df = spark.createDataFrame(
        [], f"claim_id string, claim struct<{UPDATE_SCHEMA}>"
    )
    plan = (
        history_entries(updates_df, claims_df, skewed=False)
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    while plan.nodeName() != "Join":
        plan = plan.child()
    right_schema = plan.right().schema().catalogString()
    assert "plan_id" in right_schema
    assert "notes" not in right_schema


def test_first_batch_is_read_from_log_without_extra_copy(spark, output):
    store = Store(spark, output)
    rows = [(1, "a", False), (1, "a", False), (2, None, False)]
    batch_df = spark.newSession().createDataFrame(
        rows, "id bigint, key string, recalled boolean"
    )
    result_df = with_adjacent_log_rows(
        store, "log", batch_df, ["key"], "id", lit(True), append=True
    )
    assert collect_sorted_tuples(result_df) == [(1, "a", True), (2, None, True)]
    assert set(result_df.inputFiles()) == set(store.read("log").inputFiles())
    assert result_df.sparkSession is batch_df.sparkSession


@pytest.mark.parametrize("starts_empty", [False, True])
def test_history_handles_duplicates_null_keys_and_null_values(
    spark, source, output, starts_empty
):
    source(
        claims=make_rows(
            "id claim_id sequence_id", (1, "c", 1), (2, None, 1), (3, "quiet", 1)
        )
    )
    if starts_empty:
        assert (
            claim_change_history(spark, source(claim_updates=[]), output=output).count()
            == 0
        )
    updates = [
        (1, "c", 5),
        (1, "c", 5),
        (2, None, 5),
        (3, "unknown", 5),
        (4, "c", None),
    ]
    source_dir = source(
        claim_updates=make_rows("update_id claim_id sequence_id", *updates)
    )
    history_df = claim_change_history(spark, source_dir, output=output)
    store = Store(spark, output)
    assert collect_sorted_tuples(history_df, "update_id", "old_value", "new_value") == [
        (1, "1", "5"),
        (4, "6", None),
    ]
    assert collect_sorted_tuples(store.read("updates"), "update_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert collect_sorted_tuples(store.read("claims"), "id", "sequence_id") == [
        (1, None),
        (2, 1),
        (3, 1),
    ]


def test_claims_sharing_state_rows_are_looked_up_by_key(spark, source, output):
    claims = [(n, f"c{n}", n) for n in range(40_000)]
    source(claims=make_rows("id claim_id sequence_id", *claims))
    for updates in (claims[:500], [(1_000 + n, f"c{n}", -1) for n in range(1_000)]):
        source_dir = source(
            claim_updates=make_rows("update_id claim_id sequence_id", *updates)
        )
        history_df = claim_change_history(spark, source_dir, output=output)
    expected = [(1_000 + n, str(n + (n < 500)), "-1") for n in range(1_000)]
    assert (
        collect_sorted_tuples(history_df, "update_id", "old_value", "new_value")
        == expected
    )
    assert (
        spark.read.format("statestore").load(f"{output}/position").count()
        < len(claims) / 2
    )


def test_previous_rows_are_isolated_per_key_within_a_group(spark, source, output):
    def get_previous_rows(*rows: tuple) -> list[tuple]:
        source_dir = source(claims=make_rows("claim_id id", *rows))
        store = Store(spark, output)
        stream_df = stream_table(
            spark, source_dir, "claims", "claim_id string, id bigint"
        )
        with_previous_df = with_previous_rows(
            stream_df, "claim_id", nullif("id", lit(-1)), groups=1
        )
        run_stream(
            with_previous_df, store, lambda batch_df: store.replace("last", batch_df)
        )
        return collect_sorted_tuples(
            store.read("last").filter("recalled"), "claim_id", "id"
        )

    # Consecutive IDs this large are equal when cast to double. ID -1 maps to a null rank.
    large_id = 2**60
    assert (
        get_previous_rows(("a", large_id), ("a", 1), ("b", -7), ("c", -1), ("quiet", 3))
        == []
    )
    assert get_previous_rows(("a", large_id + 1), ("b", -1), ("c", 0)) == [
        ("a", large_id),
        ("b", -7),
    ]
    assert get_previous_rows(("a", 2), ("b", 9), ("c", -1)) == [
        ("a", large_id + 1),
        ("b", -7),
        ("c", 0),
    ]
    assert get_previous_rows(("a", -1), ("quiet", 4)) == [
        ("a", large_id + 1),
        ("quiet", 3),
    ]


def test_key_group_count_scales_with_initial_input_then_stays_fixed(spark, output):
    keys_df = spark.range(3 * MIN_GROUPS * KEYS_PER_GROUP)
    assert plan_key_groups(Store(spark), lambda: spark.range(0)) == MIN_GROUPS
    assert plan_key_groups(Store(spark, output), lambda: keys_df) == 3 * MIN_GROUPS
    assert (
        plan_key_groups(Store(spark, output), lambda: spark.range(0)) == 3 * MIN_GROUPS
    )


def test_fold_group_count_scales_with_initial_input_then_stays_fixed(spark, output):
    bigints_df = spark.range(5_000 * INPUT_BYTES_PER_GROUP // 8)
    assert 1 < plan_fold_groups(Store(spark), lambda: spark.range(0)) < 5_000
    assert plan_fold_groups(Store(spark, output), lambda: bigints_df) == 5_000
    assert plan_fold_groups(Store(spark, output), lambda: spark.range(0)) == 5_000


def test_stream_started_without_fold_groups_stays_ungrouped(spark, output):
    with Store(spark, output).transaction(batch_id=0):
        pass
    assert plan_fold_groups(Store(spark, output), lambda: spark.range(0)) is None


def test_notices_use_updated_preference_without_rereading_members(
    spark, source, output
):
    preferences = [
        (1, "m", "mail"),
        (2, "m", "sms"),
        (3, "quiet", "none"),
        (4, "vague", "SMS"),
    ]
    source_dir = source(
        members=make_rows("id member_id contact_preference", *preferences),
        claim_updates=make_rows(
            "update_id member_id", (1, "m"), (1, "m"), (2, "who"), (3, None)
        ),
    )
    claim_notice_suppression(spark, source_dir, output=output)
    with spoilt(Path(source_dir).glob("members.parquet/*")):
        later_updates = make_rows(
            "update_id member_id", (1, "m"), (4, "m"), (5, "quiet"), (6, "vague")
        )
        source(members=make_rows("id member_id contact_preference", (5, "m", "email")))
        notices_df = claim_notice_suppression(
            spark, source(claim_updates=later_updates), output=output
        )
    assert collect_sorted_tuples(
        notices_df, "update_id", "outcome", "channel", "reason"
    ) == [
        (1, "sent", "sms", None),
        (2, "suppressed", None, "unknown_member"),
        (3, "suppressed", None, "unknown_member"),
        (4, "sent", "email", None),
        (5, "suppressed", None, "opted_out"),
        (6, "suppressed", None, "no_preference"),
    ]


def test_batch_scratch_tables_are_cleaned_up(spark, source, output):
    long_lived_df = materialize(spark.range(1))
    store = Store(spark, output)
    files = []
    for row_id in range(4):
        source_dir = source(claims=[{"id": row_id}])

    def process_batch(batch_df):
        scratch_df = materialize(batch_df)
        files.extend(Path(urlparse(file).path) for file in scratch_df.inputFiles())
        assert files[-1].exists()
        store.append("seen", scratch_df)

    run_stream(
        stream_table(spark, source_dir, "claims", "id bigint", 1), store, process_batch
    )
    assert [file.parents[1].exists() for file in files] == [False] * 4
    assert (store.read("seen").count(), long_lived_df.count()) == (4, 1)
