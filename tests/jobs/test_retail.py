"""Tests for card, message and monitoring jobs: options, output tables and idempotency."""

import math
import random
from pathlib import Path

import pytest

from recordloom.catalog import get_job_sql
from recordloom.plans.messages.searches import comm_campaign_search, comm_query_batch
from recordloom.plans.messages.retention import comm_retention
from recordloom.plans.messages.upkeep import comm_non_medicaid_view, refresh_views
from recordloom.plans.monitoring.samples import collection_growth_alerts
from recordloom.plans.retail import feeds
from recordloom.plans.retail.affinity import AffinityModel, sku_affinity_model
from recordloom.plans.retail.ranks import sku_rank_export
from recordloom.plans.retail.shelves import (
    card_sample_recommendations,
    card_shelf_build,
)
from recordloom.sources.store import Store
from tests.comparison import assert_matches_sql
from tests.tables import (
    create_dataframe,
    make_landing_file_rows,
    read_sample_rows,
    collect_sorted_tuples,
    when,
)


def test_file_update_resumes_after_failure(spark, tiny, output, monkeypatch):
    original_apply_feeds = feeds.apply_feeds
    calls = []

    def fail_on_second_call(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return original_apply_feeds(*args)

    monkeypatch.setattr(feeds, "apply_feeds", fail_on_second_call)
    with pytest.raises(RuntimeError, match="stopped"):
        feeds.card_file_update(spark, tiny, output=output, lines_per_step=100)
    files = sorted(
        (f["file_path"],)
        for f in read_sample_rows("landing_files")
        if f["file_kind"] in feeds.LAYOUTS
    )
    applied_files = collect_sorted_tuples(
        Store(spark, output).read("applied_files"), "file_path"
    )
    assert (
        0 < len(applied_files) < len(files)
        and applied_files == files[: len(applied_files)]
    )

    result_df = feeds.card_file_update(spark, tiny, output=output)
    assert_matches_sql(result_df, get_job_sql(feeds.card_file_update), tiny)
    assert (
        collect_sorted_tuples(Store(spark, output).read("applied_files"), "file_path")
        == files
    )
    rerun_df = feeds.card_file_update(spark, f"store:{output}|{tiny}")
    assert collect_sorted_tuples(rerun_df.drop("ranks_added")) == collect_sorted_tuples(
        result_df.drop("ranks_added")
    )


def test_malformed_feed_lines_are_quarantined_with_raw_text(spark, source, output):
    # Synthetic input with deliberately malformed lines.
    valid_line = "7,geo,1,2,0.5,2025-06-28 05:00:00"
    malformed_lines = [
        valid_line + ",",
        valid_line[:-9],
        f" {valid_line}",
        valid_line.replace("06-28", "02-30"),
        valid_line.replace("0.5", "NaN"),
    ]
    files = make_landing_file_rows(
        "sku_rank", {"f": "\r\n".join([valid_line, "", *malformed_lines])}
    )
    feeds.card_feed_load(spark, source(landing_files=files), output=output)
    store = Store(spark, output)
    assert collect_sorted_tuples(store.read("quarantine"), "line_nbr", "line") == list(
        enumerate(malformed_lines, start=2)
    )
    assert collect_sorted_tuples(store.read("sku_rank")) == [
        ("f", 1, "7", "geo", 1, 2, 0.5, when("2025-06-28 05:00"))
    ]


def test_profile_merge_upserts_profiles(spark, tiny, source, output):
    before = collect_sorted_tuples(feeds.card_profile_merge(spark, tiny, output=output))
    cards = [{"card_nbr": before[0][0], "card_status": "closed"}, {"card_nbr": "new"}]
    after = collect_sorted_tuples(
        feeds.card_profile_merge(
            spark, source(cards=cards, landing_files=[]), output=output
        )
    )
    assert after == [
        (before[0][0], "closed", None, [], "1.1"),
        *before[1:],
        ("new", None, None, [], "1.1"),
    ]


def test_rank_export_round_trips_all_values(spark, source, output):
    ranks = [
        (' "a",\\\r\nb ', -1, None, 0.1 + 0.2, when("2025-03-09 02:30:00.000001")),
        None,
    ]
    ranks += [("", None, 2, math.inf, None), (None,) * 5]
    cards = [
        {"card_nbr": card_nbr, "sku_ranks": ranks}
        for card_nbr in ("007", "9" * 18, "x", "1" * 19)
    ]
    source_dir = source(cards=cards)
    sku_rank_export(spark, source_dir, output=output)
    exported_df = sku_rank_export(spark, source_dir, output=output)
    assert (
        assert_matches_sql(exported_df, get_job_sql(sku_rank_export), source_dir) == 6
    )
    assert collect_sorted_tuples(
        Store(spark, output).read("export_log"), "chunk_nbr", "records"
    ) == [
        (0, 3),
        (19, 3),
    ]


@pytest.mark.parametrize("products", [0, 7, 200])
def test_default_shelves(spark, source, products):
    catalog = "\n".join(
        ["header", "x,no number", *[f"{n},old\n{n},name {n}" for n in range(products)]]
    )
    source_dir = source(
        cards=[{"card_nbr": "1"}, {"card_nbr": "2"}],
        landing_files=make_landing_file_rows("catalog", {"c": catalog}),
    )
    items = collect_sorted_tuples(card_shelf_build(spark, source_dir))
    items_per_card = min(products, 60)
    assert {item[:3] for item in items} == {
        (f"SH-{card}-{n}", card, n) for card in "12" for n in range(items_per_card)
    }
    assert (
        len({(card, sku) for _, card, _, sku, _ in items})
        == len(items)
        == 2 * items_per_card
    )
    assert all(name == f"name {sku}" for *_, sku, name in items)
    assert collect_sorted_tuples(card_shelf_build(spark, source_dir)) == items


def test_sample_recommendations_filter_by_rank_type_and_preserve_order(spark, source):
    early = when("2025-06-01")
    late = when("2025-06-02")
    ranks = [
        ("affinity", 9, 2, 0.5, late),
        ("geo", 5, 1, 0.5, None),
        None,
        ("affinity", 3, 1, 0.5, early),
    ]
    cards = [
        {"card_nbr": str(n), "sku_ranks": ranks if n % 2 else None} for n in range(50)
    ]
    sampled_rows = collect_sorted_tuples(
        card_sample_recommendations(spark, source(cards=cards))
    )
    assert len({card for card, *_ in sampled_rows}) == len(sampled_rows) == 20
    assert all(
        values == ([[9, 3], late] if int(card) % 2 else [[], None])
        for card, *values in sampled_rows
    )


def test_affinity_model_predicts_holdout_scores_without_leakage(
    spark, source, tmp_path, output
):
    rng = random.Random(10)
    sku_factors = [rng.uniform(-1, 1) for _ in range(40)]
    scores = {}
    for card in range(1500):
        card_factor = rng.uniform(-1, 1)
        scores |= {
            (card, sku): 50 + 10 * card_factor * sku_factors[sku]
            for sku in [0, *rng.sample(range(40), 12)]
        }
    scores[7000, 700] = 50.0

    # Holdout pairs are stored with extreme scores, so any leakage into training fails the test.
    ranks_by_card = {}
    for (card, sku), score in scores.items():
        rank = {"sku_nbr": sku, "sku_rank_score": score if (card + sku) % 7 else 1e6}
        ranks_by_card.setdefault(str(card), [None, {"sku_nbr": 1}]).append(rank)
    source_dir = source(
        cards=[
            {"card_nbr": card, "sku_ranks": ranks}
            for card, ranks in ranks_by_card.items()
        ]
    )
    predictions = {
        (int(c), s): p
        for c, s, _, p in collect_sorted_tuples(
            sku_affinity_model(spark, source_dir, output=output)
        )
    }

    assert predictions.keys() == {pair for pair in scores if sum(pair) % 7 == 0}
    true_scores = [scores[pair] for pair in predictions]
    assert math.dist(predictions.values(), true_scores) < 0.5 * math.dist(
        [50] * len(true_scores), true_scores
    )
    model = AffinityModel.load(Store(spark, output))
    assert collect_sorted_tuples(model.skus.filter("shards > 1"), "sku_nbr") == [(0,)]
    rescored_df = model.score(
        create_dataframe(spark, [("7", 0)], "card_nbr string, sku_nbr int")
    )
    assert collect_sorted_tuples(rescored_df) == [("7", 0, predictions[7, 0])]


def test_view_refresh_handles_new_and_duplicate_messages(spark, source, output):
    messages = sorted(
        read_sample_rows("comm_messages"), key=lambda row: row["message_id"]
    )
    comm_non_medicaid_view(spark, source(comm_messages=messages[:90]), output=output)
    source_dir = source(comm_messages=messages[90:])
    comm_non_medicaid_view(spark, source_dir, output=output, view="latest")
    refresh_views(Store(spark, output), spark.table("latest"))
    view_df = comm_non_medicaid_view(spark, source_dir, output=output)
    assert_matches_sql(view_df, get_job_sql(comm_non_medicaid_view), source_dir)
    partitions = {path.name for path in Path(output).glob("data/*/view_name=*")}
    assert partitions == {"view_name=vw_comm_detail", "view_name=vw_comm_summary"}


def test_retention_is_idempotent(spark, tiny, output):
    def run_retention():
        report_df = comm_retention(
            spark, tiny, output=output, now="2025-03-01", days=30
        )
        return tuple(report_df.groupBy().sum("expired_rows", "kept_rows").first())

    expired_count, retained_count = run_retention()
    assert expired_count > 0 and expired_count + retained_count == len(
        read_sample_rows("comm_messages")
    )
    assert (
        run_retention() == (0, retained_count)
        and Store(spark, output).read("messages").count() == retained_count
    )


def test_single_page_and_named_query_match_full_results(spark, tiny):
    options = {"channel": None, "vendors": None, "page_size": 7}
    all_pages_df = comm_campaign_search(spark, tiny, **options)
    second_page = collect_sorted_tuples(
        comm_campaign_search(spark, tiny, page=2, **options)
    )
    assert len(second_page) == 7 and second_page == collect_sorted_tuples(
        all_pages_df.filter("page_nbr = 2")
    )
    for name in ("sms_period", "vendor_distribution"):
        expected = collect_sorted_tuples(
            comm_query_batch(spark, tiny).filter(f"query_name = '{name}'")
        )
        assert (
            collect_sorted_tuples(comm_query_batch(spark, tiny, names=name)) == expected
        )


def test_growth_alerts_include_message(spark, source, output):
    sizes = [("db.a", 1, 100), ("db.a", 8, 150), ("db.zero", 1, 0), ("db.zero", 8, 900)]
    samples = [
        {"sample_id": n, "sample_kind": "collection", "ns": ns, "total_size": size}
        | {"ts": when(f"2025-01-0{day} 11:55")}
        for n, (ns, day, size) in enumerate(sizes)
    ]
    options = {
        "output": output,
        "now": "2025-01-08 12:00",
        "min_size": 10,
        "min_growth": 0.4,
    }
    collection_growth_alerts(spark, source(monitor_samples=samples), **options)
    assert collect_sorted_tuples(Store(spark, output).read("alerts"), "message") == [
        ("db.a grew by 50.0% to 150 bytes",)
    ]
