"""Tests for card and catalog reports on small datasets: limits, tie-breaking and null handling."""

from recordloom.plans.retail import products, ranks
from recordloom.plans.retail.feeds import card_range_fanout
from recordloom.plans.retail.shelves import card_ranked_shelves
from recordloom.sources.store import Store
from tests.tables import make_landing_file_rows, make_rows, collect_sorted_tuples

CATALOG_HEADER = "sku_nbr,product_name,model_number,category,gender,size,price\n"


def card(number, *ranked: tuple, **segment) -> dict:
    sku_ranks = make_rows("sku_nbr sku_rank_nbr", *ranked)
    return {
        "card_nbr": str(number),
        "sku_ranks": sku_ranks,
        "market_segment": segment or None,
    }


def test_range_fanout_includes_upper_bound_and_multiplies_line_counts(spark, source):
    segment_line = "1000000,m,1,2025-01-01,v,2025-01-01,2025-01-01,,g\n"
    rank_line = "1000000,t,1,1,0.5,2025-01-01 00:00:00\n"
    files = make_landing_file_rows(
        "market_segment", {"s": segment_line * 2 + "1000000,too few"}
    )
    files += make_landing_file_rows("sku_rank", {"r": rank_line * 3 + "0" + rank_line})
    source_dir = source(
        cards=[*map(card, (1, 1_000_000, 1_000_001, "x"))], landing_files=files
    )
    assert collect_sorted_tuples(card_range_fanout(spark, source_dir)) == [
        (0, 2, 2, 3, 6),
        (1_000_000, 1, 0, 0, 0),
    ]


def test_ranked_shelves_limit_items_to_20_per_shelf_and_60_per_card(spark, source):
    cards = [
        card(1, (5, None), (7, 9), (7, 2), (6, 2), (None, 1)),
        card(2, *zip(range(61), range(61))),
    ]
    files = make_landing_file_rows(
        "catalog", {"c": CATALOG_HEADER + "7,Old\n7,New\n6,"}
    )
    shelves_df = card_ranked_shelves(spark, source(cards=cards, landing_files=files))
    rows = collect_sorted_tuples(shelves_df)
    assert rows[:3] == [
        ("1", 1, 1, 6, 2, None),
        ("1", 2, 1, 7, 2, "New"),
        ("1", 3, 1, 5, None, None),
    ]
    assert [row[2] for row in rows[3:]] == [1] * 20 + [2] * 20 + [3] * 20


def test_prompt_filter_excludes_min_price_and_includes_max_price(spark, source):
    lines = [
        "1,Green sweater,,,Female,,10",
        "2,GREEN-sweater,,,Female,,80",
        "3,Blue scarf,,,Male,Medium,",
        "4,Bluer scarf,,,Male,Large,",
        "5,Creme,,,,,5",
        "6,CRÈME,,,,Small,5",
        "7,Lotion,,,,,free",
    ]
    source_dir = source(
        landing_files=make_landing_file_rows(
            "catalog", {"c": CATALOG_HEADER + "\n".join(lines)}
        )
    )
    assert collect_sorted_tuples(products.catalog_prompt_filter(spark, source_dir)) == [
        (1, 2, "https://img.example/a.png", 2),
        (2, 4, None, 1),
        (3, 6, None, 1),
    ]


def test_catalog_records_are_numbered_in_file_order(spark, source, output):
    files = {
        "b": CATALOG_HEADER + "x",
        "a": CATALOG_HEADER + "\n1,É 🙂 and a very long name indeed,M1,,,,2.5\n",
    }
    loaded_df = products.catalog_sku_load(
        spark,
        source(landing_files=make_landing_file_rows("catalog", files)),
        output=output,
    )
    assert collect_sorted_tuples(loaded_df.drop("product_name")) == [
        ("SKU1000000", 1, 2.5, "É🙂andaverylongnamein_SKU1000000", "É🙂-M1-SKU1000000"),
        ("SKU1000001", None, None, "_SKU1000001", "_S-00000-SKU1000001"),
    ]
    assert Store(spark, output).read("products").count() == 2


def test_top_skus_break_ties_by_card_count_then_sku_number(spark, source):
    cards = [
        card(1, (1, 2), (1, 2), (2, 2), (3, 2), (4, None), market_cd="m"),
        card(2, (3, 7), (9, 1), market_cd="m"),
        card(3, (2, 1)),
    ]
    assert collect_sorted_tuples(
        ranks.market_top_skus(spark, source(cards=cards), limit=3)
    ) == [
        ("m", 1, 9, 1, 1),
        ("m", 2, 3, 2, 2),
        ("m", 3, 1, 2, 1),
    ]


def test_sku_keeps_first_100_markets_in_lexicographic_card_order(spark, source, output):
    cards = [card(n, (1, None), (1, 5), market_cd=f"m{n}") for n in range(101)] + [
        card("x", (2, 1)),
    ]
    result_df = ranks.sku_market_ranks(spark, source(cards=cards), output=output)
    markets = [f"m{n}" for n in sorted(map(str, range(101))) if n != "99"]
    assert collect_sorted_tuples(
        result_df, "market_nbr", "market_cd", "sku_rank_nbr"
    ) == [
        (market_nbr, market, None) for market_nbr, market in enumerate(markets, start=1)
    ]
    sku_master_df = Store(spark, output).read("sku_master")
    assert collect_sorted_tuples(
        sku_master_df.selectExpr("sku_nbr", "size(market_ranks) AS n")
    ) == [(1, 100), (2, 0)]


def test_sku_cooccurrence_does_not_truncate_large_rank_arrays(spark, source):
    cards = [card(1, *zip(range(50_000))), card(2, *zip(range(40_000, 90_000)))]
    cards.append(card(3, (7,), (7,), (49_999,), (None,)))
    result_df = ranks.sku_ranked_together(spark, source(cards=cards), limit=2)
    assert collect_sorted_tuples(result_df.filter("sku_nbr IN (7, 40000, 89999)")) == [
        (7, 1, 49_999, 2),
        (7, 2, 0, 1),
        (40_000, 1, 40_001, 2),
        (40_000, 2, 40_002, 2),
        (89_999, 1, 40_000, 1),
        (89_999, 2, 40_001, 1),
    ]


def test_store_dimension_lists_distinct_markets(spark, source, output):
    store_markets = [(0, "b"), (0, "A"), (0, "b"), (1, None), (None, "c")]
    cards = [
        card(n, home_store_nbr=store, tgt_geo_mkt_cd=market)
        for n, (store, market) in enumerate(store_markets)
    ]
    ranks.store_dimension_build(spark, source(cards=[*cards, card(9)]), output=output)
    stores = collect_sorted_tuples(Store(spark, output).read("stores"))
    assert stores == [(0, 3, ["A", "b"], "1.0"), (1, 1, [], "1.0")]
