"""Tests for claim, member, policy and wellness jobs: options, output tables and idempotency."""

import json
from datetime import date

from recordloom.plans.claims.documents import (
    EmbedSpec,
    claim_document_build,
    claim_table_nest,
    claim_table_shred,
    claim_thumbnail_embed,
)
from recordloom.plans.claims.payments import claim_payment_posting
from recordloom.plans.claims.reports import claim_integrity_report, claim_percent_sample
from recordloom.plans.members.identity import party_identity_clusters
from recordloom.plans.members.parties import (
    party_field_promotion,
    party_recent_claims,
    party_single_view,
)
from recordloom.plans.members.profiles import member_profile_embed
from recordloom.plans.policies.migration import (
    product_template_shred,
    product_version_backfill,
)
from recordloom.plans.retail.feeds import card_profile_merge
from recordloom.plans.wellness.activities import wellness_metric_table
from recordloom.sources.store import Store
from recordloom.streaming.assembly import CLAIMS_ASSEMBLY_PLAN, claim_cdc_assembly
from tests.comparison import assert_same_rows
from tests.tables import (
    collect_dicts,
    make_landing_file_rows,
    make_edge_case_rows,
    read_sample_rows,
    collect_sorted_tuples,
)


def make_members(*rows: dict) -> list[dict]:
    """Build synthetic members with unique IDs and first names, applying each row as overrides."""
    defaults = {"source_system": "provider_info", "last_name": "Oak"}
    return [
        defaults | {"id": n, "member_id": f"M-{n}", "first_name": f"F{n}"} | row
        for n, row in enumerate(rows)
    ]


def insert(seq: int, ns: str, key: str, document: dict | None) -> dict:
    document_json = json.dumps(document)
    return {
        "seq": seq,
        "ns": ns,
        "operation_type": "insert",
        "document_key": key,
        "full_document": document_json,
    }


def test_shred_and_nest_round_trip(spark, source, tmp_path):
    nested_tables = {
        table: make_edge_case_rows(table) for table in ("claims", "claim_lines")
    }
    flat_dir = str(tmp_path / "flat")
    rebuilt_dir = str(tmp_path / "rebuilt")
    claim_table_shred(spark, source(**nested_tables), output=flat_dir)
    flags_df = (
        Store(spark, flat_dir).read("claim").select("prior_authorization").distinct()
    )
    assert collect_sorted_tuples(flags_df) == [(None,), ("F",), ("T",)]
    claim_table_nest(spark, f"store:{flat_dir}", output=rebuilt_dir)
    for table, rows in nested_tables.items():
        array_columns = rows[0].keys() & {"diagnosis_codes", "notes", "payments"}
        expected = [
            row | {name: row[name] or [] for name in array_columns} for row in rows
        ]
        assert_same_rows(collect_dicts(Store(spark, rebuilt_dir).read(table)), expected)


def test_concatenated_pages_match_unpaginated_document(spark, tiny):
    def run_cdc_assembly(spark, source, **plan_overrides):
        return claim_cdc_assembly(
            spark, source, plan=CLAIMS_ASSEMBLY_PLAN._replace(**plan_overrides)
        )

    cases = [
        (run_cdc_assembly, "children_per_page", "claim_id", "claimlines"),
        (card_profile_merge, "ranks_per_page", "card_nbr", "recommended_skus"),
        (claim_document_build, "lines_per_page", "claim_id", "claim_lines"),
        (member_profile_embed, "claims_per_page", "member_id", "claim_summaries"),
    ]
    for job, page_size_option, key_column, children_column in cases:
        children_by_parent = {}
        for parent, _, page in collect_sorted_tuples(
            job(spark, tiny, **{page_size_option: 3}),
            key_column,
            "page_nbr",
            children_column,
        ):
            assert len(page) <= 3
            children_by_parent.setdefault(parent, []).extend(page)
        assert children_by_parent == dict(
            collect_sorted_tuples(job(spark, tiny), key_column, children_column)
        )


def test_thumbnail_embed_accepts_custom_specs(spark, source):
    input_dir = source(
        claims=[{"id": 1, "subscriber_id": "M-0"}, {"id": 2}], members=make_members({})
    )
    embed_specs = [
        EmbedSpec("subscriber", "members", "subscriber_id", "member_id", ["last_name"])
    ]
    actual = collect_sorted_tuples(
        claim_thumbnail_embed(spark, input_dir, thumbnails=embed_specs),
        "id",
        "subscriber",
    )
    assert actual == [(1, {"last_name": "Oak"}), (2, None)]


def test_payment_posting_is_idempotent_and_quarantines_invalid_events(
    spark, source, output
):
    payment = {"claim_id": "c", "patient_paid_amount": 5}
    events = [
        insert(1, "health.payments", "p", payment),
        insert(2, "health.payments", "p", payment | {"patient_paid_amount": 99}),
        insert(3, "health.payments", "q", payment | {"claim_id": "unknown"}),
        insert(4, "health.payments", "r", None),
    ]
    claims = [
        {
            "id": 1,
            "claim_id": "c",
            "patient_id": "m",
            "payments": [{"patient_paid_amount": 2}],
        }
    ]
    input_dir = source(claims=claims, change_events=events)
    assert collect_sorted_tuples(
        claim_payment_posting(spark, input_dir, output=output)
    ) == [("c", "m", 1, 2, 7.0, 7.0)]
    rerun_df = claim_payment_posting(
        spark, f"store:{output}|{input_dir}", output=output
    )
    assert collect_sorted_tuples(rerun_df) == [("c", "m", 0, 2, 7.0, 7.0)]
    unposted = collect_sorted_tuples(
        Store(spark, output).read("unposted_payments"), "seq", "reason"
    )
    assert unposted == [(3, "unknown_claim"), (4, "malformed")]


def test_integrity_report_writes_offending_keys_and_includes_empty_tables(
    spark, source, output
):
    claims = [
        {"id": n, "claim_id": "c", "patient_id": patient}
        for n, patient in enumerate(["x", None])
    ]
    input_dir = source(
        claims=claims, claim_lines=[], claim_updates=[], members=[], providers=[]
    )
    report = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(
            claim_integrity_report(spark, input_dir, output=output)
        )
    }
    assert len(report) == 8 and report["repeated", "members.member_id"] == (0, 0, 0, 0)
    assert collect_sorted_tuples(Store(spark, output).read("offending_keys")) == [
        ("orphan", "claims.patient_id", "x", 1),
        ("repeated", "claims.claim_id", "c", 2),
    ]


def test_audit_sample_returns_about_ten_percent_of_rows_unchanged(spark, source):
    rows = [(n * 101, "same", None if n % 2 else "Dental", "800") for n in range(4000)]
    columns = ("id", "claim_id", "claim_type", "claim_status")
    sampled_rows = collect_sorted_tuples(
        claim_percent_sample(
            spark, source(claims=[dict(zip(columns, r)) for r in rows])
        )
    )
    assert set(sampled_rows) <= set(rows) and abs(len(set(sampled_rows)) - 400) < 90


def test_identity_matching_is_transitive_and_ignores_blank_keys(spark, source):
    birth_date = date(1990, 5, 1)
    other_birth_date = date(1990, 5, 2)
    members = make_members(
        {"email": " A@mail.example"},
        {"email": "a@mail.example ", "phone": "+999 (12) 3", "birth_date": birth_date},
        {
            "phone": "999123",
            "birth_date": birth_date,
            "first_name": "Zoë",
            "source_system": "rx_customers",
        },
        {"first_name": " ZOË", "birth_date": birth_date},
        {"member_id": "M-3"},
        {"first_name": "Zoe", "birth_date": birth_date, "email": " ", "phone": "-"},
        {"phone": "999123", "birth_date": other_birth_date, "member_id": ""},
        {"first_name": "Zoë", "email": "", "member_id": ""},
        {"first_name": "Zoë", "phone": "n/a"},
    )
    singleton_clusters = [(n, n, 1, 1) for n in range(5, 9)]
    actual = collect_sorted_tuples(
        party_identity_clusters(spark, source(members=members))
    )
    assert actual == [(n, 0, 5, 2) for n in range(5)] + singleton_clusters


def test_source_systems_can_be_merged_incrementally(spark, tiny, output):
    for system in (
        "provider_info",
        "claim_customers",
        "claim_customers",
        "rx_customers",
    ):
        incremental_df = party_single_view(spark, tiny, output=output, systems=system)
    assert collect_sorted_tuples(incremental_df) == collect_sorted_tuples(
        party_single_view(spark, tiny)
    )

    store = Store(spark, output)
    members = read_sample_rows("members")
    source_records = [
        record
        for row in collect_dicts(store.read("parties"))
        for record in row["sources"].values()
        if record
    ]
    assert all(record in members for record in source_records)
    matched_names = {
        (record["first_name"], record["last_name"]) for record in source_records
    }
    expected_unmatched = [
        row
        for row in members
        if (row["first_name"], row["last_name"]) not in matched_names
    ]
    unmatched_df = store.read("unmatched_claim_customers").union(
        store.read("unmatched_rx_customers")
    )
    assert_same_rows(collect_dicts(unmatched_df), expected_unmatched)


def test_insert_unmatched_creates_new_parties(spark, source):
    systems = ["claim_customers", "claim_customers", "rx_customers"]
    members = make_members(
        {}, *[{"first_name": "New", "source_system": system} for system in systems]
    )
    parties_df = party_single_view(
        spark, source(members=members), insert_unmatched=True
    )
    assert collect_sorted_tuples(
        parties_df, "party_id", "claim_source_id", "rx_source_id", "history_sources"
    ) == [
        (0, None, None, ["provider_info"]),
        (2, 2, 3, ["claim_customers", "rx_customers"]),
    ]


def test_field_promotion_updates_stored_parties(spark, source, output):
    rx_member = {"first_name": "F0", "source_system": "rx_customers", "title": "Dr."}
    input_dir = source(members=make_members({"gender": "F"}, rx_member))
    party_field_promotion(spark, input_dir, output=output)
    rerun_df = party_field_promotion(
        spark, input_dir, output=output, promotions={"rx_customers": ["gender"]}
    )
    assert collect_sorted_tuples(rerun_df, "gender", "party_version") == [(None, "1.2")]
    stored_df = (
        Store(spark, output)
        .read("parties")
        .select("title", "sources.provider_info.gender")
    )
    assert collect_sorted_tuples(stored_df) == [("Dr.", "F")]


def test_field_promotion_is_incremental_and_idempotent(spark, source, output):
    rx_member = {"first_name": "F0", "source_system": "rx_customers"}
    members = make_members(
        {}, rx_member | {"title": "Dr."}, {}, rx_member | {"title": "Prof."}
    )

    def run_promotion(*new_members):
        parties_df = party_field_promotion(
            spark, source(members=list(new_members)), output=output
        )
        return collect_sorted_tuples(
            parties_df, "party_id", "title", "party_version", "promoted_from"
        )

    assert (
        run_promotion(*members[:2])
        == run_promotion()
        == [(0, "Dr.", "1.1", ["rx_customers"])]
    )
    assert run_promotion(*members[2:]) == [
        (0, "Prof.", "1.2", ["rx_customers"] * 2),
        (2, None, "1.0", []),
    ]


def test_attaching_recent_claims_is_idempotent(spark, tiny, output):
    def run_and_collect_tables():
        party_recent_claims(spark, tiny, output=output)
        return [
            collect_sorted_tuples(Store(spark, output).read(name))
            for name in ("parties", "party_claims")
        ]

    assert run_and_collect_tables() == run_and_collect_tables()


def test_backfill_continues_from_max_row_id(spark, source, output):
    def run_backfill(path, *product_ids):
        json_lines = "\n".join(
            json.dumps({"product_id": product_id}) for product_id in product_ids
        )
        input_dir = source(
            landing_files=make_landing_file_rows("product", {path: json_lines})
        )
        return collect_sorted_tuples(
            product_version_backfill(spark, input_dir, output=output),
            "product_id",
            "row_id",
        )

    assert run_backfill("1", "c", "b", "c", None) == [("b", 1), ("c", 2)]
    assert run_backfill("2", "a", "b") == [("a", 3), ("b", 1), ("c", 2)]


def test_template_defines_output_table_schemas(spark, source, output):
    template = (
        "property,type\nproduct.parts().count,integer\nproduct.parts().open,boolean\n"
    )
    product = {
        "product_id": "p",
        "name": "ignored",
        "parts": [{"count": 2, "open": False}, {}],
    }
    files = make_landing_file_rows(
        "template", {"t": template}
    ) + make_landing_file_rows("product", {"p": json.dumps(product)})
    cells_df = product_template_shred(spark, source(landing_files=files), output=output)
    assert collect_sorted_tuples(
        cells_df, "row_id", "field_name", "text_value", "number_value"
    ) == [
        ("p/1", "count", None, 2.0),
        ("p/1", "open", "F", None),
        ("p/2", "count", None, None),
        ("p/2", "open", None, None),
    ]
    assert collect_sorted_tuples(Store(spark, output).read("product_parts"))[0] == (
        "p/1",
        "p",
        2,
        False,
    )


def test_metric_table_keeps_all_types_in_map_and_pivots_selected_types(spark, source):
    extra_metrics = {f"type{n}": n for n in range(1_001)}
    metric_pairs = [
        ("steps", 1),
        ("steps", 2),
        ("heart rate", 60),
        ("category", 7),
        (None, 9),
    ]
    metrics = [
        {"type": name, "value": value}
        for name, value in [*metric_pairs, *extra_metrics.items()]
    ]
    batch = {"data": [{"id": "a", "metrics": metrics}, {"id": "b"}]}
    input_dir = source(change_events=[insert(1, "wellness.batches", "k", batch)])
    metrics_df = wellness_metric_table(
        spark, input_dir, pivot=["category", "heart rate", "steps"]
    )
    assert metrics_df.columns[5:] == ["category_", "heart_rate", "steps"]
    assert collect_sorted_tuples(
        metrics_df, "activity_id", *metrics_df.columns[5:]
    ) == [
        ("a", 7, 60, 2),
        ("b", None, None, None),
    ]
    metric_maps = [
        dict(row["metrics"]) for row in collect_dicts(metrics_df.sort("activity_id"))
    ]
    assert metric_maps == [dict(metric_pairs[:-1]) | extra_metrics, {}]
