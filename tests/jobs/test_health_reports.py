"""Tests for claim, member and policy reports on small datasets. All personal data is synthetic."""

import json
from datetime import date

import pytest

from recordloom.plans.claims import reports
from recordloom.plans.claims.documents import claim_detail_lookup, claim_document_build
from recordloom.plans.claims.history import claim_status_sets, claim_timeline
from recordloom.plans.members import profiles
from recordloom.plans.members.parties import party_address_book
from recordloom.plans.policies.migration import (
    policy_coverage_migration,
    policy_expiry_rule_counts,
)
from recordloom.plans.wellness.activities import wellness_user_metrics
from recordloom.sources.store import Store
from recordloom.streaming.changes import party_source_change_stream
from tests.tables import (
    collect_dicts,
    make_landing_file_rows,
    make_rows,
    collect_sorted_tuples,
    when,
)

PROVIDER_IDS_BY_ROLE = {f"{role}_provider_id": "P" for role in reports.PROVIDER_ROLES}
PROVIDERS = make_rows(
    "provider_id last_name specialties", ("P", "Ash", ["teeth"]), ("Q", "Yew")
)
MEMBERS = make_rows(
    "id member_id last_name birth_date primary_provider_id address2_city",
    (1, "M-1", "Before", date(1900, 1, 1), "Q"),
    (2, "M-1", "Holm", date(2000, 12, 31), "P", "Town"),
    (3, "M-2", "Holm", None, "gone"),
    (4, "M-3", " Holm", date(1990, 1, 1)),
)


def make_jsonl_file(file_kind: str, *records: dict) -> list[dict]:
    return make_landing_file_rows(
        file_kind, {file_kind: "\n".join([*map(json.dumps, records), '{"cut off'])}
    )


@pytest.fixture
def clinic(source):
    claims = make_rows(
        "id claim_id patient_id claim_type service_from_date",
        (1, "a", "M-1", "Medical"),
        (2, "a", "M-1", "Dental", when("2025-06-30 23:59")),
        (3, "b", "M-2", "Dental"),
        (4, "c", "nobody", "Dental"),
        attending_provider_id="P",
    )
    payment = {"paid_amount": 5.0}
    lines = make_rows(
        "id claimline_id claim_id payment operating_provider_id",
        (1, "moved", "a", payment),
        (2, "moved", "c", payment),
        (3, "paid", "a", payment, "Q"),
        (4, "open", "a", None, None),
        **PROVIDER_IDS_BY_ROLE,
    )
    return source(
        claims=claims, claim_lines=lines, members=MEMBERS, providers=PROVIDERS
    )


def test_ages_use_calendar_years_and_days_and_ignore_nulls(spark, clinic):
    assert collect_sorted_tuples(reports.claim_age_by_place(spark, clinic)) == [
        ("unknown", 2, 25, 1)
    ]


def test_line_listing_includes_claims_without_lines(spark, clinic):
    listing = collect_sorted_tuples(
        reports.claim_line_listing(spark, clinic), "claim_id", "claimline_id"
    )
    assert listing == [("a", "open"), ("a", "paid"), ("b", None), ("c", "moved")]


def test_star_join_requires_all_provider_roles_and_registers_view(spark, clinic):
    reports.claim_line_star(spark, clinic, view="star_under_test")
    columns = [
        "line_id",
        "patient_last_name",
        "ordering_last_name",
        "operating_last_name",
    ]
    star_rows = collect_sorted_tuples(spark.table("star_under_test"), *columns)
    assert star_rows == [(1, "Holm", "Ash", "Ash"), (3, "Holm", "Ash", "Yew")]


def test_claim_search_uses_latest_claim_and_line_versions(unbroadcast, clinic):
    requests = ["claim_type=Dental", "claim_type=Medical", "claim_type=dental"]
    assert collect_sorted_tuples(
        reports.claim_api_search(unbroadcast, clinic, requests=requests)
    ) == [
        ("claim_type=Dental", "a", 2, False, "Holm", "Ash", ["paid"]),
        ("claim_type=Dental", "b", 2, False, "Holm", "Ash", []),
    ]


def test_claim_search_flags_and_truncates_over_200_matches(spark, source):
    claim_rows = [(n, f"c{n:03d}", 1 if n else None) for n in range(201)]
    claims = make_rows(
        "id claim_id sequence_id", *claim_rows, patient_id="M-1", **PROVIDER_IDS_BY_ROLE
    )
    source_dir = source(
        claims=claims, claim_lines=[], members=MEMBERS, providers=PROVIDERS
    )
    result_df = reports.claim_api_search(
        spark, source_dir, requests=["sequence_id=01", "patient_id=M-1"]
    )
    assert collect_sorted_tuples(result_df, "record_count", "too_many", "claim_id") == [
        *[(200, False, f"c{n:03d}") for n in range(1, 201)],
        *[(201, True, f"c{n:03d}") for n in range(200)],
    ]


def test_claim_filters_are_pushed_below_both_joins(spark, clinic):
    matches_df = reports.matching_claims(
        spark, clinic, ["claim_type=Dental", "claim_status=800"]
    )
    plan = matches_df._jdf.queryExecution().optimizedPlan().toString()
    assert (
        plan.count("Join") == 2
        and "= Dental) OR (claim_status" in plan.rpartition("Join")[2]
    )


def test_detail_lookup_builds_nested_documents_for_selected_claims(
    spark, source, clinic
):
    [document] = collect_dicts(
        claim_detail_lookup(spark, clinic, claim_ids=["a", "unknown"])
    )
    assert (document["claim_type"], document["notes"]) == ("Dental", [])
    assert [line["claimline_id"] for line in document["claim_lines"]] == [
        "paid",
        "open",
    ]
    assert [(a["nbr"], a["city"]) for a in document["patient"]["addresses"]] == [
        (2, "Town")
    ]
    updated_df = claim_detail_lookup(
        spark, source(claim_updates=make_rows("claim_id", "c", "c"))
    )
    assert collect_sorted_tuples(
        updated_df, "claim_id", "patient", "claim_lines.claimline_id"
    ) == [
        ("c", None, ["moved"]),
    ]


def test_detail_lookup_paginates_claim_lines(spark, clinic):
    pages_df = claim_detail_lookup(spark, clinic, claim_ids="a", lines_per_page=1)
    assert collect_sorted_tuples(pages_df, "page_nbr", "claim_lines.claimline_id") == [
        (1, ["paid"]),
        (2, ["open"]),
    ]


def test_profile_embeds_provider_or_keeps_unmatched_id(spark, source):
    claims = make_rows(
        "id claim_id patient_id", (1, "b", "M-2"), (2, "b", "M-1"), (3, "a", "M-1")
    )
    source_dir = source(members=MEMBERS, providers=PROVIDERS, claims=claims)
    columns = (
        "primary_provider_id",
        "primary_provider.last_name",
        "claim_summaries.claim_id",
    )
    assert collect_sorted_tuples(
        profiles.member_profile_embed(spark, source_dir), "member_id", *columns
    ) == [
        ("M-1", None, "Ash", ["a", "b"]),
        ("M-2", "gone", None, []),
        ("M-3", None, None, []),
    ]


def test_timeline_orders_by_timestamp_then_id_and_labels_statuses(spark, source):
    early = when("2025-06-01")
    late = when("2025-06-02")
    rows = [
        (1, "a", late, "800"),
        (3, "a", early, "123"),
        (2, "a", early, "500"),
        (4, "b", late),
    ]
    updates = make_rows("update_id claim_id updated_at claim_status", *rows, rows[0])
    timeline_df = claim_timeline(spark, source(claim_updates=updates))
    assert collect_sorted_tuples(
        timeline_df, "update_id", "step_nbr", "is_header", "status_label"
    ) == [
        (1, 3, False, "800-approved"),
        (2, 1, True, "500-submitted"),
        (3, 2, False, "123-unknown"),
        (4, 1, True, None),
    ]


def test_person_search_scores_one_point_per_matching_field(spark, source):
    members = make_rows(
        "id last_name first_name birth_date address2_zipcode",
        (1, " MARROWEN-Ash", "Tavi ", date(1980, 1, 1), "00417"),
        (2, "Marrowens", "tavi", None, "417"),
        (3, "Marrowén", None, date(1980, 1, 2)),
    )
    result_df = profiles.member_person_search(spark, source(members=members))
    assert collect_sorted_tuples(result_df, "id", "score", "matched") == [
        (1, 4, ["last_name", "birth_date", "first_name", "zipcode"]),
        (2, 1, ["first_name"]),
    ]


def test_document_build_handles_skew_on_matched_and_unmatched_keys(unbroadcast, source):
    claim_id_by_line = {n: ["hot", "unknown", f"c{n % 30}"][n % 3] for n in range(900)}
    lines = make_rows(
        "id claimline_id claim_id",
        *[(n, str(n), claim_id) for n, claim_id in claim_id_by_line.items()],
    )
    claims = make_rows("id claim_id", (1, "hot"), (2, "c2"), (3, "bare"))
    documents_df = claim_document_build(
        unbroadcast, source(claims=claims, claim_lines=lines[::-1], members=[])
    )
    assert dict(
        collect_sorted_tuples(documents_df, "claim_id", "claim_lines.claimline_id")
    ) == {
        claim_id: [str(n) for n in claim_id_by_line if claim_id_by_line[n] == claim_id]
        for claim_id in ("hot", "c2", "bare")
    }


def test_status_sets_ignore_duplicates_and_nulls(spark, source):
    updates = [
        (2, "a", 10, when("2025-06-01")),
        (1, "B", 9, when("2025-06-02")),
        (3, None, 9),
    ]
    rows = make_rows(
        "update_id claim_status sequence_id updated_at", *updates * 2, claim_id="c"
    )
    assert collect_sorted_tuples(
        claim_status_sets(spark, source(claim_updates=rows))
    ) == [("c", 3, ["B", "a"], [], [], [9, 10], when("2025-06-02"))]


def test_member_reports_use_latest_loaded_record(spark, clinic):
    addresses = collect_sorted_tuples(
        profiles.member_address_listing(spark, clinic),
        "member_id",
        "address_nbr",
        "city",
    )
    assert addresses == [("M-1", 2, "Town"), ("M-2", 0, None), ("M-3", 0, None)]
    assert collect_sorted_tuples(profiles.member_name_age_stats(spark, clinic)) == [
        ("Holm", "Ho", 2, 25)
    ]
    member_providers_df = profiles.member_primary_providers(spark, clinic)
    assert collect_sorted_tuples(
        member_providers_df, "member_id", "provider_last_name", "specialties"
    ) == [
        ("M-1", "Ash", ["teeth"]),
    ]


def test_rekey_changes_only_well_formed_ids_of_50_or_more(spark, source, output):
    id_mapping = {"M-50": "M-0", "M-0051": "M-1"}
    id_mapping |= {
        member_id: member_id for member_id in ("M-49", "m-60", "M-6x", "M-" + "9" * 19)
    }
    claims = make_rows("claim_id", "a", "a", "b", patient_id="M-50")
    source_dir = source(
        members=make_rows("id member_id", *enumerate(id_mapping)), claims=claims
    )
    assert collect_sorted_tuples(
        profiles.member_id_rekey(spark, source_dir, output=output)
    ) == [
        (n, old_id, new_id, 0 if n else 2)
        for n, (old_id, new_id) in enumerate(id_mapping.items())
    ]
    stored_rows = collect_sorted_tuples(
        Store(spark, output).read("members"), "id", "member_id"
    )
    assert stored_rows == list(enumerate(id_mapping.values()))


def test_address_book_uses_latest_record_per_source_system(spark, source):
    members = make_rows(
        "id source_system address1_city address2_city",
        (1, "provider_info", "Home", None),
        (2, "rx_customers", "Outdated"),
        (3, "rx_customers", "Home", "Work"),
        first_name="Ren",
        last_name="Oak",
    )
    addresses = collect_sorted_tuples(
        party_address_book(spark, source(members=members)),
        "party_id",
        "source_id",
        "city",
    )
    assert addresses == [(1, 1, "Home"), (1, 3, "Home"), (1, 3, "Work")]


def test_migration_backs_up_policies_and_versions_products(spark, source, output):
    policies = make_rows(
        "policy_id product_id premium expiration_date",
        ("a", "p", 1),
        ("a", "p", 2, "2025-02-30"),
        ("b", "bare", "3", "2026-01-31"),
        ("orphan", "P"),
    )
    products = make_rows(
        "product_id coverage", ("p", []), ("p", [{"name": "fire"}]), ("bare",)
    )
    source_dir = source(
        landing_files=make_jsonl_file("policy", *policies)
        + make_jsonl_file("product", *products)
    )
    assert collect_sorted_tuples(
        policy_coverage_migration(spark, source_dir, output=output)
    ) == [
        (
            "a",
            None,
            None,
            2,
            [{"name": "fire", "coverage_type": None, "limits": []}],
            "1.0",
        ),
        ("b", None, date(2026, 1, 31), None, [], "1.0"),
    ]
    store = Store(spark, output)
    assert collect_sorted_tuples(store.read("policies"), "policy_id") == [
        ("a",),
        ("b",),
    ]
    assert collect_sorted_tuples(store.read("policies_old"), "policy_id") == [
        ("a",),
        ("b",),
        ("orphan",),
    ]
    versions = collect_sorted_tuples(store.read("products"), "product_id", "version.*")
    assert versions == [
        (product_id, "1.0", when("2025-07-01"), None, True)
        for product_id in ("bare", "p")
    ]


def test_expiry_date_and_model_year_bounds_are_exclusive(spark, source):
    cases = [
        ("07-02", 2012),
        ("07-31", 2023),
        ("07-01", 2000),
        ("08-01", 2000),
        ("07-15", None),
    ]
    policy_rows = [
        (str(n), f"2025-{day}", {"year": year}) for n, (day, year) in enumerate(cases)
    ]
    policies = make_rows(
        "policy_id expiration_date policy_details", *policy_rows, policy_type="auto"
    )
    counts_df = policy_expiry_rule_counts(
        spark, source(landing_files=make_jsonl_file("policy", *policies))
    )
    assert collect_sorted_tuples(counts_df) == list(
        zip(range(2010, 2025, 2), [0, 0, 1, 1, 1, 1, 1, 2])
    )


def test_resent_activity_fully_replaces_previous_version(spark, source):
    def make_batch(seq: int, *activities: tuple) -> dict:
        data = make_rows("id created_at metrics", *activities, user={"user_id": "u"})
        return {"seq": seq, "full_document": json.dumps({"data": data})}

    def make_step_metrics(*values) -> list[dict]:
        return [{"type": "steps", "value": value} for value in values]

    first_batch = make_batch(
        1,
        ("a", "2025-06-03T00:00:00Z", make_step_metrics(99)),
        ("b", None, make_step_metrics(7)),
    )
    second_batch = make_batch(
        2, ("a", "2025-06-01T00:00:00Z", make_step_metrics(1, 2, None)), ("c",)
    )
    events = [
        e | {"ns": "wellness.batches", "operation_type": "insert"}
        for e in (second_batch, first_batch, second_batch)
    ]
    assert collect_sorted_tuples(
        wellness_user_metrics(spark, source(change_events=events))
    ) == [("u", 3, [{"metric_type": "steps", "readings": 4, "latest_value": 2}])]


def test_change_stream_processes_update_with_deeply_nested_value(spark, source):
    event = {
        "seq": 1,
        "ns": "master.party",
        "operation_type": "update",
        "document_key": "k",
        "updated_fields": '{"sources.rx_customers.notes":%s}' % ("[" * 200 + "]" * 200),
        "full_document": json.dumps({"sources": {"rx_customers": {"title": "Dr."}}}),
    }
    parties_df = party_source_change_stream(spark, source(change_events=[event]))
    assert collect_sorted_tuples(parties_df, "title", "history_entries") == [("Dr.", 1)]
