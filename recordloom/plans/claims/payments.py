"""Post payments to claims."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    count,
    explode,
    lit,
    struct,
)

from recordloom.catalog import job
from recordloom.functions.arrays import coalesce_empty
from recordloom.functions.columns import coalesce_zero
from recordloom.functions.json import parse_object
from recordloom.operators.execution import materialize
from recordloom.operators.joins import join_dimension
from recordloom.operators.nesting import embed_many
from recordloom.operators.ranking import first_per_key
from recordloom.plans.entities import read_latest
from recordloom.sources.store import Store
from recordloom.sources.tables import read_table

PAYMENT_SCHEMA = "claim_id string, approved_amount double, paid_amount double, patient_paid_amount double"


def extract_new_payments(events: DataFrame) -> DataFrame:
    """Return the first insert event per payment, with a parsed `payment` (null if malformed)."""
    inserts = events.filter(
        "ns = 'health.payments' AND operation_type = 'insert' AND document_key IS NOT NULL"
    )
    return first_per_key(inserts, "document_key", "seq").select(
        "seq",
        "document_key",
        "cluster_time",
        "full_document",
        parse_object("full_document", PAYMENT_SCHEMA).alias("payment"),
    )


def post_payments(claims: DataFrame, payments: DataFrame) -> DataFrame:
    """Append payments to their claims, adding a `posted` count and the patient's `claim_total`.

    Posting is idempotent: each claim tracks its posted payments in `payment_keys`, so rerunning
    on the result adds no duplicates.
    """
    if "payment_keys" in claims.columns:
        posted_keys = claims.select(explode("payment_keys").alias("document_key"))
        payments = payments.join(posted_keys, "document_key", "left_anti")
    else:
        claims = claims.withColumn("payment_keys", array().cast("array<string>"))
    entry = (
        col("payment")
        .dropFields("claim_id")
        .withField("paid_date", col("cluster_time"))
    )
    payment_totals = payments.groupBy("payment.claim_id").agg(
        count("*").alias("added_count"),
        F.sum("payment.patient_paid_amount").alias("added_total"),
    )
    with_new_payments = embed_many(
        claims.join(payment_totals, "claim_id", "left"),
        payments,
        "added",
        key="claim_id",
        child_key="payment.claim_id",
        item=struct("document_key", entry.alias("entry")),
        order="seq",
    )
    amounts = coalesce_empty("payments.patient_paid_amount")
    previous_total = aggregate(
        amounts, lit(0.0), lambda acc, amount: acc + coalesce_zero(amount)
    )
    updates = {
        "payments": concat(coalesce_empty("payments"), "added.entry"),
        "payment_keys": concat(coalesce_empty("payment_keys"), "added.document_key"),
        "posted": coalesce_zero("added_count"),
        "claim_total": previous_total + coalesce_zero("added_total"),
    }
    return with_new_payments.withColumns(updates).drop(
        "added", "added_count", "added_total"
    )


@job
def claim_payment_posting(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Post new payments and compute patient-paid totals per claim and per patient.

    The `claims`, `member_totals` and `unposted_payments` tables are committed in one transaction.
    """
    claims = read_latest(spark, source, "claims")
    payments = materialize(
        extract_new_payments(read_table(spark, source, "change_events"))
    )
    store = Store(spark, output)
    with store.transaction():
        claims = store.replace("claims", post_payments(claims, payments))
        member_totals = (
            claims.filter("patient_id IS NOT NULL")
            .groupBy("patient_id")
            .agg(F.sum("claim_total").alias("member_total"))
        )
        incoming_payments = payments.selectExpr(
            "seq",
            "document_key",
            "full_document",
            "payment.claim_id",
            "nvl2(payment, 'unknown_claim', 'malformed') AS reason",
        )
        unposted = join_dimension(
            incoming_payments,
            claims.select("claim_id"),
            "claim_id",
            spread_by="seq",
            how="left_anti",
        )
        store.replace_all(
            {"member_totals": member_totals, "unposted_payments": unposted}
        )
    claim_totals = claims.selectExpr(
        "claim_id",
        "patient_id",
        "posted",
        "bigint(size(payments)) AS payment_count",
        "claim_total",
    )
    return join_dimension(
        claim_totals, store.read("member_totals"), "patient_id", spread_by="claim_id"
    )
