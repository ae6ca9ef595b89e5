"""Sync asset state from device readings and assign devices to assets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, coalesce, col, concat, inline, size, when

from recordloom.catalog import job
from recordloom.functions.arrays import deduplicate_by_field, coalesce_empty
from recordloom.functions.columns import ColumnOrName
from recordloom.operators.execution import materialize, repartition_small_input
from recordloom.operators.joins import join_dimension
from recordloom.operators.ordering import number_rows
from recordloom.plans.telemetry.devices import get_latest_measures
from recordloom.plans.telemetry.readings import read_device_readings
from recordloom.sources.store import Store
from recordloom.sources.tables import read_table


def effective_state(entries: ColumnOrName) -> Column:
    """Deduplicate state entries by `field_name`, keeping the last and dropping null names."""
    named_entries = F.filter(
        coalesce_empty(entries), lambda entry: entry["field_name"].isNotNull()
    )
    return deduplicate_by_field(named_entries, "field_name")


def with_measured_state(assets: DataFrame) -> DataFrame:
    """Upsert `measured` entries newer than an asset's `updated_at` into its `current_state`."""
    updated_at = col("updated_at")
    new_entries = F.filter(
        "measured", lambda entry: updated_at.isNull() | (entry["ts"] > updated_at)
    )
    merged = effective_state(concat(coalesce_empty("current_state"), "news"))
    updates = {
        "current_state": when(size("news") > 0, merged).otherwise(col("current_state")),
        "updated_at": coalesce(array_max("news.ts"), updated_at),
    }
    return (
        assets.withColumn("news", new_entries)
        .withColumns(updates)
        .drop("news", "measured")
    )


@job
def asset_state_refresh(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Update `assets` with the latest value of each measure and return the resulting state."""
    readings = read_device_readings(spark, source).select(
        "device_id", "ts", "reading_id", "measures"
    )
    existing_assets = read_table(spark, source, "assets")
    measures = get_latest_measures(repartition_small_input(readings))
    assets = with_measured_state(
        join_dimension(existing_assets, measures, "device_id", spread_by="asset_id")
    )
    return (
        Store(spark, output)
        .replace("assets", assets)
        .select("asset_id", inline(effective_state("current_state")), "updated_at")
        .withColumnRenamed("ts", "field_ts")
    )


@job
def asset_identifier_assignment(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Pair unassigned devices one-to-one with assets that have no device, in ID order.

    Writes the `assets` table and returns the assignments. Extra devices or assets stay unassigned.
    """
    assets = read_table(spark, source, "assets")
    reporting_devices = (
        read_device_readings(spark, source).select("device_id").distinct()
    )
    unassigned_devices = reporting_devices.join(
        assets.select("device_id").distinct(), "device_id", "left_anti"
    )
    assets_without_device = assets.filter("device_id IS NULL").select("asset_id")
    assignments = number_rows(assets_without_device, [], "asset_id", "pair_nbr").join(
        number_rows(materialize(unassigned_devices), [], "device_id", "pair_nbr"),
        "pair_nbr",
    )

    store = Store(spark, output)
    with store.transaction():
        assignments = store.replace(
            "assignments", assignments.select("asset_id", "device_id", "pair_nbr")
        )
        joined = assets.join(
            assignments.selectExpr("asset_id", "device_id AS given"), "asset_id", "left"
        )
        updated_assets = joined.withColumn("device_id", coalesce("device_id", "given"))
        store.replace("assets", updated_assets.select(*assets.columns))
    return assignments
