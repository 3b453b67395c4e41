"""Parse the tenant registry and select the tenants that jobs process."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    from_json,
    lit,
    schema_of_variant,
    when,
)

from tillcast.functions.tenant_ids import SOURCE_TABLE_SUFFIX, is_safe_id
from tillcast.functions.text import is_json_object
from tillcast.operators.relational import prevent_inlining

ID_KEY = "clientID"


def scan_registry(documents: DataFrame) -> DataFrame:
    """Return each document's tenant id and status: ok, bad_document, no_id or unsafe_id."""
    raw_id = col("settings")[ID_KEY]
    client_id = when(schema_of_variant(raw_id) == "STRING", raw_id.cast("string"))
    status = (
        when(col("settings").isNull(), "bad_document")
        .when(client_id.isNull(), "no_id")
        .when(is_safe_id(client_id), "ok")
        .otherwise("unsafe_id")
    )
    config_json = col("config_json")
    settings = prevent_inlining(
        when(is_json_object(config_json), from_json(config_json, f"{ID_KEY} variant"))
    )
    return documents.select("config_id", settings.alias("settings")).select(
        "config_id", client_id.alias("client_id"), status.alias("status")
    )


def get_registered_tenants(registry: DataFrame) -> DataFrame:
    """Return one row per validly registered tenant, with its source table and document count."""
    source_table = concat("client_id", lit(SOURCE_TABLE_SUFFIX))
    return (
        registry.filter(col("status") == "ok")
        .groupBy("client_id")
        .agg(source_table.alias("source_table"), count("*").alias("config_count"))
    )


def select_tenants(registry: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Return the registered tenants that are not on the exclusion list."""
    return get_registered_tenants(registry).join(exclusions, "client_id", "left_anti")


def get_tenant_selection_status(
    registry: DataFrame, exclusions: DataFrame
) -> DataFrame:
    """Label each registered tenant as selected or excluded."""
    excluded = exclusions.select(
        "client_id", lit("excluded").alias("standing")
    ).distinct()
    return (
        get_registered_tenants(registry)
        .join(excluded, "client_id", "left")
        .select("client_id", coalesce("standing", lit("selected")).alias("standing"))
    )
