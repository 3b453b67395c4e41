"""Tenant registry jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.quality import assess_readiness
from tillcast.operators.registry import get_tenant_selection_status
from tillcast.sources.inputs import Inputs, Source


def tenant_registry_scan(spark: SparkSession, source: Source | str) -> DataFrame:
    """Extract the tenant id from each registry document, with a reason when extraction fails."""
    return Inputs(spark, source).registry


def tenant_selection(spark: SparkSession, source: Source | str) -> DataFrame:
    """List the tenants that jobs process: those validly registered and not excluded."""
    return Inputs(spark, source).selected


def tenant_readiness(spark: SparkSession, source: Source | str) -> DataFrame:
    """Match the registry against bills and report which tenants have enough history per job."""
    inputs = Inputs(spark, source)
    return assess_readiness(
        get_tenant_selection_status(inputs.registry, inputs.exclusions), inputs.bills
    )
