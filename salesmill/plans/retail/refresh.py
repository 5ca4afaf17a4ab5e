"""Retail refresh job that builds four report tables from one catalog table."""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from salesmill.operators.accounting import Tally, collect_dataset_metrics
from salesmill.plans.retail import reports
from salesmill.plans.retail.rules import SALES
from salesmill.sources import schemas
from salesmill.sources.catalog import TableReplacement, ensure_namespace, replace_tables
from salesmill.sources.naming import conform_to_schema
from salesmill.sources.workspace import Scratch

COLUMN_ALIASES = {"year": "sale_year", "month": "sale_month"}
REPORTS: Mapping[str, Callable[[DataFrame], DataFrame]] = {
    "region_monthly_revenue": reports.region_monthly_revenue,
    "top_products": reports.top_products,
    "rep_scorecard": reports.rep_scorecard,
    "segment_summary": reports.segment_summary,
}


def refresh_retail(
    spark: SparkSession,
    source_table: str,
    namespace: str,
    table_format: str = "parquet",
    *,
    processed_at: datetime | None = None,
    report_builders: Mapping[str, Callable[[DataFrame], DataFrame]] = REPORTS,
) -> DataFrame:
    """Replace the report tables in ``namespace`` and return row counts and revenue per stage.

    Sales are cleaned once and reused for all reports. If a write fails, every report keeps its
    previous contents and the job can safely be rerun.
    """
    raw_df = conform_to_schema(
        spark.table(source_table), schemas.RETAIL_SALES, COLUMN_ALIASES
    )
    ensure_namespace(spark, namespace)
    with Tally(spark) as tally, Scratch(spark, "cleaned_retail") as scratch:
        sales = scratch.materialise(
            SALES.clean(tally.count(SALES.table, raw_df), processed_at)
        )
        report_tables = [
            TableReplacement(f"{namespace}.{name}", build(sales))
            for name, build in report_builders.items()
        ]
        replace_tables(report_tables, table_format)
        saved_tables = {
            name: spark.table(f"{namespace}.{name}") for name in report_builders
        }
        return collect_dataset_metrics({"clean_sales": sales, **saved_tables}, tally)
