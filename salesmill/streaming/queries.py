"""Entry points that run the streaming jobs against a data directory.

Each replays a whole table in two parts. The job processes the first, stops, and resumes from its
checkpoint once the second has arrived. Target tables and checkpoints use temporary directories.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from salesmill.sources.inputs import read_raw
from salesmill.sources.workspace import create_temp_folder
from salesmill.streaming.deployments import STREAM_JOBS, Deployment, StreamJob
from salesmill.streaming.runner import read_parquet_stream, run_available

MASTER_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "order_date",
    "net_amount",
    "status",
    "shipping_state",
    "customer_segment",
    "city",
    "product_name",
    "category",
    "brand",
)


def replay(spark: SparkSession, data_dir: str, job: StreamJob) -> DataFrame:
    """Stream the entire source table through the job and return the rows of its result table."""
    source_df = read_raw(spark, data_dir, job.reads)
    temp_dir = create_temp_folder(spark, "stream")
    in_first_split = xxhash64(*source_df.columns) < 0
    for split_filter in (in_first_split, ~in_first_split):
        source_df.filter(split_filter).write.mode("append").parquet(
            f"{temp_dir}/landing"
        )
        stream = read_parquet_stream(spark, f"{temp_dir}/landing", source_df.schema)
        writer, result_table = job.wire(stream, Deployment(spark, temp_dir, data_dir))
        run_available(spark, writer, f"{temp_dir}/checkpoint")
    return result_table.read()


def stream_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV order files as they arrive, and return the raw table."""
    return replay(spark, data_dir, STREAM_JOBS["order-files"])


def stream_sales_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and enrich incoming orders, and return the main columns of the master table."""
    return replay(spark, data_dir, STREAM_JOBS["sales-master"]).select(*MASTER_COLUMNS)


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the shop's monthly revenue between refreshes as raw orders arrive."""
    return replay(spark, data_dir, STREAM_JOBS["monthly-revenue"])


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the top ten retail products as raw sales arrive."""
    return replay(spark, data_dir, STREAM_JOBS["top-products"])


def stream_change_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every source change exactly once, despite duplicate and out-of-order delivery."""
    return replay(spark, data_dir, STREAM_JOBS["change-copy"])


def stream_current_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live replica of the source table from its inserts, updates and deletes."""
    return replay(spark, data_dir, STREAM_JOBS["current-sales"])


def stream_region_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update monthly revenue per region as sales are corrected, reassigned and deleted."""
    return replay(spark, data_dir, STREAM_JOBS["region-revenue"])


def stream_hourly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly change feed metrics: volume, deletes, and missing or lagging timestamps."""
    return replay(spark, data_dir, STREAM_JOBS["hourly-changes"])


def stream_overdue_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on sales that stay pending for over a week and so are missing from revenue."""
    return replay(spark, data_dir, STREAM_JOBS["overdue-sales"])
