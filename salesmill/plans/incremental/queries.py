"""Predefined incremental loads over a data directory.

The inputs are never changed: each query loads into a copy of the target and of the control table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmill.plans.incremental import audits, backlog, revenue
from salesmill.session import run_concurrently
from salesmill.sources.inputs import read_raw
from salesmill.sources.stored import create_temp_table
from salesmill.sources.tables import (
    DataFrameTable,
    TimestampRange,
    timestamp_ntz_literal,
)
from salesmill.sources.workspace import materialise

# The control table key for source_sales.
SOURCE_NAME = "SalesData"
