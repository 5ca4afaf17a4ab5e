"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesmill.definitions import sql_files, build_standalone_sql
from salesmill.sources import schemas
from salesmill.sources.stored import StoredTable


def make_arrow_table(schema: StructType, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table from dicts using a Spark schema. Missing columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType | str, rows: Sequence) -> DataFrame:
    """Build a DataFrame from dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, optionally selecting only ``columns``."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def count_files_read(df: DataFrame) -> int:
    """Count the distinct Parquet files a query scans after partition pruning."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    scans = [scan for scan in scans if scan.nodeName().startswith("Scan parquet")]
    files = [
        file for scan in scans for file in scan.selectedPartitions().toPartitionArray()
    ]
    return len({file.urlEncodedPath() for file in files})


def record_lookup_scan_fractions(monkeypatch) -> list[float]:
    """Patch ``StoredTable.lookup`` to append the fraction of files scanned to the returned list."""
    fractions = []
    original_lookup = StoredTable.lookup

    def lookup_and_record(table, *args, **kwargs):
        result_df = original_lookup(table, *args, **kwargs)
        fractions.append(
            count_files_read(result_df) / len(table.read().inputFiles() or [None])
        )
        return result_df

    monkeypatch.setattr(StoredTable, "lookup", lookup_and_record)
    return fractions


# Force large-table code paths on small inputs: no broadcast joins, many range splits and salts.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
    "spark.salesmill.rowsPerLandmark": "7",
}


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in schemas.SCHEMAS_BY_TABLE:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
        return connection.sql(sql).to_arrow_table()


def run_sql_file(name: str, data_dir: str | Path) -> pa.Table:
    """Run the named library SQL file in DuckDB against the input tables in ``data_dir``."""
    return run_sql(build_standalone_sql(sql_files()[name]), data_dir)


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, ordered: bool = False
) -> None:
    """Assert equal column names, types and rows, ignoring float rounding and processing times."""
    assert actual.column_names == expected.column_names
    compared_cols = [
        name for name in actual.column_names if not name.endswith("processed_at")
    ]
    actual, expected = actual.select(compared_cols), expected.select(compared_cols)
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    if not ordered:
        sort_keys = [
            (name, "ascending") for name in compared_cols if name not in float_cols
        ]
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in compared_cols:
        if actual[name].equals(expected[name]):
            continue
        value_pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
        for i, (actual_value, expected_value) in enumerate(value_pairs):
            use_tolerance = name in float_cols and None not in (
                actual_value,
                expected_value,
            )
            assert actual_value == expected_value or (
                use_tolerance
                and math.isclose(actual_value, expected_value, abs_tol=1e-9)
            ), f"{name}: {actual.slice(i, 1).to_pylist()} != {expected.slice(i, 1).to_pylist()}"


@contextmanager
def stage_sizes(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the task count of each stage in the block."""
    sc = spark._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    task_counts = []
    first_job_id = sc.dagScheduler().numTotalJobs()
    yield task_counts
    sc.listenerBus().waitUntilEmpty()
    for job_id in range(first_job_id, sc.dagScheduler().numTotalJobs()):
        stages = map(tracker.getStageInfo, tracker.getJobInfo(job_id).stageIds)
        task_counts += [stage.numTasks for stage in stages if stage]
