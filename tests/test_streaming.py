"""Tests for streaming jobs: pruned lookups of stored data and runs with no input."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from salesmill.sources import schemas
from salesmill.streaming.deployments import STREAM_JOBS, Deployment
from salesmill.streaming.runner import read_parquet_stream, run_available
from tests.support import make_arrow_table, record_lookup_scan_fractions


@pytest.mark.parametrize(
    "name", ["monthly-revenue", "top-products", "region-revenue", "overdue-sales"]
)
def test_upserting_existing_and_new_id_avoids_full_scan(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    job = STREAM_JOBS[name]
    landing_dir = tmp_path / "landing"
    schema = schemas.SCHEMAS_BY_TABLE[job.reads]
    row = pq.read_table(Path(awkward_dir) / f"{job.reads}.parquet").to_pylist()[0]
    landing_dir.mkdir()

    def ingest_batch(ids, change_id_offset):
        rows = [
            row | {"order_id": i, "sale_id": i, "change_id": change_id_offset + i}
            for i in ids
        ]
        pq.write_table(
            make_arrow_table(schema, rows), landing_dir / f"{change_id_offset}.parquet"
        )
        deployment = Deployment(spark, str(tmp_path), awkward_dir)
        writer, _ = job.wire(
            read_parquet_stream(spark, str(landing_dir), schema), deployment
        )
        run_available(spark, writer, str(tmp_path / "checkpoint"), partitions=1)

    ingest_batch(range(0, 50_000, 100), change_id_offset=0)
    scan_fractions = record_lookup_scan_fractions(monkeypatch)
    ingest_batch([100, 50_000], change_id_offset=10**6)
    assert scan_fractions and max(scan_fractions) < 0.3


def test_empty_input_creates_empty_table_and_preserves_session_config(spark, tmp_path):
    conf_before = spark.conf.getAll
    (tmp_path / "landing").mkdir()
    stream = read_parquet_stream(spark, f"{tmp_path}/landing", schemas.SOURCE_CHANGES)
    writer, result = STREAM_JOBS["change-copy"].wire(
        stream, Deployment(spark, str(tmp_path), "")
    )
    run_available(spark, writer, f"{tmp_path}/checkpoint", partitions=1)
    assert result.read().isEmpty()
    assert spark.conf.getAll == conf_before
