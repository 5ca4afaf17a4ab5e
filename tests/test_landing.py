"""Tests that a backlog of small files needs few micro-batches and tasks, using synthetic files."""

from salesmill.sources.stored import create_temp_table
from salesmill.streaming import runner
from salesmill.streaming.landing import initialize_master
from tests.support import make_df, stage_sizes, collect_sorted


def files_per_batch(spark, base_dir, num_files):
    (base_dir / "in").mkdir()
    for file_id in range(num_files):
        (base_dir / f"in/{file_id}.csv").write_text("order_id\n1")
    batch_sizes = []
    stream_df = runner.read_csv_file_stream(spark, f"{base_dir}/in")
    job = runner.for_each_batch(
        stream_df, lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    runner.run_available(spark, job, f"{base_dir}/checkpoint")
    return batch_sizes


def test_small_files_are_read_in_one_batch_with_few_tasks(spark, tmp_path):
    with stage_sizes(spark) as task_counts:
        assert files_per_batch(spark, tmp_path, 10_001) == [10_001]
    assert max(task_counts) <= max(2 * spark.sparkContext.defaultParallelism, 16)


def test_backlog_over_byte_limit_is_split_into_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "CSV_BYTES_PER_BATCH", 25)
    assert files_per_batch(spark, tmp_path, 5) == [2, 2, 1]


def test_only_merged_master_rows_are_bucketed(spark):
    master = create_temp_table(spark, "master", ["id"], bucket_by="id")
    initialize_master(
        master, make_df(spark, "id long, status string", [(1, "old"), (2, "old")])
    )
    assert all("/_bucket=1/" in path for path in master.read().inputFiles())
    master.merge(make_df(spark, "id long, status string", [(2, "new")]))
    assert collect_sorted(master.lookup(spark.range(3), "id")) == [
        (1, "old"),
        (2, "new"),
    ]
