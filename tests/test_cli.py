"""CLI tests, run in the shared test Spark session on synthetic data."""

import json
from pathlib import Path

import pytest

from salesmill.cli import main
from salesmill.plans.shop.master import read_master
from salesmill.sources.catalog import create_temp_namespace
from salesmill.sources.csv_files import write_csv
from salesmill.sources.inputs import read_raw, register_raw
from salesmill.sources.stored import StoredTable
from tests.support import (
    assert_same_rows,
    make_df,
    run_sql,
    run_sql_file,
    collect_sorted,
)


def run(command, *extra_args, **options):
    option_args = [
        f"--{name.replace('_', '-')}={value}" for name, value in options.items()
    ]
    main([*command.split(), *option_args, *extra_args])


def write_landing_files(data_dir, landing_dir, parity):
    """Write the order files whose ID has the given parity, named by arrival time and file ID."""
    landing_dir.mkdir(exist_ok=True)
    for file in run_sql(
        f"FROM order_files WHERE file_id % 2 = {parity}", data_dir
    ).to_pylist():
        name = f"{file['arrived_at']:%Y%m%dT%H%M%S.%f}_{file['file_id']}.csv"
        (landing_dir / name).write_bytes(file["csv_text"].encode())
    return landing_dir


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: StoredTable(spark, str(tmp_path / name))


def test_list_describes_every_query(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions["top_products"] == "The ten retail products with the most revenue."
    )


def test_query_writes_its_result(spark, awkward_dir, tmp_path):
    main(
        ["query", "top_products", "--data", awkward_dir, "--output", f"{tmp_path}/out"]
    )
    actual = spark.read.parquet(f"{tmp_path}/out").toArrow()
    assert_same_rows(actual, run_sql_file("top_products", awkward_dir))


def test_load_creates_target_and_is_idempotent(spark, awkward_dir, tmp_path, capsys):
    command = [
        "load",
        "--source",
        f"{awkward_dir}/source_sales.parquet",
        "--name",
        "Sales",
    ]
    command += ["--target", f"{tmp_path}/target", "--control", f"{tmp_path}/marks"]
    main(command)
    main(command)
    expected = run_sql("FROM source_sales WHERE updated_at IS NOT NULL", awkward_dir)
    assert_same_rows(
        StoredTable(spark, f"{tmp_path}/target").read().toArrow(), expected
    )
    assert (
        f"through {max(expected['updated_at'].to_pylist())}" in capsys.readouterr().out
    )


def test_load_all_continues_after_failure_then_exits_with_error(
    awkward_dir, tmp_path, stored
):
    load_config = {
        "key": "change_id",
        "stamp": "committed_at",
        "target": stored("changes").path,
    }
    sources = {
        "Lost": f"{tmp_path}/nowhere",
        "Feed": f"{awkward_dir}/source_changes.parquet",
    }
    plan = [
        {"name": name, "source": source, **load_config}
        for name, source in sources.items()
    ]
    (tmp_path / "plan.json").write_text(json.dumps(plan))
    control_args = "--control-columns", "Name", "Loaded At"
    with pytest.raises(SystemExit):
        run(
            "load-all",
            *control_args,
            plan=tmp_path / "plan.json",
            control=tmp_path / "marks",
        )
    assert collect_sorted(stored("marks").read(), "Name") == [("Feed",)]
    actual = stored("changes").read().toArrow()
    assert_same_rows(actual, run_sql_file("stream_change_copy", awkward_dir))


def test_merge_changes_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path, stored
):
    changes_df = read_raw(spark, awkward_dir, "source_changes")
    for batch_id in (0, 1):
        changes_df.filter(f"change_id % 2 = {batch_id}").write.parquet(
            f"{tmp_path}/{batch_id}"
        )
    options = {
        "snapshot": f"{awkward_dir}/source_sales.parquet",
        "target": tmp_path / "sales",
    }
    for batch_id in (1, 0):
        run("merge-changes", changes=f"{tmp_path}/{batch_id}", **options)
    run("compact", target=options["target"])
    run("merge-changes", changes=f"{tmp_path}/1", **options)

    table_name = f"{create_temp_namespace(spark, 'reporting')}.sales"
    run("publish", target=options["target"], table=table_name)
    assert_same_rows(
        spark.table(table_name).toArrow(),
        run_sql_file("merge_source_changes", awkward_dir),
    )


def test_merge_files_is_order_independent_and_idempotent(awkward_dir, tmp_path, stored):
    for parity in (1, 0, 1):
        landing_dir = write_landing_files(awkward_dir, tmp_path / str(parity), parity)
        run(
            "merge-files",
            files=landing_dir,
            data=awkward_dir,
            target=tmp_path / "orders",
        )
    merged_df = stored("orders").read().drop("orders_processed_at")
    assert_same_rows(
        merged_df.toArrow(), run_sql_file("order_files_merge", awkward_dir)
    )


def test_ingest_files_is_idempotent_after_compaction(
    awkward_dir, tmp_path, stored, capsys
):
    options = {
        "target": tmp_path / "raw",
        "quarantine": tmp_path / "rejected",
        "delivery": "monday",
    }
    run(
        "ingest-files",
        files=write_landing_files(awkward_dir, tmp_path / "in", 0),
        **options,
    )
    initial_count = stored("raw").read().count()
    stored("raw").append(stored("raw").read().limit(0), "tuesday")
    run("compact --keep-versions", target=options["target"])
    run("ingest-files", files=tmp_path / "in", **options)
    assert stored("raw").read().count() == initial_count > 0
    run("superseded", target=options["target"])
    assert "_append_monday_" in capsys.readouterr().out


def test_csv_streams_resume_after_restart(spark, awkward_dir, tmp_path, stored):
    namespace = create_temp_namespace(spark, "shop")
    for parity in (1, 0):
        input_dirs = {
            "landing": write_landing_files(awkward_dir, tmp_path / "in", parity),
            "data": awkward_dir,
        }
        run("stream order-files", output=tmp_path / "raw", **input_dirs)
        run(
            "follow-orders", output=tmp_path / "shop", namespace=namespace, **input_dirs
        )
    raw_orders = stored("raw/raw_orders").read().toArrow()
    assert_same_rows(raw_orders, run_sql_file("order_files_ingest", awkward_dir))
    assert collect_sorted(stored("shop/quarantine").read()) == collect_sorted(
        stored("raw/quarantine").read()
    )
    total_orders = (
        spark.table(f"{namespace}.monthly_revenue")
        .groupBy()
        .sum("total_orders")
        .first()[0]
    )
    assert total_orders == run_sql_file("order_files_merge", awkward_dir).num_rows


def test_refreshes_succeed_and_unchanged_dimension_update_is_noop(
    spark, awkward_dir, tmp_path
):
    namespace = create_temp_namespace(spark, "sales")
    export_paths = {
        name: f"{tmp_path}/{name}" for name in ("orders", "customers", "products")
    }
    for name, path in export_paths.items():
        write_csv(read_raw(spark, awkward_dir, f"shop_{name}"), path)
    run("refresh-shop", namespace=namespace, **export_paths)
    master_rows = collect_sorted(spark.table(f"{namespace}.sales_master"))
    del export_paths["orders"]
    run("update-dimensions", namespace=namespace, **export_paths)
    assert collect_sorted(spark.table(f"{namespace}.sales_master")) == master_rows

    source_table = register_raw(spark, awkward_dir, "retail_sales", namespace)
    run("refresh-retail", source_table=source_table, namespace=namespace)
    actual = spark.table(f"{namespace}.top_products").toArrow()
    assert_same_rows(actual, run_sql_file("top_products", awkward_dir))


def test_erase_customers_lists_superseded_directories(
    spark, awkward_dir, tmp_path, stored, capsys
):
    export_names = "customers", "orders"
    tables = {
        name: read_raw(spark, awkward_dir, f"shop_{name}") for name in export_names
    }
    tables["master"] = read_master(spark, awkward_dir)
    paths = {name: stored(name).ensure(df).path for name, df in tables.items()}
    make_df(spark, "customer_id long", [(1,), (1,), (None,)]).write.parquet(
        f"{tmp_path}/requests"
    )
    run("erase-customers", requests=tmp_path / "requests", **paths)

    superseded_dirs = capsys.readouterr().out.split()
    assert len(superseded_dirs) == 3
    assert all(
        Path(directory.removeprefix("file:")).exists() for directory in superseded_dirs
    )
    unaffected_filter = "customer_id IS DISTINCT FROM 1"
    for name, df in tables.items():
        assert collect_sorted(
            stored(name).read().filter(unaffected_filter)
        ) == collect_sorted(df.filter(unaffected_filter))
    erased_dfs = {
        name: stored(name).read().filter("customer_id = 1") for name in tables
    }
    assert erased_dfs["customers"].isEmpty()
    assert set(collect_sorted(erased_dfs["orders"], "order_note")) == {(None,)}
    assert set(collect_sorted(erased_dfs["master"], "order_note", "last_name")) == {
        (None, None)
    }
