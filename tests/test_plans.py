"""Properties of the physical plans that matter on large tables."""

import re

import pytest

from salesmill.definitions import discover_queries
from salesmill.plans.deliveries import parsing
from salesmill.session import temporary_settings
from salesmill.sources.inputs import read_raw
from salesmill.sources.tables import DataFrameTable, TimestampRange
from tests import awkward_tables
from tests.awkward_tables import MARK
from tests.support import assert_same_rows, run_sql_file, stage_sizes

QUERIES = discover_queries()


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    def explain(query):
        rows = QUERIES[query](spark, awkward_dir) if isinstance(query, str) else query
        with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            rows.explain()
        return capsys.readouterr().out

    return explain


def test_repeats_are_thinned_before_the_shuffle_and_long_notes_are_not_read(plan_of):
    plan = plan_of("monthly_revenue")
    assert re.search(
        r"Exchange hashpartitioning\(order_id.*\n.*WindowGroupLimit.*Partial", plan
    )
    assert "order_note" not in plan


def test_the_top_ten_need_no_global_sort(plan_of):
    plan = plan_of("top_products")
    assert "TakeOrderedAndProject(limit=10" in plan and "rangepartitioning" not in plan


def test_dimensions_are_broadcast_only_while_they_are_small(spark, plan_of):
    assert "SortMergeJoin" not in plan_of("sales_master")
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert (
            len(re.findall(r"Join \[\w+_id#\w+, _salt", plan_of("sales_master"))) == 2
        )


def test_both_bounds_of_a_slice_reach_the_scan(spark, awkward_dir, plan_of):
    source = DataFrameTable(read_raw(spark, awkward_dir, "source_sales"))
    plan = plan_of(
        source.read_range(TimestampRange("updated_at", MARK, MARK.replace(year=2025)))
    )
    assert "GreaterThan(updated_at,2024-03-10T02:30:00.250123)" in plan
    assert "LessThanOrEqual(updated_at,2025-03-10T02:30:00.250123)" in plan


def test_delivered_lines_are_split_once_however_often_they_are_tested(plan_of):
    assert plan_of("order_files_audit").count("regexp_extract_all") == 1


def test_only_the_lines_of_oversized_files_are_shuffled(
    spark, awkward_dir, plan_of, monkeypatch
):
    files = read_raw(spark, awkward_dir, "order_files")
    in_place, dealt_out = plan_of(parsing.parse_orders(files)).split("Exchange")
    assert "Union" in in_place and re.search(rf"> {parsing.OVERSIZED_BYTES}", dealt_out)
    monkeypatch.setattr(parsing, "OVERSIZED_BYTES", 2000)
    lines = parsing.accepted(parsing.parse_orders(files))
    assert_same_rows(lines.toArrow(), run_sql_file("order_files_ingest", awkward_dir))


def test_conflicts_scan_whole_rows_once_and_thin_them_before_grouping(
    at_scale, plan_of
):
    grouping, joined = plan_of("duplicate_order_conflicts").split("LeftSemi")
    assert len(re.findall("FileScan.*order_note", joined)) == 1
    assert "Aggregate" in grouping and "Aggregate" not in joined


def test_a_salted_join_reads_its_hot_keys_as_stored(at_scale, plan_of):
    assert "TakeOrdered" not in plan_of("sales_master")


def test_the_cube_takes_as_many_tasks_as_its_expanded_cells_need(spark, awkward_dir):
    expected = run_sql_file("revenue_cube", awkward_dir)
    cells = sum(
        row["total_customers"] for row in expected.to_pylist() if row["rolled_up"] == 0
    )
    settings = {"spark.salesmill.rowsPerTask": str(cells * 8 // 40)}
    with temporary_settings(spark, settings), stage_sizes(spark) as tasks:
        assert_same_rows(
            QUERIES["revenue_cube"](spark, awkward_dir).toArrow(), expected
        )
    assert max(tasks) >= 40


def test_the_cube_keeps_its_tasks_when_customers_are_not_broadcast(
    spark, at_scale, awkward_dir
):
    test_the_cube_takes_as_many_tasks_as_its_expanded_cells_need(spark, awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "approx_heavy_keys",
        "customer_identity_groups",
        "customer_rfm_scores",
        "customer_value_clusters",
        "frequent_product_sets",
        "product_journey_rank",
        "repeat_purchase_scores",
        "revenue_cube",
        "state_revenue_forecast",
    ],
)
def test_empty_tables_give_empty_results(spark, tmp_path, name):
    awkward_tables.write(tmp_path, {})
    assert QUERIES[name](spark, str(tmp_path)).collect() == []
