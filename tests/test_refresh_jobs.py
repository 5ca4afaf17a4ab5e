"""Tests for the catalog tables written by the two refresh jobs, using synthetic exports."""

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from salesmill.operators import accounting
from salesmill.plans.retail import queries as retail
from salesmill.plans.retail import refresh as retail_job
from salesmill.plans.shop import refresh as shop_job
from salesmill.plans.shop.master import publish_by_state, read_master
from salesmill.sources import schemas
from salesmill.sources.catalog import create_temp_namespace
from salesmill.sources.inputs import read_raw
from salesmill.sources.stored import StoredTable
from salesmill.sources.workspace import list_paths
from tests.support import assert_same_rows, run_sql_file, collect_sorted


def write_csv_files(folder, files):
    for name, lines in files.items():
        (folder / f"{name}.csv").write_text("\n".join(lines))
    return [str(folder / f"{name}.csv") for name in files]


@pytest.fixture
def shop_exports(tmp_path):
    """Return a function that writes the three exports: one customer, one order per given state."""

    def write_exports(*states):
        orders = [
            f"{i},1,1,2024-01-31,9.99,ok,{state},,,,,yes"
            for i, state in enumerate(states)
        ]
        files = {
            "orders": [",".join([*schemas.SHOP_ORDERS.names, "gift_wrap"]), *orders],
            "customers": [
                ",".join(schemas.SHOP_CUSTOMERS.names),
                "1,a,b,,,budget,,,,Yes,30,",
            ],
            "products": [
                ",".join(schemas.SHOP_PRODUCTS.names),
                '1,"Rug, 12""",home,,Active,',
            ],
        }
        return write_csv_files(tmp_path, files)

    return write_exports


def test_shop_rerun_fully_overwrites_all_tables(spark, shop_exports):
    namespace = "shop_under_test"
    shop_job.refresh_shop(
        spark, *shop_exports("North", "South", "South"), namespace, "orc"
    )
    summary = shop_job.refresh_shop(
        spark, *shop_exports("North", "West"), namespace, "orc"
    )

    master = spark.table(f"{namespace}.sales_master")
    assert (
        collect_sorted(master, "product_name", "gift_wrap") == [('Rug, 12"', "yes")] * 2
    )
    timestamps = collect_sorted(
        master, *[name for name in master.columns if name.endswith("processed_at")]
    )
    assert (
        len(timestamps[0]) == 3 and len({ts for row in timestamps for ts in row}) == 1
    )
    files = spark.table(f"{namespace}.state_running_revenue").inputFiles()
    partitions = {path.split("/")[-2] for path in files}
    assert partitions == {"shipping_state=North", "shipping_state=West"}
    assert {str(revenue) for (revenue,) in collect_sorted(summary, "revenue")} == {
        "None",
        "19.98",
    }


def test_malformed_ids_fail_run_and_leave_tables_unchanged(
    spark, shop_exports, tmp_path
):
    namespace = create_temp_namespace(spark, "shop")
    paths = shop_exports("North", "South")
    table_names = [
        f"{namespace}.{name}" for name in (shop_job.MASTER, *shop_job.REPORTS)
    ]
    shop_job.refresh_shop(spark, *paths, namespace)
    before = [collect_sorted(spark.table(name)) for name in table_names]

    Path(paths[0]).write_text(Path(paths[0]).read_text().replace("\n", "\nORD"))
    with pytest.raises(
        shop_job.UnreadableExportsError, match="2 rows of shop_orders in order_id"
    ):
        shop_job.refresh_shop(
            spark, *paths, namespace, quarantine_dir=f"{tmp_path}/refused"
        )
    assert [collect_sorted(spark.table(name)) for name in table_names] == before
    quarantined_df = StoredTable(spark, f"{tmp_path}/refused/shop_orders").read()
    assert collect_sorted(quarantined_df, "order_id", "bad_columns") == [
        (f"ORD{n}", "order_id") for n in (0, 1)
    ]


def test_master_is_not_written_for_rejected_exports(spark, shop_exports):
    namespace = create_temp_namespace(spark, "shop")
    paths = shop_exports("North")
    Path(paths[0]).write_text(
        Path(paths[0]).read_text().replace("2024-01-31", "31/01/2024")
    )
    with pytest.raises(shop_job.UnreadableExportsError, match="order_date"):
        shop_job.refresh_shop(spark, *paths, namespace)
    assert (
        list_paths(spark, f"{spark.catalog.getDatabase(namespace).locationUri}/*") == []
    )


def test_each_export_is_parsed_once_and_reports_need_no_join(
    spark, at_scale, shop_exports, monkeypatch
):
    def with_plan_capture(original_write):
        def wrapper(writer, path):
            plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
            original_write(writer, path)

        return wrapper

    plans = []
    for method in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, method, with_plan_capture(getattr(DataFrameWriter, method))
        )
    shop_job.refresh_shop(
        spark, *shop_exports("North"), create_temp_namespace(spark, "shop")
    )
    assert "".join(plans).count("FileScan csv") == 3
    assert sum("Join" in plan for plan in plans) == 1


def test_retail_job_tables_match_query_results(spark, awkward_dir):
    namespace = create_temp_namespace(spark, "retail")
    column_mapping = {
        "sale_id": "SaleID",
        "sale_year": "Year",
        "discount_pct": "Discount_Pct",
    }
    sales = read_raw(spark, awkward_dir, "retail_sales").withColumnsRenamed(
        column_mapping
    )
    sales.write.saveAsTable(f"{namespace}.sales")
    retail_job.refresh_retail(spark, f"{namespace}.sales", namespace)
    for name in retail_job.REPORTS:
        expected_df = getattr(retail, name)(spark, awkward_dir)
        assert collect_sorted(spark.table(f"{namespace}.{name}")) == collect_sorted(
            expected_df
        )


def test_accepts_header_variants_missing_columns_and_alphanumeric_ids(spark, tmp_path):
    files = {
        "orders": [
            "OrderID,CustomerID,ProductID,OrderDate,NetAmount,Status,Shipping State",
            "O1,C1,P1,2024-01-31,0.1,Delivered,North",
            "O2,C1,P1,2024-01-31,0.2,Delivered,North",
            "O3,C1,P1,2024-01-31,NaN,Delivered,North",
        ],
        "customers": [
            "CustomerID,FirstName,LastName,CustomerSegment,RegistrationDate,IsActive,Age",
            "C1,made,up,budget,2020-01-01,Yes,30",
        ],
        "products": ["ProductID,ProductName,Category,Status", "P1,Rug,home,Active"],
    }
    namespace = create_temp_namespace(spark, "shop")
    shop_job.refresh_shop(
        spark, *write_csv_files(tmp_path, files), namespace, infer_types=True
    )
    report = spark.table(f"{namespace}.segment_ranking")
    assert collect_sorted(report) == [
        ("Budget", 1, 2, Decimal("0.30"), Decimal("0.15"), 1)
    ]


@pytest.mark.parametrize("table_format", ["json", "csv"])
def test_published_master_is_identical_across_formats(spark, awkward_dir, table_format):
    name = f"spark_catalog.{create_temp_namespace(spark, 'shop')}.master"
    partitions = publish_by_state(read_master(spark, awkward_dir), name, table_format)
    assert_same_rows(partitions.toArrow(), run_sql_file("master_by_state", awkward_dir))


@pytest.mark.parametrize("is_lost", [False, True])
@pytest.mark.parametrize(
    ("kept", "bitmap_bits"), [("id >= 25", 32_768), ("id < 100", 2)]
)
def test_row_count_is_exact_and_runs_extra_job_only_after_shuffle_loss(
    spark, monkeypatch, kept, bitmap_bits, is_lost
):
    monkeypatch.setattr(accounting, "_BITMAP_BITS", bitmap_bits)
    scheduler = spark._jsc.sc().dagScheduler()
    numbers = spark.range(125, numPartitions=5)
    with accounting.Tally(spark) as tally:
        df = tally.count("numbers", numbers.filter(kept)).repartition(2, "id")
        # Calling execute() on an adaptive plan eagerly runs its shuffle map stage.
        shuffle = (
            df._jdf.queryExecution().executedPlan().execute().dependencies().head()
        )
        if is_lost:
            map_output_tracker = spark._jsc.sc().env().mapOutputTracker()
            map_output_tracker.unregisterAllMapAndMergeOutput(shuffle.shuffleId())
        assert len(df.collect()) == 100
    jobs_before = scheduler.numTotalJobs()
    assert tally.figures("numbers") == {"row_count": 100, "revenue": None}
    assert (scheduler.numTotalJobs() > jobs_before) == is_lost
