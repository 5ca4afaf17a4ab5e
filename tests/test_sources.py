"""Tests for stored tables, catalog tables, CSV files and workspaces, using synthetic data."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import isnull, lit, raise_error

from salesmill.session import temporary_settings
from salesmill.sources import batches, catalog, csv_files, workspace
from salesmill.sources.csv_files import (
    read_csv,
    read_csv_as_strings,
    read_whole_files,
    write_csv,
)
from salesmill.sources.exports import Export
from salesmill.sources.stored import StoredTable
from tests.support import count_files_read, make_df, collect_sorted


def make_key_value_df(spark, *rows):
    return make_df(spark, "key int, value string", rows)


def with_failing_partition(df):
    """Return the DataFrame with an extra partition that raises an error on write."""
    failing_df = df.sparkSession.range(1).select(
        raise_error("disk full").cast("int").alias("key")
    )
    return df.unionByName(failing_df, allowMissingColumns=True)


@pytest.fixture
def table(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path / "table"), ["key"])
    return stored_table.ensure(
        make_key_value_df(spark, (1, "a"), (1, "b"), (2, "c"), (None, "d"))
    )


class TestStoredTable:
    def test_merge_upserts_and_deletes_by_key(self, spark, table):
        changes = make_key_value_df(
            spark, (1, "new"), (2, None), (3, "added"), (None, "e")
        )
        table.merge(changes.withColumn("gone", isnull("value")), removed="gone")
        table.append(make_key_value_df(spark, (2, "back")))
        reopened = StoredTable(spark, table.path)
        assert collect_sorted(reopened.read()) == [
            (None, "e"),
            (1, "new"),
            (2, "back"),
            (3, "added"),
        ]

    def test_failed_write_leaves_table_unchanged(self, spark, table):
        before = collect_sorted(table.read())
        with pytest.raises(Exception, match="disk full"):
            table.replace(with_failing_partition(make_key_value_df(spark, (9, "x"))))
        assert collect_sorted(table.read()) == before
        table.replace(table.read().filter("key = 2"))
        assert collect_sorted(table.read()) == [(2, "c")]

    def test_read_before_tag_returns_snapshot_before_first_attempt(self, spark, table):
        before = collect_sorted(table.read())
        table.merge(make_key_value_df(spark, (1, "first try")), tag="run-7")
        table.merge(make_key_value_df(spark, (1, "second try")), tag="run-7")
        assert table.tags() == {"", "run-7"}
        table.compact()
        assert collect_sorted(table.read(before="run-7")) == before
        assert collect_sorted(table.read_tagged("run-7")) == [
            (1, "first try"),
            (1, "second try"),
        ]

    def test_merges_trigger_compaction_without_deleting_files(self, spark, table):
        table.compact_after = 2
        for value in "xyz":
            table.merge(make_key_value_df(spark, (1, value)))
        assert collect_sorted(table.read()) == [(None, "d"), (1, "z"), (2, "c")]
        assert len(table.superseded_folders()) == 3
        assert len(list(Path(table.path).glob("*/_batch=*"))) == 5

    def test_append_with_new_columns_evolves_schema(self, spark, table):
        table.append(make_df(spark, "note string, key int", [("hello", 5)]))
        table.append(make_key_value_df(spark, (6, "f")))
        df = StoredTable(spark, table.path).read().filter("key >= 2")
        assert collect_sorted(df) == [
            (2, "c", None),
            (5, None, "hello"),
            (6, "f", None),
        ]

    def test_merge_ignores_stale_versions_even_after_compacted_delete(
        self, spark, table
    ):
        def merge(*rows):
            changes = make_df(spark, "key int, value string, age int", rows)
            table.merge(
                changes.withColumn("gone", isnull("value")), "gone", version="age"
            )

        merge((1, "new", 5), (2, None, 5))
        table.compact()
        merge((1, "old", 4), (2, "revived", 5), (3, "added", 1))
        reopened = StoredTable(spark, table.path)
        assert collect_sorted(reopened.read()) == [
            (None, "d"),
            (1, "new"),
            (3, "added"),
        ]

    def test_lookup_prunes_buckets_by_key(self, spark, tmp_path):
        bucketed_table = StoredTable(spark, str(tmp_path), ["id"], bucket_by="id")
        bucketed_table.replace(spark.range(50_000).withColumn("value", lit("old")))
        with temporary_settings(spark, {batches.BUCKETS_SETTING: "4"}):
            bucketed_table.merge(
                spark.range(40_000, 50_000).withColumn("value", lit("new"))
            )
        result_df = bucketed_table.lookup(
            make_df(spark, "id int", [(3,), (49_999,)]), "id"
        )
        assert collect_sorted(result_df) == [(3, "old"), (49_999, "new")]
        assert (
            count_files_read(result_df) <= 4
            and len(bucketed_table.read().inputFiles()) == 20
        )

    def test_versioned_merge_prunes_buckets_by_key(self, spark, tmp_path, monkeypatch):
        def spy_write(batch, df, shape):
            files_read.append(count_files_read(df))
            original_write(batch, df, shape)

        def merge(*rows):
            changes = make_df(spark, "id long, value string, version int", rows)
            bucketed_table.merge(changes.coalesce(1), version="version")

        bucketed_table = StoredTable(spark, str(tmp_path), ["id"], bucket_by="id")
        bucketed_table.replace(spark.range(20_000).withColumn("value", lit("first")))
        merge(*[(key, "second", 2) for key in (None, *range(0, 20_000, 100))])
        assert len(bucketed_table.read().inputFiles()) == 32

        files_read = []
        original_write = batches.Batch.write
        monkeypatch.setattr(batches.Batch, "write", spy_write)
        merge((None, "late", 1), (0, "late", 1), (19_900, "third", 3))
        result_df = bucketed_table.read().filter("id IS NULL OR id IN (0, 19900)")
        assert collect_sorted(result_df) == [
            (None, "second"),
            (0, "second"),
            (19_900, "third"),
        ]
        assert files_read == [1 + 3]

    def test_write_lists_only_active_batch_directories_once(
        self, spark, table, monkeypatch
    ):
        monkeypatch.setattr(batches, "SHELF_SIZE", 2)
        for value in "wxyz":
            table.replace(make_key_value_df(spark, (1, value)))
        list_paths_spy = Mock(wraps=batches.list_paths)
        monkeypatch.setattr(batches, "list_paths", list_paths_spy)
        table.merge(make_key_value_df(spark, (2, "merged")))
        assert list_paths_spy.call_count == 2
        assert collect_sorted(table.read()) == [(1, "z"), (2, "merged")]

    def test_instance_deletes_only_superseded_folders_it_wrote(self, spark, table):
        reopened = StoredTable(spark, table.path)
        reopened.compact()
        assert reopened.discard_superseded() == table.superseded_folders() != []
        assert table.discard_superseded() == table.superseded_folders() == []
        assert table.read().count() == 4

    def test_merge_rejects_changed_key_columns(self, spark, table):
        table.merge(make_key_value_df(spark, (1, "x")))
        with pytest.raises(ValueError, match="keys"):
            StoredTable(spark, table.path, ["value"]).merge(
                make_key_value_df(spark, (1, "y"))
            )


class TestCatalog:
    @pytest.fixture
    def namespace(self, spark):
        return catalog.create_temp_namespace(spark, "test")

    def test_one_failed_write_leaves_all_tables_unchanged(self, spark, namespace):
        table_names = [f"{namespace}.first", f"{namespace}.second"]
        old_df = make_key_value_df(spark, (1, "old"))
        new_df = make_key_value_df(spark, (1, "new"))
        catalog.replace_tables(
            [catalog.TableReplacement(name, old_df) for name in table_names]
        )
        with pytest.raises(Exception, match="disk full"):
            catalog.replace_tables(
                list(
                    map(
                        catalog.TableReplacement,
                        table_names,
                        (new_df, with_failing_partition(new_df)),
                    )
                )
            )
        assert [collect_sorted(spark.table(name)) for name in table_names] == [
            [(1, "old")]
        ] * 2

        catalog.replace_tables(
            [catalog.TableReplacement(name, new_df) for name in table_names]
        )
        assert [collect_sorted(spark.table(name)) for name in table_names] == [
            [(1, "new")]
        ] * 2
        assert [table.name for table in spark.catalog.listTables(namespace)] == [
            "first",
            "second",
        ]
        assert len(catalog.superseded_folders(spark, table_names[0])) == 2

    @pytest.mark.parametrize("table_format", ["parquet", "orc"])
    def test_replace_preserves_partition_values_and_drops_stale_partitions(
        self, spark, namespace, table_format
    ):
        name = f"{namespace}.states"
        rows = list(enumerate(["a", "A ", "007", "Île/Sud", "%20", None]))
        catalog.replace_table(
            make_key_value_df(spark, (9, "stale")), name, partition_by=["value"]
        )
        saved_df = catalog.replace_table(
            make_key_value_df(spark, *rows), name, table_format, ["value"]
        )
        assert collect_sorted(saved_df) == rows
        assert len({Path(path).parent for path in saved_df.inputFiles()}) == len(rows)
        assert collect_sorted(saved_df.filter("value = '007'")) == [(2, "007")]
        assert [c.name for c in spark.catalog.listColumns(name) if c.isPartition] == [
            "value"
        ]
        assert all(path.endswith(table_format) for path in saved_df.inputFiles())

    def test_transactional_format_overwrites_only_after_approval(
        self, spark, namespace, monkeypatch
    ):
        monkeypatch.setattr(catalog, "TRANSACTIONAL_FORMATS", ("parquet",))
        name = f"{namespace}.states"
        catalog.replace_table(
            make_key_value_df(spark, (1, "old")), name, partition_by=["value"]
        )
        replacements = [
            catalog.TableReplacement(
                name, make_key_value_df(spark, (2, "new")), ["value"]
            )
        ]
        with pytest.raises(ValueError):
            catalog.replace_tables(replacements, approve=Mock(side_effect=ValueError))
        assert collect_sorted(spark.table(name)) == [(1, "old")]
        catalog.replace_tables(replacements, approve=Mock())
        assert collect_sorted(spark.table(name)) == [(2, "new")]

    def test_replaced_managed_table_is_kept_as_backup(self, spark, namespace):
        spark.range(3).write.saveAsTable(f"{namespace}.report")
        saved_df = catalog.replace_table(
            make_key_value_df(spark, (1, "a")), f"{namespace}.report"
        )
        assert collect_sorted(saved_df) == [(1, "a")]
        (backup_table,) = spark.catalog.listTables(namespace, "report_replaced*")
        assert spark.table(f"{namespace}.{backup_table.name}").count() == 3


class TestCsv:
    def test_round_trip_preserves_text(self, spark, tmp_path):
        texts = [" padded ", "a,b", '""', 'back\\"slash\\', "two\nlines", "crlf\r\n"]
        texts += [" ", "#🎁", None]
        df = make_key_value_df(spark, *enumerate([*texts, ""]))
        write_csv(df, f"{tmp_path}/out")
        result_df = read_csv(spark, f"{tmp_path}/out", df.schema)
        assert collect_sorted(result_df) == [*enumerate([*texts, None])]

    @pytest.mark.parametrize("compression", [None, "gzip"])
    def test_write_limits_rows_per_file(
        self, spark, tmp_path, monkeypatch, compression
    ):
        monkeypatch.setattr(csv_files, "ROWS_PER_FILE", 10)
        row_count = 30 * spark.sparkContext.defaultParallelism
        df = make_key_value_df(
            spark, *[(key, "two\nlines") for key in range(row_count)]
        )
        write_csv(df, f"{tmp_path}/out", compression)
        assert collect_sorted(
            read_csv(spark, f"{tmp_path}/out", df.schema)
        ) == collect_sorted(df)
        rows_per_file = (
            read_csv_as_strings(spark, f"{tmp_path}/out")
            .groupBy("_metadata.file_name")
            .count()
        )
        assert max(collect_sorted(rows_per_file, "count")) == (10,)

    def test_matches_columns_by_name_and_keeps_extra_columns(self, spark, tmp_path):
        path = tmp_path / "in.csv"
        path.write_text("VALUE,extra,Key\na,007,1\nb,,\n")
        df = read_csv(
            spark, str(path), make_key_value_df(spark).schema, multi_line=False
        )
        assert collect_sorted(df, "key", "value", "extra") == [
            (None, "b", None),
            (1, "a", "007"),
        ]

    def test_malformed_value_raises_error_with_column_name(self, spark, tmp_path):
        (tmp_path / "in.csv").write_text("value,key\na,1\nb,oops\n")
        with pytest.raises(Exception, match="unreadable value in key"):
            read_csv(spark, str(tmp_path), make_key_value_df(spark).schema).select(
                "value"
            ).collect()

    def test_type_inference_is_lossless(self, spark, tmp_path):
        lines = [
            "id,code,padded,price,day,none",
            "1,2,007,0.125,2024-02-29,",
            "-5,x,8,12,,",
        ]
        (tmp_path / "in.csv").write_text("\n".join(lines))
        df = (
            Export(
                read_csv_as_strings(spark, str(tmp_path)),
                make_key_value_df(spark).schema,
            )
            .inferred()
            .checked()
        )
        expected_dtypes = [
            "bigint",
            "string",
            "string",
            "decimal(18,3)",
            "date",
            "string",
        ]
        assert [dtype for _, dtype in df.dtypes[:-1]] == expected_dtypes
        assert collect_sorted(df, "padded", "bad_columns") == [
            ("007", None),
            ("8", None),
        ]

    def test_warns_about_large_unsplittable_file(self, spark, tmp_path, caplog):
        (tmp_path / "in.csv").write_text("key\n" + "1\n" * 600)
        with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
            read_csv_as_strings(spark, str(tmp_path))
        assert "parsed by one task" in caplog.text

    def test_read_whole_files_parses_optional_id_and_arrival_time_from_filename(
        self, spark, tmp_path
    ):
        (tmp_path / "20240310T023000.250123_-7.csv").write_bytes(b"a\r\nb")
        (tmp_path / "orders.csv").write_text("c")
        timestamped, plain = (
            read_whole_files(spark, str(tmp_path)).orderBy("file_name").collect()
        )
        assert timestamped.file_id == -7 and timestamped.csv_text == "a\r\nb"
        assert (
            timestamped.arrived_at
            == datetime(2024, 3, 10, 2, 30, 0, 250123)
            < plain.arrived_at
        )

    def test_types_are_inferred_without_a_schema(self, spark, tmp_path):
        path = tmp_path / "in.csv"
        path.write_text("id,amount,day,active\n1,2.50,2024-01-31,Yes\n")
        dtypes = [dtype for _, dtype in read_csv(spark, str(path)).dtypes]
        assert dtypes == ["int", "double", "date", "string"]


class TestWorkspace:
    @staticmethod
    def cluster(folder):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(
            conf={workspace.SHARED_FOLDER_SETTING: folder}, sparkContext=context
        )

    def test_cluster_requires_shared_folder_setting(self):
        assert (
            workspace.shared_folder(self.cluster("hdfs:///shared/")) == "hdfs:///shared"
        )
        with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_SETTING):
            workspace.shared_folder(self.cluster(None))

    def test_scratch_cleans_up_only_its_own_files(self, spark):
        retained_df = workspace.materialise(spark.range(3), "kept")
        with workspace.Scratch(spark, "passing") as scratch:
            files = scratch.materialise(spark.range(3)).inputFiles()
        assert files and not any(workspace.list_paths(spark, file) for file in files)
        assert retained_df.count() == 3
