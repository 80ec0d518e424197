"""Test that commits are atomic, upserts rewrite only affected folders, and old data is retained."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_rows_equal
from tests.faults import settings
from tillbook.session import run_in_parallel
from tillbook.sources import files, merge
from tillbook.sources.catalog import register_tables, generate_temp_database_name
from tillbook.sources.merge import read_matching_rows, upsert
from tillbook.sources.scratch import (
    keeps_only_its_result,
    materialize,
    release,
    create_scratch_dir,
    temporary_copies,
)
from tillbook.sources.store import TableStore

JANUARY = date(2016, 1, 1)
FEBRUARY = date(2016, 2, 1)


@pytest.fixture
def root(tmp_path):
    return tmp_path / "the shop's tables"


def test_writes_are_invisible_until_committed(spark, root):
    store = TableStore(spark, root)
    store.replace("numbers", spark.range(2))
    assert "numbers" not in TableStore(spark, root)
    store.commit(step=1)
    store.append("numbers", spark.range(2, 3))
    assert_rows_equal(TableStore(spark, root).read("numbers"), [(0,), (1,)])
    store.commit()
    assert_rows_equal(TableStore(spark, root).read("numbers"), [(0,), (1,), (2,)])
    assert TableStore(spark, root).notes == {"step": 1}


def test_stale_writer_cannot_commit(spark, root):
    writer = TableStore(spark, root)
    stale_writer = TableStore(spark, root)
    writer.commit()
    with pytest.raises(FileExistsError):
        stale_writer.commit()


def test_reader_keeps_snapshot_when_table_is_replaced(spark, root):
    store = TableStore(spark, root)
    snapshot_df = store.replace("numbers", spark.range(1))
    old_folder = store.folder_of("numbers")
    store.commit()
    store.replace("numbers", spark.range(5, 6))
    store.commit()
    assert_rows_equal(snapshot_df, [(0,)])
    assert store.unused_paths() == [old_folder]


def items(spark, start, end, state):
    return spark.range(start, end, numPartitions=1).withColumn("state", lit(state))


def test_upsert_rewrites_only_affected_folders(spark, root, monkeypatch):
    monkeypatch.setattr(merge, "FOLDER_ROWS", 13)
    store = TableStore(spark, root)
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "30"}):
        upsert(store, "items", items(spark, 0, 800, "old"), ["id"])
    original_paths = set(store.tables["items"].paths)
    assert len(store.read("items").inputFiles()) > 3 * len(original_paths)
    changes = {-5: "new", 3: "new", 799: None, 900: "new"}
    batch = spark.createDataFrame(changes.items(), "id long, state string")
    assert_rows_equal(
        read_matching_rows(store, "items", batch, ["id"]), [(3, "old"), (799, "old")]
    )
    upsert(store, "items", batch, ["id"])

    assert_rows_equal(
        store.read("items"), (dict.fromkeys(range(800), "old") | changes).items()
    )
    replaced_paths = original_paths - set(store.tables["items"].paths)
    assert (len(original_paths), len(replaced_paths)) == (8, 2)
    assert store.unused_paths() == sorted(f"{root}/{path}" for path in replaced_paths)


def test_repeated_upserts_do_not_accumulate_small_files(spark, root, monkeypatch):
    monkeypatch.setattr(merge, "FOLDER_ROWS", 25)
    store = TableStore(spark, root)
    for start in range(0, 100, 10):
        upsert(store, "items", items(spark, start, start + 10, "new"), ["id"])
    assert_rows_equal(store.read("items"), [(n, "new") for n in range(100)])
    assert (
        1
        < len(store.tables["items"].paths)
        == len(store.read("items").inputFiles())
        <= 3
    )


def test_partition_overwrite_is_selective_and_visible_in_catalog(spark, root):
    def create_sales_df(*rows):
        return spark.createDataFrame(rows, "total int, month date")

    store = TableStore(spark, root)
    database = generate_temp_database_name()
    store.replace(
        "sales",
        create_sales_df((1, JANUARY), (2, FEBRUARY), (3, None)),
        partition_by="month",
    )
    register_tables(store, database, ["sales"])
    store.replace_partitions(
        "sales", create_sales_df((4, None)), "month", [FEBRUARY, None]
    )
    register_tables(store, database, ["sales"])
    for table in (store.read("sales"), spark.table(f"{database}.sales")):
        assert_rows_equal(table, [(1, JANUARY), (4, None)])


def test_register_tables_does_not_replace_managed_table(spark, root):
    store = TableStore(spark, root)
    database = generate_temp_database_name()
    spark.sql(f"CREATE DATABASE {database}")
    spark.range(1).write.saveAsTable(f"{database}.numbers")
    store.replace("numbers", spark.range(5))
    with pytest.raises(ValueError, match="not an external table"):
        register_tables(store, database, ["numbers"])
    assert spark.table(f"{database}.numbers").count() == 1


def test_scratch_dir_is_under_checkpoint_dir(spark):
    scratch_dir = create_scratch_dir(spark, "x")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_dir.startswith(checkpoint_dir)


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(sparkContext=context, conf={}), "x")


def test_cleanup_releases_only_temporary_copies_in_scope(spark, tmp_path):
    outer_df = materialize(spark.range(1))
    with temporary_copies():
        inner_dfs = run_in_parallel(spark, materialize, [outer_df, outer_df])
    assert not any(
        files.exists(spark, path) for df in inner_dfs for path in df.inputFiles()
    )
    assert_rows_equal(outer_df, [(0,)])

    stored_df = TableStore(spark, tmp_path).replace("numbers", outer_df)
    release(outer_df, stored_df)
    files.remove_temporary_folder(spark, str(tmp_path))
    assert not files.exists(spark, outer_df.inputFiles()[0])
    assert_rows_equal(stored_df, [(0,)])


def test_materialized_result_outlives_intermediates_until_caller_scope_exits(spark):
    intermediates = []

    @keeps_only_its_result
    def double_ids(df):
        intermediates.append(materialize(df))
        return materialize(intermediates[0].selectExpr("id * 2 AS id"))

    with temporary_copies():
        result = double_ids(spark.range(2))
        assert not files.exists(spark, intermediates[0].inputFiles()[0])
        assert_rows_equal(result, [(0,), (2,)])
    assert not files.exists(spark, result.inputFiles()[0])
