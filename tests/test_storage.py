from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from foldersift.schemas import FILES, PAGES, PARENTS, PERMISSIONS, Table
from foldersift.sources.filesystem import Location
from foldersift.sources.landing import Landing
from foldersift.sources.scratch import scoped_stage, get_shared_folder, stage
from tests.support.tables import (
    BASE_TIMESTAMP,
    df_from_dicts,
    page,
    collect_sorted_rows,
)

NUMBERS_TABLE = Table("numbers", {"id": "bigint"}, key=("id",))


def test_table_can_be_overwritten_from_its_own_data(spark, warehouse):
    assert warehouse.read(NUMBERS_TABLE).isEmpty()
    original_df = warehouse.replace(NUMBERS_TABLE, spark.range(2))
    warehouse.replace(NUMBERS_TABLE, original_df.selectExpr("id + 10 AS id"))
    warehouse.insert_absent(NUMBERS_TABLE, spark.range(11, 13))
    assert collect_sorted_rows(warehouse.read(NUMBERS_TABLE)) == [(10,), (11,), (12,)]
    assert collect_sorted_rows(original_df) == [(0,), (1,)]


def test_failed_overwrite_leaves_table_unchanged(spark, warehouse):
    warehouse.replace(NUMBERS_TABLE, spark.range(1))
    with pytest.raises((PySparkException, Py4JJavaError), match="stopped on purpose"):
        failing_expr = "IF(id = 5, raise_error('stopped on purpose'), id) AS id"
        warehouse.replace(NUMBERS_TABLE, spark.range(8).selectExpr(failing_expr))
    assert collect_sorted_rows(warehouse.read(NUMBERS_TABLE)) == [(0,)]
    assert collect_sorted_rows(warehouse.replace(NUMBERS_TABLE, spark.range(3, 4))) == [
        (3,)
    ]


def test_orphaned_files_from_aborted_write_are_not_committed(spark, warehouse):
    warehouse.replace(NUMBERS_TABLE, spark.range(1))
    task_output_path = f"{warehouse.folder(NUMBERS_TABLE)}/_temporary/0/task_202403010000_0001_m_000000"
    spark.range(5, 6).write.parquet(task_output_path)
    warehouse.insert_absent(NUMBERS_TABLE, spark.range(5, 7))
    assert collect_sorted_rows(warehouse.read(NUMBERS_TABLE)) == [(0,), (5,), (6,)]


@pytest.mark.parametrize("file_format", ["json", "parquet"])
def test_landing_round_trip_preserves_pages(spark, file_format):
    bodies = [None, "", 'two\nlines "😀" \\  ']
    landed_at = BASE_TIMESTAMP.replace(microsecond=123456)
    pages_df = df_from_dicts(
        spark, PAGES, [page(1, [], body=body, landed_at=landed_at) for body in bodies]
    )
    landing = Landing.temporary(spark, PAGES, file_format).deliver(pages_df)
    assert collect_sorted_rows(landing.read()) == collect_sorted_rows(pages_df)


def test_corrupt_landing_file_raises_on_read(spark, tmp_path):
    # The truncated JSON line is synthetic test data.
    Path(tmp_path, "part.json").write_text('{"fetch_id": 1, "body": "{')
    with pytest.raises((PySparkException, Py4JJavaError), match="part.json"):
        Landing(spark, str(tmp_path), PAGES).read().collect()


def test_staged_tables_are_written_to_shared_folder(spark):
    shared_folder = Path(get_shared_folder(spark).removeprefix("file:"))
    part_files = [
        Path(uri.removeprefix("file://")) for uri in stage(spark.range(3)).inputFiles()
    ]
    assert part_files and all(
        part_file.is_relative_to(shared_folder) for part_file in part_files
    )


def test_scoped_stage_cleans_up_only_its_own_tables(spark, tmp_path):
    with scoped_stage(spark) as save:
        part_file = Path(save(spark.range(3)).inputFiles()[0].removeprefix("file://"))
        assert part_file.exists()
    Location(spark, str(tmp_path)).remove_temporary_folder()
    assert tmp_path.exists() and not part_file.parent.exists()


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
