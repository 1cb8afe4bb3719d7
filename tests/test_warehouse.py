"""Test that warehouse loads are atomic and all job state is persisted."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from cardwatch.schemas import DATE, LONG, create_small_df, make_schema
from cardwatch.storage.scratch import materialize, temporary_scratch_folder
from cardwatch.storage.warehouse import Table, Warehouse
from tests.support.frames import day, settings, to_tuples

ROW_SCHEMA = make_schema(value=LONG, file_date=DATE)
FIRST, SECOND, THIRD = (
    Table(name, ROW_SCHEMA) for name in ("first", "second", "third")
)


def values(df) -> list[int]:
    return sorted(row[0] for row in to_tuples(df))


def load_row(warehouse: Warehouse, day_number: int, replace: bool = False) -> None:
    with warehouse.load([day(day_number)]) as load:
        (load.replace if replace else load.append)(
            FIRST,
            create_small_df(
                warehouse.spark, ROW_SCHEMA, [(day_number, day(day_number))]
            ),
        )


def test_new_table_is_empty_with_declared_schema(warehouse):
    assert warehouse.read(FIRST).schema == ROW_SCHEMA
    assert values(warehouse.read(FIRST)) == [] and warehouse.dates(FIRST) == []


def test_append_accumulates_and_replace_overwrites(spark, warehouse):
    reader = Warehouse(spark, warehouse.root)
    load_row(warehouse, 1)
    load_row(warehouse, 2)
    snapshot_df = reader.read(FIRST)
    load_row(warehouse, 3, replace=True)
    load_row(warehouse, 4)
    assert values(snapshot_df) == [1, 2]
    assert values(reader.read(FIRST)) == [3, 4] and reader.dates(FIRST) == [
        day(3),
        day(4),
    ]
    assert len(reader.unused_folders(FIRST)) == 2


def test_read_by_date_prunes_other_loads(warehouse):
    load_row(warehouse, 1)
    load_row(warehouse, 2)
    second_day_df = warehouse.read(FIRST, [day(2)])
    assert values(second_day_df) == [2]
    assert len({Path(file).parent for file in second_day_df.inputFiles()}) == 1


def test_failed_load_commits_no_tables(spark, warehouse):
    df = create_small_df(spark, ROW_SCHEMA, [(1, day(1))])
    with pytest.raises(PySparkException), warehouse.load([day(1)]) as load:
        load.write_all(
            {
                FIRST: df,
                SECOND: df.selectExpr(
                    "raise_error('disk on fire') AS value", "file_date"
                ),
            }
        )
    reopened = Warehouse(spark, warehouse.root)
    assert values(reopened.read(FIRST)) == [] and reopened.dates(FIRST) == []
    load_row(reopened, 1)
    assert (
        values(reopened.read(FIRST)) == [1] and len(reopened.unused_folders(FIRST)) == 1
    )


def test_concurrent_loads_for_same_date_reject_second_commit(spark, warehouse):
    conflicting_load = Warehouse(spark, warehouse.root).load([day(1)])
    conflicting_load.append(FIRST, create_small_df(spark, ROW_SCHEMA, [(99, day(1))]))
    load_row(warehouse, 1)
    with pytest.raises(RuntimeError, match="another run"):
        conflicting_load.commit()
    assert values(warehouse.read(FIRST)) == [1]


def test_compaction_preserves_rows_and_dates(spark, warehouse):
    for day_number in (1, 2, 3):
        load_row(warehouse, day_number)
    warehouse.compact(FIRST)
    load_row(warehouse, 4)
    reopened = Warehouse(spark, warehouse.root)
    assert len(reopened.loads(FIRST)) == 2 and reopened.dates(FIRST) == [
        day(1),
        day(2),
        day(3),
        day(4),
    ]
    assert values(reopened.read(FIRST)) == [1, 2, 3, 4] and values(
        reopened.read(FIRST, [day(2)])
    ) == [2]


def test_duplicate_batch_marker_is_rejected_even_after_overwrite(warehouse):
    def commit_batch_marker() -> None:
        with warehouse.load(marks=["batch 1"]) as load:
            load.append_nothing(FIRST)

    commit_batch_marker()
    load_row(warehouse, 1, replace=True)
    with pytest.raises(RuntimeError, match="another run has loaded batch 1"):
        commit_batch_marker()


def test_reader_starts_from_log_checkpoint(spark, warehouse):
    for day_number in (1, 2, 3):
        load_row(warehouse, day_number, replace=day_number == 2)
    warehouse.summarize_log()
    load_row(warehouse, 4)
    # Deliberately corrupt a checkpointed log entry to verify that it is not read.
    Path(warehouse.root, "load_log", "000000001.json").write_text("damaged")
    assert values(Warehouse(spark, warehouse.root).read(FIRST)) == [2, 3, 4]


def test_route_writes_each_row_to_first_matching_table(spark, warehouse):
    with warehouse.load() as load:
        df = create_small_df(spark, ROW_SCHEMA, [(n, day(1)) for n in range(4)])
        load.route(df, {FIRST: "value < 1", SECOND: "value > 9", THIRD: "true"})
    assert [values(warehouse.read(table)) for table in (FIRST, SECOND, THIRD)] == [
        [0],
        [],
        [1, 2, 3],
    ]


def test_materialize_writes_to_shared_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            files = materialize(spark.range(3)).inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_temporary_scratch_folder_deletes_only_its_own_data_on_exit(spark):
    retained_df = materialize(spark.range(2))
    with temporary_scratch_folder(spark) as scratch_dir:
        assert values(materialize(spark.range(3), scratch_dir)) == [0, 1, 2]
        assert Path(urlparse(scratch_dir).path).exists()
    assert not Path(urlparse(scratch_dir).path).exists()
    assert values(retained_df) == [0, 1]
