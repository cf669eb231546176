from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyward.functions import json_values
from tallyward.sources import staged as landing
from tallyward.sources import workspace
from tallyward.sources.files import Folder
from tallyward.sources.keyed import KeyedTable
from tallyward.sources.stored import (
    Landing,
    PartitionedTable,
    append_missing,
    read_parquet_or_empty,
    write_table,
)
from tallyward.sources.tables import create_small_df
from tests.support import collect_sorted_rows, create_stage_lines_df, stored


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_small_df(spark, rows, "key string, value int")


@pytest.fixture
def by_length(spark, tmp_path):
    partition_col = F.length("key").alias("length")
    return PartitionedTable(
        spark, tmp_path / "table", "key string, value int", ["key"], partition_col
    )


def test_writes_rewrite_only_affected_partitions(spark, tmp_path, pairs, by_length):
    by_length.upsert(pairs(("a", 1), ("b", 2), ("cc", 3)))
    unaffected_files = list(tmp_path.glob("table/length=2/*"))
    by_length.upsert(pairs(("a", 4), ("ddd", 5)))
    by_length.insert(pairs(("a", 6), ("e", 7), ("e", 7)))
    expected = [("a", 4), ("b", 2), ("cc", 3), ("ddd", 5), ("e", 7)]
    assert (
        collect_sorted_rows(by_length.read())
        == stored(spark, tmp_path / "table", "key", "value")
        == expected
    )
    assert unaffected_files and all(file.exists() for file in unaffected_files)
    by_length.replace(pairs(("ff", 8)), partitions=[1, 2])
    assert stored(spark, tmp_path / "table", "key", "value") == [("ddd", 5), ("ff", 8)]


@pytest.mark.parametrize("renames", range(6))
def test_upsert_is_atomic_when_interrupted_at_any_rename(
    tmp_path, pairs, by_length, stop_after, renames
):
    by_length.upsert(pairs(("a", 1), ("b", 1), ("cc", 1)))
    with stop_after(renames):
        by_length.upsert(pairs(("a", 2), ("cc", 2)))
    expected_value = 2 if renames else 1
    paths_before = set(tmp_path.rglob("*"))
    assert collect_sorted_rows(by_length.read()) == [
        ("a", expected_value),
        ("b", 1),
        ("cc", expected_value),
    ]
    assert (
        collect_sorted_rows(by_length.read([2, 3])) == [("cc", expected_value)]
        and set(tmp_path.rglob("*")) == paths_before
    )
    by_length.upsert(pairs(("b", 3)))
    assert collect_sorted_rows(by_length.read()) == [
        ("a", expected_value),
        ("b", 3),
        ("cc", expected_value),
    ]


@pytest.mark.parametrize("renames", range(3))
def test_overwrite_is_atomic_when_interrupted_at_any_rename(
    spark, tmp_path, pairs, stop_after, renames
):
    path = tmp_path / "table"
    schema = write_table(pairs(("old", 1)), path).schema
    with stop_after(renames):
        write_table(pairs(("new", 1)), path)
    write_table(
        read_parquet_or_empty(spark, path, schema).withColumn(
            "value", F.col("value") + 1
        ),
        path,
    )
    assert stored(spark, path) == [("new" if renames else "old", 2)]


def test_sparse_upsert_rewrites_few_keyed_table_partitions(spark, tmp_path):
    def create_range_df(start: int, end: int, step: int, value: int):
        return spark.range(start, end, step).select(
            F.expr("id * id * id AS key"), F.lit(value).alias("value")
        )

    table = KeyedTable(
        spark, tmp_path / "table", "key bigint, value int", "key", rows_per_part=100
    )
    table.upsert(create_range_df(0, 19_950, 1, value=0))
    files_before = set(tmp_path.glob("table/*/*.parquet"))
    updates = create_range_df(0, 19_950, 2000, value=1).union(
        create_range_df(19_930, 20_020, 1, value=1)
    )
    assert (
        updates.count() == 100
        and len(table.read(table.partitions_of(updates)).inputFiles()) == 11
    )
    table.upsert(updates)
    files_after = set(tmp_path.glob("table/*/*.parquet"))
    assert (
        len(files_before),
        len(files_before - files_after),
        len(files_after - files_before),
    ) == (200, 11, 12)
    partition_sizes = (
        spark.read.parquet(str(tmp_path / "table"))
        .groupBy("part")
        .agg(F.count("*").alias("size"))
    )
    assert collect_sorted_rows(partition_sizes, "size") == [(20,)] + [(100,)] * 200
    assert collect_sorted_rows(table.read().where("value = 1")) == collect_sorted_rows(
        updates
    )


def test_missing_rows_are_appended_once(spark, tmp_path, pairs):
    for rows in ([], [("a", 1)], [("a", 2), ("b", 3)], [("b", 3)]):
        append_missing(pairs(*rows), str(tmp_path / "table"), ["key"])
    assert stored(spark, tmp_path / "table") == [("a", 1), ("b", 3)]


def test_append_commits_rows_and_checkpoint_atomically(
    spark, tmp_path, pairs, stop_before_rename
):
    table = Landing(spark, tmp_path / "table")
    table.append(pairs(("a", 1)), lambda df: {"rows": df.count()})
    with stop_before_rename("table"):
        table.append(pairs(("lost", 2), ("lost", 3)), lambda df: {"rows": df.count()})
    assert (stored(spark, tmp_path / "table"), table.checkpoint()) == (
        [("a", 1, 1)],
        {"rows": 1},
    )


def test_failed_write_leaves_table_unchanged(
    spark, tmp_path, pairs, stop_before_rename
):
    write_table(pairs(("old", 1)), tmp_path / "table")
    with stop_before_rename("table"):
        write_table(pairs(("lost", 2)), tmp_path / "table")
    assert stored(spark, tmp_path / "table") == [("old", 1)]
    write_table(pairs(("new", 3)), tmp_path / "table")
    assert stored(spark, tmp_path / "table") == [("new", 3)]
    assert stored(spark, next(tmp_path.glob("_replaced/table/*"))) == [("old", 1)]


def test_empty_and_missing_tables(tmp_path, pairs, by_length):
    assert by_length.read().isEmpty()
    empty_df = write_table(pairs(), tmp_path / "other", ["key"])
    assert (empty_df.columns, empty_df.count()) == (["key", "value"], 0)
    assert collect_sorted_rows(
        write_table(pairs(("007", 1)), tmp_path / "other", ["key"])
    ) == [("007", 1)]


def test_json_parser_requires_one_object_per_line_and_allows_duplicate_keys(spark):
    lines = [
        '{"n": 1},"end of the value"',
        '{"n": 2},"0"]',
        '{"n": 3, "other": {"k": 1, "k": 2}}',
        '{"n": 0, "n": 4}',
    ]
    records = landing.parse_json_records(
        create_stage_lines_df(spark, "upload", {"f": lines}),
        "upload",
        {"n": json_values.integer},
    )
    assert collect_sorted_rows(records, "line_no", "n") == [
        (1, None),
        (2, None),
        (3, 3),
        (4, 4),
    ]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    [file] = workspace.materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cluster_does_not_fall_back_to_local_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(cluster_session)


def test_files_round_trip_through_line_split_and_reassembly(
    spark, tmp_path, configure, as_if_large
):
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    file_contents = {
        "targets/plan 1+é.csv": "\n".join(f"\tline {number}" for number in range(400)),
        "egress/MAIN/ranges.json": '[{"ipv4_prefix": "192.0.2.0/24"}]',
    }
    for name, text in file_contents.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_text(text + "  \n\n")
    lines = landing.read_landing_area(spark, str(tmp_path))
    assert set(collect_sorted_rows(lines, "folder", "account_name")) == {
        ("targets", None),
        ("egress", "MAIN"),
    }
    assert (
        dict(
            collect_sorted_rows(
                landing.reassemble_files(lines, lines_per_part=16),
                "file_path",
                "file_text",
            )
        )
        == file_contents
    )


def test_csv_parser_requires_exact_field_count(spark):
    lines = create_stage_lines_df(
        spark,
        "upload",
        {"f": ["a,b", '" x, ""y"" ",\\', "x,", "x", "x,y,", "  ", None]},
    )
    records = landing.parse_csv_records(lines, "upload", ["a", "b"])
    assert collect_sorted_rows(records.where("is_readable"), "line_no", "a", "b") == [
        (2, 'x, "y"', "\\"),
        (3, "x", None),
    ]
    assert collect_sorted_rows(
        landing.build_quarantine_rows(records, F.when(~F.col("is_readable"), "misfit")),
        "line_no",
    ) == [(4,), (5,)]
