import pyarrow.parquet as pq
import pytest

from afterbell.sources import tables
from afterbell.sources.files import Folder
from afterbell.sources.tables import BucketedTable, Table
from tests.support import Stopped, day, get_final_plan, values


def rows(spark, *pairs):
    return spark.createDataFrame(
        [(day(day_number), value) for day_number, value in pairs],
        "day date, value string",
    )


def read_sorted_rows(table, version=None):
    return sorted((row.day.day, row.value) for row in table.read(version).collect())


@pytest.fixture(params=[None, "day"], ids=["plain", "partitioned"])
def table(spark, tmp_path, request):
    return Table(
        spark, str(tmp_path / "prices"), "day date, value string", request.param
    )


def test_missing_table_reads_as_empty_only_with_declared_schema(spark, table, tmp_path):
    assert not table.exists() and read_sorted_rows(table) == []
    table.create_if_missing()
    assert table.exists() and table.read().dtypes == [
        ("day", "date"),
        ("value", "string"),
    ]
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path / "undeclared")).read()


def test_table_can_be_overwritten_from_itself_and_restored(spark, table):
    table.replace(rows(spark, (1, "a"), (2, "b")))
    table.replace(table.read().filter("value = 'b'"))
    assert read_sorted_rows(table) == [(2, "b")]
    table.restore(1)
    assert read_sorted_rows(table) == [(1, "a"), (2, "b")]


def test_failed_or_interrupted_write_preserves_existing_rows(spark, table, stop_at):
    table.replace(rows(spark, (1, "a")))
    with pytest.raises(Exception, match="disk full"):
        table.replace(rows(spark, (2, "b")).filter("raise_error('disk full') IS NULL"))
    stop_at("prices")
    with pytest.raises(Stopped):
        table.append(rows(spark, (3, "c")))
    assert read_sorted_rows(table) == [(1, "a")]
    table.append(rows(spark, (3, "c")))
    assert read_sorted_rows(table) == [(1, "a"), (3, "c")]


def test_appending_multiple_dataframes_is_atomic(spark, table):
    with pytest.raises(Exception, match="disk full"):
        table.append(
            rows(spark, (1, "a")),
            rows(spark, (2, "b")).filter("raise_error('disk full') IS NULL"),
        )
    assert read_sorted_rows(table) == []
    table.append(rows(spark, (1, "a")), rows(spark, (2, "b")))
    assert read_sorted_rows(table) == [(1, "a"), (2, "b")] and table.version() == 1


def test_append_adds_new_columns_but_rejects_type_changes(spark, table):
    table.append(rows(spark, (1, "a")))
    table.append(rows(spark, (2, "b")).selectExpr("true AS otc", "*"))
    assert sorted(values(table.read())) == [(day(1), "a", None), (day(2), "b", True)]
    with pytest.raises(TypeError, match="otc"):
        table.append(rows(spark, (3, "c")).selectExpr("*", "'yes' AS otc"))


def test_replace_partitions_preserves_files_in_other_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path / "prices"), partition_by="day")
    table.replace(rows(spark, (1, "a"), (2, "b"), (3, "c")))
    first_day_files = {
        file for file in table.read().inputFiles() if "2025-02-01" in file
    }
    table.replace_partitions(rows(spark, (2, "new")), [day(2), day(3)])
    assert read_sorted_rows(table) == [(1, "a"), (2, "new")]
    assert first_day_files and first_day_files < set(table.read().inputFiles())


@pytest.mark.parametrize(("rebalance", "files"), [(False, 4 * 3), (True, 4)])
def test_replace_evaluates_rows_once_and_rebalances_only_on_request(
    spark, tmp_path, rebalance, files
):
    table = Table(spark, str(tmp_path / "prices"), partition_by="id % 4")
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    table.replace(
        spark.range(600, numPartitions=3).mapInArrow(count_rows, "id long"), rebalance
    )
    assert (
        row_counter.value == table.read().count() == 600
        and len(table.read().inputFiles()) == files
    )
    assert table.read(partitions=[1]).count() == 150 and table.read().columns == ["id"]


def test_compaction_preserves_rows_and_commit_metadata(spark, table):
    for part_number in (1, 2, 3):
        table.append(
            rows(spark, (1, str(part_number))), **{f"part {part_number}": part_number}
        )
    table.compact()
    assert (
        read_sorted_rows(table) == [(1, "1"), (1, "2"), (1, "3")]
        and len(table.read().inputFiles()) == 1
    )
    assert table.notes() == {"part 1": 1, "part 2": 2, "part 3": 3} and table.notes(
        1
    ) == {"part 1": 1}


@pytest.mark.parametrize("rows_per_bucket", [1, 100])
def test_update_upserts_deletes_and_reinserts_rows_by_key(
    spark, tmp_path, monkeypatch, rows_per_bucket
):
    monkeypatch.setattr(tables, "ROWS_PER_BUCKET", rows_per_bucket)
    table = BucketedTable(spark, str(tmp_path / "latest"), None, "day", ["day"])
    table.update(rows(spark, (1, "a"), (2, "b"), (3, "c")))
    table.update(
        rows(spark, (2, "changed"), (4, "d")), deleted=rows(spark, (1, None), (2, None))
    )
    assert read_sorted_rows(table) == [(2, "changed"), (3, "c"), (4, "d")]
    table = BucketedTable(spark, table.path, None, "day", ["day"])
    table.update(rows(spark, (1, "back")), deleted=rows(spark, (4, None)))
    assert read_sorted_rows(table) == [(1, "back"), (2, "changed"), (3, "c")]
    assert read_sorted_rows(table, version=1) == [(1, "a"), (2, "b"), (3, "c")]


def test_update_rewrites_one_bucket_and_read_requires_no_join(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "ROWS_PER_BUCKET", 100)
    table = BucketedTable(spark, str(tmp_path / "latest"), None, "id", ["id"])
    table.replace(spark.range(1000))
    table.update(spark.range(5, 6))
    assert (
        len(table.changed_partitions(1)) == 1
        and table.read_difference(2, 1).count() < 150
    )
    assert table.read().count() == 1000 and "Join" not in get_final_plan(table.read())


def test_control_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "markers"))
    folder.publish_text("done", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("done", "second")
    assert folder.read_text("done") == "first"


@pytest.mark.parametrize("partition_by", [None, "id DIV 1000"])
def test_dictionary_encoding_is_disabled_only_for_vector_columns(
    spark, tmp_path, partition_by
):
    df = spark.range(500, numPartitions=1).selectExpr(
        "id", "'same' AS label", "array(0F, 1F, 0F) AS embedding"
    )
    table = Table(spark, str(tmp_path / "vectors"), partition_by=partition_by)
    table.replace(df)
    (file,) = table.read().inputFiles()
    label, embedding = map(pq.read_metadata(file).row_group(0).column, (1, 2))
    assert (
        label.has_dictionary_page
        and not embedding.has_dictionary_page
        and embedding.compression == "ZSTD"
    )
    assert table.read().orderBy("id").collect() == df.collect()
