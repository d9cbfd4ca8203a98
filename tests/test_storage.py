"""Tests for file-backed and database-backed count tables."""

import shutil
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from footfall.files import Location
from footfall.operators.counts import get_latest_counts
from footfall.plans.inputs import read_count_log
from footfall.session import session_settings
from footfall.sources import data_files
from footfall.sources.count_table import CountTable, CurrentCountTable
from footfall.sources.table import KEEP_REPLACED_SETTING, Table, TableMismatchError
from tests.building import at, make_event, make_df, total, write_tables
from tests.comparing import get_folder_size, executed_plan, collect_rows

NOVEMBER = [total("2024-11-30 23:59", "/a", 1), total("2024-11-30 23:59", "/a", 2)]
JANUARY = [
    total("2025-01-30 10:00", "/a", 3),
    total("2025-01-30 10:00", "/a", 4),
    total("2025-01-31 23:59", "/b", 5),
]
FEBRUARY = [total("2025-02-01 00:00", "/a", 6), total("2025-02-01 00:00", "/a", 6)]
COMPACTED = NOVEMBER[1:] + JANUARY[1:] + FEBRUARY


@pytest.fixture
def table(spark, tmp_path):
    log = make_df(spark, "page_count_log", NOVEMBER + JANUARY + FEBRUARY)
    return CountTable(spark, str(tmp_path / "counts")).create().append(log)


def get_file_mtimes(table, dir_glob):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(table.path).glob(f"{dir_glob}/*.parquet")
    }


def test_create_initializes_schema_and_preserves_existing_rows(spark, table, tmp_path):
    assert (
        CountTable(spark, str(tmp_path / "new")).create().read().columns
        == table.read().columns
    )
    assert (
        collect_rows(CountTable(spark, table.path).create().between())
        == NOVEMBER + JANUARY + FEBRUARY
    )


def test_create_rejects_schema_or_window_mismatch(spark, table):
    with pytest.raises(TableMismatchError, match="columns"):
        Table(spark, table.path, "name string").create()
    with pytest.raises(TableMismatchError, match="window 0:01:00"):
        CountTable(spark, table.path, timedelta(minutes=5)).create()


def test_files_are_partitioned_by_month_and_sorted(spark, shop_dir, tmp_path):
    table = (
        CountTable(spark, str(tmp_path))
        .create()
        .append(read_count_log(spark, shop_dir).repartition(2))
    )
    table.compact(before=202501)
    assert table.partitions() == [202411, 202412, 202501, 202502]
    for path in get_file_mtimes(table, "month=*"):
        rows = pq.ParquetFile(path).read(["window_start", "page_url"])
        assert rows == rows.sort_by(
            [("window_start", "ascending"), ("page_url", "ascending")]
        )
        assert {
            f"month={start:%Y%m}" for start in rows["window_start"].to_pylist()
        } == {path.parent.name}


def test_range_read_prunes_partitions_and_pushes_down_predicates(table):
    january = table.between(at("2025-01-31"), at("2025-02-01"))
    assert collect_rows(january) == JANUARY[2:]
    assert all("month=202501" in path for path in january.inputFiles())
    assert "GreaterThanOrEqual(window_start" in executed_plan(january)
    assert collect_rows(table.between(start=at("2025-02-01"))) == FEBRUARY
    assert collect_rows(table.between(end=at("2025-01-01"))) == NOVEMBER
    assert collect_rows(table.between(at("2030-01-01"))) == []


def test_registered_table_is_queryable_with_sql(spark, table):
    table.register("registered_counts")
    table.append(
        make_df(spark, "page_count_log", [total("2025-03-01 00:00", "/a", 1)])
    ).register("registered_counts")
    months = spark.sql("SELECT month, count(*) FROM registered_counts GROUP BY month")
    assert collect_rows(months) == [(202411, 2), (202501, 3), (202502, 2), (202503, 1)]


def test_append_load_completes_partial_load_and_is_idempotent_per_load_id(
    spark, tmp_path
):
    table = CountTable(spark, str(tmp_path)).create()
    for load_id, rows in (
        ("a", FEBRUARY[:1]),
        ("a", NOVEMBER + FEBRUARY),
        ("a", NOVEMBER + FEBRUARY),
        ("b", NOVEMBER),
    ):
        table.append_load(make_df(spark, "page_count_log", rows), load_id)
    assert collect_rows(table.between()) == sorted(NOVEMBER * 2) + FEBRUARY


def test_uncommitted_files_from_killed_write_are_never_visible(spark, table, tmp_path):
    # The output committer stages a finished task's files here until the job commits.
    task_dir = tmp_path / "retried" / "_temporary" / "0" / "task_0_0_m_0"
    shutil.copytree(Path(table.path, "month=202411"), task_dir / "month=202411")
    retried = CountTable(spark, str(tmp_path / "retried")).create()
    retried.append_load(make_df(spark, "page_count_log", NOVEMBER), "a")
    assert collect_rows(retried.between()) == NOVEMBER


def test_compaction_shrinks_closed_months_once_and_skips_latest_month(spark, table):
    latest_mtimes = get_file_mtimes(table, "month=202502")
    initial_size = get_folder_size(table.path)
    assert table.compact() == [202411, 202501]
    assert (
        collect_rows(table.between())
        == collect_rows(spark.read.parquet(table.path).drop("month"))
        == COMPACTED
    )
    assert get_file_mtimes(table, "month=202502") == latest_mtimes
    assert get_folder_size(table.path) < initial_size

    compacted_mtimes = get_file_mtimes(table, "**")
    assert table.compact() == []
    assert get_file_mtimes(table, "**") == compacted_mtimes
    assert table.append(make_df(spark, "page_count_log", NOVEMBER)).compact() == [
        202411
    ]


@pytest.mark.parametrize(
    "why", ["an earlier run wrote them", "the setting asks for it"]
)
def test_replaced_files_are_archived_if_from_earlier_run_or_configured(
    spark, table, monkeypatch, why
):
    original_files = {path.name for path in get_file_mtimes(table, "month=202501")}
    if "earlier" in why:
        monkeypatch.setattr(data_files, "RUN", "0" * 12)
    with session_settings(spark, {KEEP_REPLACED_SETTING: str("setting" in why)}):
        CountTable(spark, table.path).compact()
    assert collect_rows(table.between()) == COMPACTED
    assert {
        path.name for path in get_file_mtimes(table, "_replaced/month=202501")
    } == original_files


def test_compaction_can_be_limited_to_month_range(table):
    assert table.compact(before=202503, since=202502) == [202502]
    assert collect_rows(table.between()) == NOVEMBER + JANUARY + FEBRUARY[1:]


@pytest.mark.parametrize("steps_done", range(13))
def test_compaction_failure_at_any_step_preserves_counts(
    spark, table, monkeypatch, steps_done
):
    """Simulate object-store moves (copy, then delete). The job may fail between the two or during a metadata write."""
    counts = collect_rows(table.counts())
    remaining_steps = iter(range(steps_done))
    original_delete = Location.delete

    def maybe_fail():
        if next(remaining_steps, None) is None:
            raise OSError("stopped")

    def write_non_atomically(location, text):
        Path(str(location)).write_text(text[: len(text) // 2])
        maybe_fail()
        Path(str(location)).write_text(text)

    def copy_and_delete(source, target):
        maybe_fail()
        shutil.copyfile(str(source), str(target))
        source.delete()

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Location, "write_text", write_non_atomically)
        patch.setattr(Location, "move_to", copy_and_delete)
        patch.setattr(
            Location,
            "delete",
            lambda location: maybe_fail() or original_delete(location),
        )
        table.compact()
    monkeypatch.setattr(data_files, "RUN", "0" * 12)
    reopened = CountTable(spark, table.path)
    assert collect_rows(reopened.between()) in (
        NOVEMBER + JANUARY + FEBRUARY,
        COMPACTED,
    )
    assert collect_rows(get_latest_counts(spark.read.parquet(table.path))) == counts

    late_row = total("2024-11-01 00:00", "/late", 1)
    reopened.append(make_df(spark, "page_count_log", [late_row])).compact()
    assert collect_rows(spark.read.parquet(table.path).drop("month")) == [
        late_row,
        *COMPACTED,
    ]


def inject_concurrent_job(monkeypatch, concurrent_job):
    """Run `concurrent_job` during the next rewrite, after the rewrite has read its input files."""
    original_exchange = data_files.DataFiles.exchange

    def patched_exchange(files, old, label, write):
        monkeypatch.setattr(data_files.DataFiles, "exchange", original_exchange)
        original_exchange(
            files, old, label, lambda *args: (write(*args), concurrent_job())
        )

    monkeypatch.setattr(data_files.DataFiles, "exchange", patched_exchange)


def test_backfill_preserves_concurrent_append_and_files_for_other_days(
    spark, table, monkeypatch
):
    initial_mtimes = get_file_mtimes(table, "month=202501")
    live_row = total("2025-01-15 12:00", "/live", 1)
    table.append(make_df(spark, "page_count_log", [live_row]))
    other_day_mtimes = (
        get_file_mtimes(table, "month=202501").items() - initial_mtimes.items()
    )
    inject_concurrent_job(
        monkeypatch,
        lambda: CountTable(spark, table.path).append(
            make_df(spark, "page_count_log", [live_row])
        ),
    )
    table.backfill(date(2025, 1, 31), make_df(spark, "click_events", []))
    assert collect_rows(table.between()) == [
        *NOVEMBER,
        live_row,
        live_row,
        *JANUARY[:2],
        *FEBRUARY,
    ]
    assert other_day_mtimes <= get_file_mtimes(table, "month=202501").items()


def test_compaction_fails_instead_of_overwriting_concurrent_backfill(
    spark, table, monkeypatch
):
    empty_clicks = make_df(spark, "click_events", [])
    inject_concurrent_job(
        monkeypatch,
        lambda: CountTable(spark, table.path).backfill(date(2025, 1, 31), empty_clicks),
    )
    with pytest.raises(data_files.ConcurrentModificationError):
        table.compact()
    assert collect_rows(table.between()) == NOVEMBER + JANUARY[:2] + FEBRUARY


def test_backfill_overwrites_one_day_and_is_idempotent(spark, table):
    times = ["2025-01-30 23:59:59", "2025-01-31 00:00:00", "2025-02-01 00:00:00"]
    for _ in range(2):
        table.backfill(
            date(2025, 1, 31),
            make_df(
                spark, "click_events", [make_event("u", "/c", time) for time in times]
            ),
        )
        assert collect_rows(table.between()) == [
            *NOVEMBER,
            *JANUARY[:2],
            total("2025-01-31 00:00", "/c", 1),
            *FEBRUARY,
        ]


def test_backfill_without_clicks_removes_emptied_partition(spark, table):
    table.backfill(date(2025, 2, 1), make_df(spark, "click_events", []))
    assert collect_rows(table.between()) == NOVEMBER + JANUARY
    assert table.partitions() == [202411, 202501]


def test_merge_keeps_max_count_and_rewrites_only_affected_partitions(spark, tmp_path):
    table = CurrentCountTable(spark, str(tmp_path)).create()
    table.merge(make_df(spark, "page_count_log", NOVEMBER))
    initial_mtimes = get_file_mtimes(table, "hour=*")
    for rows in (
        JANUARY,
        [total("2025-01-30 10:00", "/a", 1), total("2025-01-31 23:59", "/b", 9)],
        JANUARY,
        [],
    ):
        table.merge(make_df(spark, "page_count_log", rows))
    assert collect_rows(table.read().drop("hour")) == [
        NOVEMBER[1],
        JANUARY[1],
        total("2025-01-31 23:59", "/b", 9),
    ]
    assert initial_mtimes.items() <= get_file_mtimes(table, "hour=*").items()


def test_small_merges_rewrite_one_file_each_and_leave_no_stale_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("footfall.sources.table.MERGED_FILE_ROWS", 500)
    monkeypatch.setattr("footfall.sources.table.SMALL_FILE_BYTES", 0)
    table = CurrentCountTable(spark, str(tmp_path)).create()
    hour_rows = [
        total(f"10:{minute:02}", f"/{page}", 1)
        for minute in range(60)
        for page in range(50)
    ]
    table.merge(make_df(spark, "page_count_log", hour_rows))
    initial_mtimes = get_file_mtimes(table, "hour=*")
    initial_size = get_folder_size(tmp_path)
    for count in range(2, 8):
        table.merge(make_df(spark, "page_count_log", [total("10:59", "/7", count)]))
    assert collect_rows(table.read().groupBy("click_count").count()) == [
        (1, 2999),
        (7, 1),
    ]
    assert (
        len(initial_mtimes.items() & get_file_mtimes(table, "hour=*").items())
        == len(initial_mtimes) - 1
        == 5
    )
    assert get_folder_size(tmp_path) < 1.1 * initial_size


@pytest.fixture(scope="module")
def lookalike_dir(tmp_path_factory):
    """Write a count log with page URLs that only an exact string comparison can distinguish."""
    pages = [
        "/a",
        "/a ",
        "/a  ",
        "/A",
        " ",
        "/\u00e9",
        "/e\u0301",
        "/\U0001f600" + "long" * 1500,
    ]
    log = [
        total(f"10:0{minute}", page, minute + count)
        for minute in range(6)
        for count, page in enumerate(pages, 1)
    ]
    log += [
        total("10:00", "/a ", 1),
        total("10:06", "/a ", 3),
        total("10:06", "/a ", 9),
        *log[:5],
    ]
    return write_tables(tmp_path_factory.mktemp("lookalike"), page_count_log=log)
