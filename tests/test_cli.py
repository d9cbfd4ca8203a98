"""Tests for the ``footfall`` CLI."""

import shlex

import pytest

from footfall import cli
from footfall.sources.count_table import CountTable
from footfall.streaming.rollups import HourlyTotals
from tests.awkward_tables import SITE_PAGES
from tests.building import at, make_event, total, url, write_tables
from tests.comparing import collect_rows

HOME = url("/start")
EVENTS = [
    make_event("u", HOME, "10:00:10"),
    make_event("v", HOME, "10:01:10"),
    make_event("", HOME, "10:00:10"),
]
COUNTS = [total("10:00", HOME, 1), total("10:01", HOME, 1)]


@pytest.fixture
def footfall(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to a temp directory with a small dataset under ``data``."""
    write_tables(tmp_path / "data", click_events=EVENTS, site_pages=SITE_PAGES)
    return lambda command: cli.main(
        [arg.replace("@", str(tmp_path)) for arg in shlex.split(command)], spark
    )


def test_backfill_recomputes_day_from_archive(spark, footfall, tmp_path):
    table = CountTable(spark, str(tmp_path / "counts")).create()
    footfall(
        "publish --events @/data/click_events.parquet --folder @/topic --checkpoint @/one --once"
    )
    footfall(
        "follow archive --folder @/topic --output @/archive --checkpoint @/two --once"
    )
    footfall(
        "backfill --table @/counts --events @/archive --day 2025-01-31 --hourly @/hours"
    )
    assert collect_rows(table.between()) == COUNTS
    assert collect_rows(HourlyTotals(spark, str(tmp_path / "hours")).read()) == [
        (at("10:00"), HOME, 2, 2)
    ]


def test_lists_and_writes_report(spark, footfall, tmp_path, capsys):
    footfall("list")
    assert "page_clicks_per_minute" in capsys.readouterr().out
    footfall("report page_clicks_per_minute --data @/data --output @/result")
    assert collect_rows(spark.read.parquet(str(tmp_path / "result"))) == COUNTS
