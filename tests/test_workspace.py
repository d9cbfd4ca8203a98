"""Intermediate results are written to the shared folder, and the caller's session state is restored."""

from unittest.mock import Mock

import pytest

from footfall.session import session_settings
from footfall.workspace import SHARED_FOLDER_SETTING, cached, materialize, shared_folder
from tests.comparing import assert_same_rows


def make_mock_session(master, settings):
    session = Mock(conf=settings)
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_shared_folder_is_read_from_session_config():
    assert (
        shared_folder(
            make_mock_session("yarn", {SHARED_FOLDER_SETTING: "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )


def test_missing_shared_folder_raises_on_cluster():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(make_mock_session("yarn", {}))


def test_local_mode_falls_back_to_temp_dir(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = make_mock_session("local[2]", {})
    shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(
        str(next(tmp_path.iterdir()))
    )


def test_materialized_dataframe_is_read_from_shared_folder(spark):
    materialized_df = materialize(spark.range(5))
    assert_same_rows(materialized_df, spark.range(5))
    assert all(
        shared_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_settings_are_restored_after_an_error(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.footfall.example": "on"}
    with pytest.raises(ZeroDivisionError), session_settings(spark, overrides):
        raise ZeroDivisionError
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]


def test_dataframe_stays_cached_until_outermost_context_exits(spark):
    with cached(spark.range(5)) as df:
        with cached(df):
            pass
        assert df.is_cached
    assert not df.is_cached
