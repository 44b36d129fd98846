"""Tests for the CLI, session configuration and scratch directory location."""

from types import SimpleNamespace

import pytest

from barlake import cli
from barlake.scratch import CHECKPOINT_DIR, new_folder_path, get_shared_folder
from barlake.settings import core_count, configure_for_small_files
from tests.support import attempts, configured


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)

    def run_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_session_option_is_set_only_if_not_configured_by_user(spark):
    option = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    session = spark.newSession()
    with configured(session, {option: 77}):
        configure_for_small_files(session)
        assert session.conf.get(option) == "77"
    configure_for_small_files(session)
    assert session.conf.get(option) == str(core_count(spark))


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_folder_path(spark, "label").startswith(
        f"file:{spark.conf.get(CHECKPOINT_DIR)}/"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
