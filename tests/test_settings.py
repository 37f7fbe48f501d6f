"""Tests for loading settings from files and the environment, and resolving the shared folder."""

from types import SimpleNamespace

import pytest

from tocsin.session import scratch_folder, shared_folder
from tocsin.settings import Settings


def test_env_vars_override_settings_file(tmp_path, monkeypatch):
    (tmp_path / "settings.toml").write_text("n_trees = 50\nseed = 1")
    for name, value in {"SEED": "2", "LAGS": "[1, 168]", "TIME_ZONE": "UTC"}.items():
        monkeypatch.setenv(f"TOCSIN_{name}", value)
    expected = Settings(n_trees=50, seed=2, lags=[1, 168], time_zone="UTC")
    assert Settings.load(tmp_path / "settings.toml") == expected


@pytest.mark.parametrize(
    "line",
    ["trees = 5", "test_share = 0.9", "time_zone = 'Nowhere'", "arima_order = [1]"],
)
def test_rejects_invalid_settings(tmp_path, line):
    (tmp_path / "settings.toml").write_text(line)
    with pytest.raises(ValueError):
        Settings.load(tmp_path / "settings.toml")


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch_folder(spark, "test")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
