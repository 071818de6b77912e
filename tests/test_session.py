"""Where jobs may write their tables."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from isobar.session import work_root


def session(master: str, **conf: str) -> SimpleNamespace:
    """A stand-in for a session without a checkpoint folder."""
    settings = {"spark." + key.replace("_", "."): value for key, value in conf.items()}
    return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: settings.get(key, default)),
                           sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None))


def test_shared_folder_is_needed_on_a_cluster():
    assert work_root(session("local[4]", sql_warehouse_dir="file:/data/warehouse/")) == "file:/data/warehouse"
    assert work_root(session("yarn", sql_warehouse_dir="hdfs://names/warehouse")) == "hdfs://names/warehouse"
    with pytest.raises(RuntimeError, match="checkpoint.dir"):
        work_root(session("yarn", sql_warehouse_dir="file:/data/warehouse"))
