"""Where jobs put the tables they store."""

import os

import pytest

from ridelens import session


class _Conf(dict):
    def get(self, key, default=None):
        return super().get(key, default)

    def set(self, key, value):
        self[key] = value


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master, self._checkpoint = master, checkpoint

    def getCheckpointDir(self):
        return self._checkpoint

    def setCheckpointDir(self, path):
        self._checkpoint = path


class _Session:
    """A stand-in with just the settings the work-folder rule reads."""

    def __init__(self, master, conf=None, checkpoint=None):
        self.conf, self.sparkContext = _Conf(conf or {}), _Context(master, checkpoint)


def test_uses_the_configured_checkpoint_folder():
    s = _Session("spark://cluster:7077", {"spark.checkpoint.dir": "hdfs:///shared/work/"})
    assert session.work_root(s) == "hdfs:///shared/work"
    assert session.fresh_folder(s, "x").startswith("hdfs:///shared/work/ridelens/x/")


def test_local_session_without_setting_gets_its_own_folder():
    s = _Session("local[2]")
    root = session.work_root(s)
    assert os.path.isdir(root) and s.conf.get("spark.checkpoint.dir") == root
    assert session.work_root(s) == root


def test_cluster_session_without_setting_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.work_root(_Session("yarn"))
