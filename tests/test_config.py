"""Scratch-folder policy: the session's shared checkpoint folder, a temporary one only in local mode."""

from __future__ import annotations

import pytest

from tickflow.config import new_work_dir, scratch_root


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" and self.value else default


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path + "/ck-id"


class _Session:
    def __init__(self, conf_value, master, checkpoint=None):
        self.conf = _Conf(conf_value)
        self.sparkContext = _Context(master, checkpoint)


def test_uses_the_configured_shared_folder():
    s = _Session("hdfs:///shared/ck/", "yarn")
    assert scratch_root(s) == "hdfs:///shared/ck"
    assert new_work_dir(s, "job").startswith("hdfs:///shared/ck/tickflow/job-")


def test_local_session_without_setting_gets_one_folder():
    s = _Session(None, "local[4]")
    first = scratch_root(s)
    assert first.endswith("/ck-id") and scratch_root(s) == first


def test_cluster_session_without_setting_is_refused():
    with pytest.raises(RuntimeError):
        scratch_root(_Session(None, "yarn"))


def test_work_dirs_are_unique():
    s = _Session("/shared", "yarn")
    assert new_work_dir(s, "a") != new_work_dir(s, "a")
