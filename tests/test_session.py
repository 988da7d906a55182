"""Where jobs put checkpoints and intermediate tables."""

import os

import pytest

from feedlens.session import checkpoint_root


class _SparkConf:
    """Like SparkConf: a missing key gives the default."""

    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _RuntimeConf:
    """Like the session's runtime conf: a missing key without default raises."""

    def __init__(self, values):
        self.values = values

    def get(self, key):
        return self.values[key]


class _Context:
    def __init__(self, master, values):
        self.master = master
        self._conf = _SparkConf(values)
        self.checkpoint = None

    def getConf(self):
        return self._conf

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    def __init__(self, master, values=None):
        self.sparkContext = _Context(master, values or {})
        self.conf = _RuntimeConf(values or {})


def test_configured_folder_is_used():
    s = _Session("spark://cluster:7077", {"spark.checkpoint.dir": "hdfs:///shared/ckpt/"})
    assert checkpoint_root(s) == "hdfs:///shared/ckpt"
    assert s.sparkContext.checkpoint == "hdfs:///shared/ckpt/"


def test_cluster_without_a_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session("yarn"))


def test_local_session_gets_a_fresh_folder():
    s = _Session("local[2]")
    path = checkpoint_root(s)
    assert os.path.isdir(path) and s.sparkContext.checkpoint == path
