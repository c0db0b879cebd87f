"""Session helpers: the shared work folder and scale settings."""

import os

import pytest

from tidemark import session


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        if key == "spark.checkpoint.dir":
            raise RuntimeError("static setting")
        self.values[key] = value


class _Context:
    def __init__(self, master):
        self.master = master
        self.applicationId = "app-test"
        self.checkpoint = None

    def getConf(self):
        return _Conf({})

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    def __init__(self, master, values):
        self.conf = _Conf(values)
        self.sparkContext = _Context(master)


def test_shared_root_uses_the_setting():
    s = _Session("yarn", {"spark.checkpoint.dir": "hdfs://shared/checkpoints"})
    assert session.shared_root(s) == "hdfs://shared/checkpoints"
    assert session.new_work_dir(s, "job").startswith("hdfs://shared/checkpoints/tidemark/job/")


def test_shared_root_without_setting():
    local = _Session("local[2]", {})
    root = session.shared_root(local)
    assert os.path.isdir(root) and session.shared_root(local) == root
    with pytest.raises(RuntimeError):
        session.shared_root(_Session("yarn", {}))


def test_scale_settings(spark):
    before = {k: spark.conf.get(k, None) for k in ("spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes",
                                             "spark.sql.adaptive.advisoryPartitionSizeInBytes",
                                             "spark.sql.adaptive.autoBroadcastJoinThreshold")}
    try:
        applied = session.configure_for_scale(spark, 100 * 1024 ** 4)
        assert int(applied["spark.sql.shuffle.partitions"]) == 400 * 1024
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
