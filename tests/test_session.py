"""The shared folder: read from the session, local fallback only in local mode."""

import pytest

from trackfold import session


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.applicationId = f"app-{master}"
        self._checkpoint = checkpoint
        self.set_to = None

    def getCheckpointDir(self):
        return self._checkpoint

    def setCheckpointDir(self, folder):
        self.set_to = folder
        self._checkpoint = folder + "/0000"


class _Session:
    def __init__(self, master, conf=None, checkpoint=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master, checkpoint)


def test_cluster_session_without_a_shared_folder_fails():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_folder(_Session("yarn"))


def test_configured_folder_is_used_and_registered():
    s = _Session("yarn", {"spark.checkpoint.dir": "hdfs://cluster/shared/checkpoints"})
    assert session.shared_folder(s) == "hdfs://cluster/shared/checkpoints"
    assert s.sparkContext.set_to == "hdfs://cluster/shared/checkpoints"


def test_work_folders_are_stable_per_job_and_input():
    s = _Session("yarn", {"spark.checkpoint.dir": "hdfs://cluster/shared"})
    a = session.work_folder(s, "job", "/data/a")
    assert a == session.work_folder(s, "job", "/data/a")
    assert a != session.work_folder(s, "job", "/data/b")
    assert a.startswith("hdfs://cluster/shared/trackfold/job/")
