"""The shared work folder: taken from the session, never machine-local on a cluster."""

import pytest

from tablewise.session import run_folder, shared_dir


class _Context:
    def __init__(self, master, folder=None):
        self.master = master
        self.folder = folder

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


class _Conf:
    def get(self, key, default=None):
        return default


class _Session:
    """A stand-in with just the parts of a session the helpers read."""

    def __init__(self, master, folder=None):
        self.sparkContext = _Context(master, folder)
        self.conf = _Conf()


def test_cluster_session_without_checkpoint_folder_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(_Session("yarn"))


def test_configured_folder_is_used_as_is():
    session = _Session("yarn", "hdfs://cluster/shared/checkpoints/")
    assert shared_dir(session) == "hdfs://cluster/shared/checkpoints"
    first, second = run_folder(session, "job"), run_folder(session, "job")
    assert first.startswith("hdfs://cluster/shared/checkpoints/job/") and first != second


def test_local_session_without_folder_gets_a_temporary_one():
    session = _Session("local[2]")
    folder = shared_dir(session)
    assert folder and session.sparkContext.getCheckpointDir() == folder
