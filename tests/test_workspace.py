"""Where jobs write: the session's shared folder, with a local-only fallback."""

import pytest

from candela.sources import workspace


class _Opt:
    def __init__(self, value):
        self.value = value

    def isDefined(self):
        return self.value is not None

    def isEmpty(self):
        return self.value is None

    def get(self):
        return self.value


class _Ctx:
    def __init__(self, master, conf, app="app-1"):
        self.master, self.applicationId = master, app
        self._conf, self._dir = conf, None

    def getConf(self):
        return self

    def get(self, key, default=None):
        return self._conf.get(key, default)

    @property
    def _jsc(self):
        return self

    def sc(self):
        return self

    def getCheckpointDir(self):
        return _Opt(self._dir)

    def setCheckpointDir(self, path):
        self._dir = path


class _Session:
    def __init__(self, master, conf=None, app="app-1"):
        self.sparkContext = _Ctx(master, conf or {}, app)
        self.conf = self.sparkContext


def test_uses_the_configured_folder():
    s = _Session("spark://cluster:7077", {"spark.checkpoint.dir": "hdfs:///shared/x/"})
    assert workspace.shared_dir(s) == "hdfs:///shared/x"
    assert workspace.new_run_dir(s, "layers").startswith("hdfs:///shared/x/layers-")


def test_local_session_without_setting_gets_one_folder(tmp_path, monkeypatch):
    monkeypatch.setattr(workspace.tempfile, "mkdtemp", lambda prefix: str(tmp_path / "made"))
    s = _Session("local[2]", app="app-local")
    first = workspace.shared_dir(s)
    assert first == str(tmp_path / "made")
    assert workspace.shared_dir(s) == first
    assert s.sparkContext.getCheckpointDir().get() == first


def test_cluster_session_without_setting_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_dir(_Session("yarn", app="app-cluster"))
