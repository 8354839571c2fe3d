from types import SimpleNamespace

import pytest

from mutewire.scratch import scratch_root


def session(master: str, folder: str | None):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: folder)
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: default))


def test_a_cluster_has_to_name_a_shared_folder():
    assert scratch_root(session("yarn", "hdfs://shared/")) == "hdfs://shared"
    for master in ("yarn", "spark://host:7077", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError):
            scratch_root(session(master, None))
