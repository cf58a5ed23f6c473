"""Where intermediate tables are kept."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from civic_reports.session import shared_dir


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"])
def test_a_cluster_needs_a_shared_folder(master):
    session = SimpleNamespace(conf={"spark.master": master})
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(session)


def test_a_local_session_has_a_folder(spark):
    assert shared_dir(spark)
