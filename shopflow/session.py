"""Session-level settings the jobs rely on: shared storage for outputs and checkpoints.

Jobs write their layers and stream checkpoints under the folder the cluster
names in ``spark.checkpoint.dir``: shared storage every executor and the driver
can reach. The setting is read from the session; only when it is unset (a
local session in tests) is a private local folder chosen and set.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOG = logging.getLogger(__name__)
_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Only a local-mode session without the setting gets a private temporary
    folder; on a cluster the setting is required, since executors on other
    machines cannot reach a folder on this one.
    """
    root = spark.conf.get(_CONF, None)
    sc_root = None
    try:
        sc_root = spark.sparkContext.getCheckpointDir()
    except Exception:  # a Spark Connect session has no SparkContext
        sc_root = None
    if root and not sc_root:
        try:
            spark.sparkContext.setCheckpointDir(root)
        except Exception:
            pass
    root = root or sc_root
    if not root:
        master = spark.conf.get("spark.master", "") or ""
        if not master.startswith("local"):
            raise ValueError(
                f"{_CONF} is unset; on a cluster it must name shared storage that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="shopflow-checkpoints-")
        _LOG.warning("%s is unset; using local folder %s (set shared storage on a cluster)", _CONF, root)
        spark.conf.set(_CONF, root)
        try:
            spark.sparkContext.setCheckpointDir(root)
        except Exception:
            pass
    return root.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/shopflow/{name}-{uuid.uuid4().hex[:12]}"
