"""Where jobs keep their working files.

Jobs that write (snapshots, appended tables, model files, stream sinks and
their checkpoints) keep them under one shared root: the folder the session
names in ``spark.checkpoint.dir`` (or the SparkContext checkpoint folder).
On a cluster that folder must be shared storage; a job refuses to invent a
machine-local one there.  Only a local-mode session with no setting gets a
fresh temporary folder, which is then also registered as its checkpoint dir.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_PACKAGE_DIR = "ontrack"


def work_root(spark: SparkSession) -> str:
    """Return the shared working root of this session, creating one only in local mode."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) before running this job"
        )
    local_root = tempfile.mkdtemp(prefix="ontrack-")
    sc.setCheckpointDir(local_root)
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the working root for one job's files."""
    return "/".join([work_root(spark), _PACKAGE_DIR, *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the working root that no earlier run has used."""
    return job_dir(spark, *parts, uuid.uuid4().hex[:12])


def data_tag(data_dir: str) -> str:
    """Short stable tag of an input folder, used to share outputs per input."""
    return hashlib.sha1(os.path.abspath(data_dir).encode("utf-8")).hexdigest()[:12]
