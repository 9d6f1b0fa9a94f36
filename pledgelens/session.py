"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int = 8, app: str = "pledgelens") -> SparkSession:
    """A local session for development and the command line.

    On a cluster, build the session with the cluster's own settings instead;
    the library reads only ``spark.checkpoint.dir`` from it.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )


_LOCAL_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; jobs keep their outputs under it.

    ``DataFrame.checkpoint`` writes there too, so the SparkContext's checkpoint
    directory is pointed at it when it has none.  On a cluster the setting is
    required.  A local-mode session that lacks it (a test or a laptop run) gets
    a fresh folder of its own for the life of the application.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        root = _LOCAL_ROOTS.get(sc.applicationId)
        if root is None:
            root = tempfile.mkdtemp(prefix="pledgelens-work-")
            _LOCAL_ROOTS[sc.applicationId] = root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "checkpoints"))
    return root


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for one job's outputs over one source folder."""
    # Hadoop qualifies the path, so remote folders do not depend on the current one.
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    qualified = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path)
    tag = hashlib.sha1(str(qualified.toString()).encode()).hexdigest()[:12]
    return os.path.join(work_root(spark), "pledgelens", tag, job)
