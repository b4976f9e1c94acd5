"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session configured as the library expects (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


_LOCAL_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is ``spark.checkpoint.dir`` as the cluster configures it.  Only a local
    session without that setting gets a fresh temporary folder; a cluster
    without it is an error, since a machine-local folder would not survive the
    loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc = spark.sparkContext
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = _LOCAL_ROOTS.setdefault(sc.applicationId, tempfile.mkdtemp(prefix="run-"))
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder of its own under the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` computed now and read back from the shared checkpoint folder.

    For reports that read one input in several branches: Spark prunes each
    branch to its own columns, so the branches' plans differ and nothing is
    reused; cutting the lineage here computes the input once.  A lost executor
    re-reads the checkpoint instead of recomputing the input.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{work_root(df.sparkSession)}/checkpoints")
    return df.checkpoint(eager=True)
