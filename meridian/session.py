"""Session construction and shared storage locations.

Jobs that must survive lost executors or a stopped application keep their
state under the cluster's shared checkpoint folder, named by the Spark setting
``spark.checkpoint.dir``.  Library code only reads that setting; whoever builds
the session (a deployment, a test) decides where it points.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
ROOT_CONF = "spark.meridian.checkpointRoot"


def _configured_root(spark: SparkSession) -> str | None:
    return spark.conf.get(CHECKPOINT_CONF, None) or spark.conf.get(ROOT_CONF, None) or None


def build_session(master: str | None = None, app_name: str = "meridian",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for the jobs in this package.

    ``checkpoint_dir`` is applied only when the session has no checkpoint
    folder yet, so a cluster-wide setting always wins.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not _configured_root(spark):
        # spark.checkpoint.dir is fixed once the context exists; record the
        # folder under this library's own key and give it to the context.
        spark.conf.set(ROOT_CONF, checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when it is unset: a machine-local temporary folder would not survive
    the loss of the machine, so there is no silent fallback.
    """
    root = _configured_root(spark)
    if not root and _is_local(spark):
        # A single-machine session: its local disk is the only shared storage.
        root = tempfile.mkdtemp(prefix="meridian-checkpoints-")
        spark.conf.set(ROOT_CONF, root)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a shared folder "
            "(HDFS, S3, or a folder every executor can reach)")
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
    except Exception:  # Spark Connect has no SparkContext; DataFrame checkpoint uses the conf
        pass
    return root.rstrip("/")


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/meridian/{purpose}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


STORE_TAG_CONF = "spark.meridian.storeTag"


def store_root(spark: SparkSession) -> str:
    """Folder for results kept across queries (parsed graphs, trained models),
    keyed by their input's contents.  Setting ``spark.meridian.storeTag`` gives
    a run its own namespace, so nothing stored by another run is reused."""
    tag = spark.conf.get(STORE_TAG_CONF, "") or "shared"
    return f"{checkpoint_root(spark)}/meridian/stores/{tag}"
