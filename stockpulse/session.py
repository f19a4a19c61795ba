"""Session construction and the shared work folder.

Jobs that write tables (sinks, lineage cuts, streaming state) place them under
the folder the cluster names in ``spark.checkpoint.dir``.  That folder must be on
storage every executor can reach.  Only a local-mode session without the setting
gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None,
    app_name: str = "stockpulse",
    shuffle_partitions: int | None = None,
    extra: dict | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    Event times are UTC, so the session time zone is pinned to UTC.  Adaptive
    execution stays on: it coalesces small shuffle partitions, splits skewed
    ones and turns joins against small aggregates into broadcasts once their
    real size is known.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables: ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a fresh temporary folder,
    which is then also registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for their tables"
        )
    root = tempfile.mkdtemp(prefix="stockpulse-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per context).

    The ledger fold runs in Python workers, which import it by module name.
    When the package is not installed on the executors, a zip of it is built
    on the driver and distributed with ``addPyFile``.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_stockpulse_shipped", False):
        return
    if "stockpulse" in spark.conf.get("spark.submit.pyFiles", ""):
        sc._stockpulse_shipped = True
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    zip_path = os.path.join(tempfile.mkdtemp(prefix="stockpulse-code-"), "stockpulse.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zip_path)
    sc._stockpulse_shipped = True


def cut(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a frame with expensive lineage (the ledger fold) feeds several
    branches of a plan - a running clock joins a per-bucket summary of the same
    rows back onto them - so the expensive part runs once and a lost executor
    re-reads the checkpoint instead of recomputing it.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
