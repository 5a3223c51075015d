"""Session settings and shared storage locations.

Everything that writes (tables, stream checkpoints, lineage cuts) goes below
folders the cluster names in its configuration, never a machine-local temp dir:

* ``spark.checkpoint.dir``  - lineage cuts (``DataFrame.checkpoint``) and stream state
* ``spark.tessera.warehouse`` - table root; falls back to ``spark.sql.warehouse.dir``
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock timestamps, AQE for runtime
# re-planning (partition coalescing, skew-join splitting, broadcast conversion).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    # A lineage cut is deleted once no DataFrame uses it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tessera",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Apply the SQL settings that can change on a running session."""
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.sql.") and key != "spark.sql.timestampType":
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the session names none, a ``_checkpoints`` folder under the table
    root (``warehouse_root``) is used: like the tables, it is storage every
    executor reaches, never a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse_root(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of written tables."""
    root = spark.conf.get("spark.tessera.warehouse", None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_root(spark: SparkSession, label: str) -> str:
    """A fresh folder under the warehouse for one self-contained run of a job."""
    return f"{warehouse_root(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Cut a DataFrame's lineage with a reliable checkpoint in ``spark.checkpoint.dir``.

    Used where one expensive intermediate feeds several branches of a plan:
    the branches then read the written result instead of each recomputing it,
    and a lost executor re-reads it instead of replaying the whole lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
