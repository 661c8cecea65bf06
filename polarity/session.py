"""Session helpers: a tuned SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on.  Adaptive execution re-plans joins and
# shuffle partition counts from runtime sizes and splits skewed join keys.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "polarity",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with the package's defaults applied.

    On a cluster leave ``master`` unset so the launcher decides; the extra
    ``conf`` entries override the defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    The cluster's setting always wins.  ``fallback`` is used only when the
    setting is absent and is then recorded on the session so later calls
    agree.  A session running in local mode with neither gets a fresh
    temporary folder; on a cluster the setting is required.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        spark.sparkContext.setCheckpointDir(current)
        return current
    if not fallback:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        fallback = tempfile.mkdtemp(prefix="polarity-checkpoint-")
    spark.conf.set("spark.checkpoint.dir", fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def stored(df: DataFrame) -> DataFrame:
    """``df`` as computed once, read back from a new folder below the checkpoint folder.

    Unlike a checkpoint it is kept by column, so a pass over a few columns reads only those.
    """
    folder = os.path.join(checkpoint_dir(df.sparkSession), "tables", uuid.uuid4().hex)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
