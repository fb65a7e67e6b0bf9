"""Spark session settings and the shared work folder.

Jobs that persist intermediate results (training sets, fitted models, ingest
tables, streaming progress) write below one work root.  On a cluster that root
must be shared storage, so it is taken from the session: ``spark.propensity.work.dir``
if set, else a ``propensity`` folder below ``spark.checkpoint.dir``.  Only a
local-mode session with neither setting gets a private scratch folder.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

WORK_DIR_CONF = "spark.propensity.work.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings that matter at scale: adaptive execution re-plans joins from runtime
# sizes, coalesces small shuffle partitions and splits skewed join partitions
# (the flash-sale item and the crawler account are both hot keys).
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "propensity",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the settings these jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SCALE_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_LOCAL_SCRATCH: dict[str, str] = {}


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None)


def work_root(spark: SparkSession) -> str:
    """The folder below which jobs keep their persisted state."""
    configured = _conf(spark, WORK_DIR_CONF)
    if configured:
        return configured.rstrip("/")
    checkpoint = _conf(spark, CHECKPOINT_CONF)
    if checkpoint:
        return checkpoint.rstrip("/") + "/propensity"
    master = spark.sparkContext.master
    if master.startswith("local"):
        key = spark.sparkContext.applicationId
        if key not in _LOCAL_SCRATCH:
            _LOCAL_SCRATCH[key] = tempfile.mkdtemp(prefix="propensity-")
        return _LOCAL_SCRATCH[key]
    raise ValueError(
        f"Set {CHECKPOINT_CONF} (or {WORK_DIR_CONF}) to a shared folder; "
        "jobs persist training sets, models and ingest progress there.")


# Version of the persisted-state layout; a change of what jobs persist moves
# them to fresh folders instead of reusing state written by older code.
STATE_VERSION = "v5"


def dataset_tag(spark: SparkSession, data_dir: str) -> str:
    """A short name for what an input folder holds: its files' full paths, sizes
    and times.  Once a table is replaced, no run reuses state of the old one."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(data_dir)
    return files.select(F.lower(F.hex(F.coalesce(F.bit_xor(
        F.xxhash64("path", "length", "modificationTime")), F.lit(0))))).first()[0]


def standing_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Folder for state that outlives changes of an input folder, such as what has been
    loaded from it so far.  It is named by the folder's path alone."""
    name = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return "/".join([work_root(spark), STATE_VERSION, "standing", name, *parts])


def work_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Persisted-state folder for one job over one input folder."""
    return "/".join([work_root(spark), STATE_VERSION, dataset_tag(spark, data_dir), *parts])
