"""Spark session settings and the shared folder jobs write to.

Jobs that publish tables or cut a long lineage write under the cluster's
shared checkpoint folder, named by ``spark.checkpoint.dir``. It is read from
the session; only a local session with no such setting gets a fresh folder
of its own.
"""

from __future__ import annotations

import atexit
import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "ledgerline") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, adaptive execution)."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "16g"))
    for k, v in SESSION_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


#: Bytes of a column of texts that Python functions get at once.
BATCH_BYTES = 4 << 20


def in_small_batches(spark: SparkSession) -> None:
    """From now on, hand rows to Python functions a few megabytes at a time, unless the session says otherwise.

    Spark's own limit is 10,000 rows. A batch is held several times over on both sides, so
    with whole texts it takes more memory than the work on them.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, str(BATCH_BYTES))


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh folder; a cluster
    session without it is an error, since a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="ledgerline-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """A folder for `job`'s outputs over `source`, stable across runs."""
    tag = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12]
    return os.path.join(shared_root(spark), "ledgerline", job, tag)


#: Stage tables that this process has written and not yet removed.
_stages: list[tuple] = []


def _remove_stages(keep: int = 0) -> None:
    while len(_stages) > keep:
        jvm, path = _stages.pop()
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(jvm.org.apache.hadoop.conf.Configuration()).delete(folder, True)


@atexit.register
def _remove_all_stages() -> None:
    with suppress(Py4JError, OSError):  # Spark may already be gone
        _remove_stages()


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Removes the stage tables written inside; for jobs whose result no longer reads them."""
    before = len(_stages)
    try:
        yield
    finally:
        _remove_stages(before)


def cut_lineage(df: DataFrame, *by: str) -> DataFrame:
    """Write `df` once as a Parquet table in the shared folder and continue from it.

    Unlike an RDD checkpoint of an unpersisted plan, which computes its
    input twice (once to count, once to write), the table is computed once,
    stored by column, and read back with column pruning and filter pushdown.
    It survives the loss of any executor, being in the shared folder. The table is
    removed when Python exits, or at the end of a surrounding `temporary_stages`.
    `by`: columns whose values get folders of their own, so that a filter on them reads
    no others.
    """
    spark = df.sparkSession
    path = os.path.join(shared_root(spark), "ledgerline", "stages", uuid.uuid4().hex)
    _stages.append((spark.sparkContext._jvm, path))
    df.write.mode("errorifexists").partitionBy(*by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
