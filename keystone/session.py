"""Session-level helpers: where durable intermediate data goes, and lineage cuts.

Iterative jobs (PageRank, breadth-first search, tree growing) cut their lineage
with reliable ``checkpoint()`` into the folder that the cluster names in
``spark.checkpoint.dir``.  Outputs that a job writes as files go under a folder
derived from the same setting unless ``keystone.output.dir`` names another one.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "keystone.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only when none is configured.

    A configured ``spark.checkpoint.dir`` (or a folder already set on the context)
    always wins.  When nothing is set, a folder under the session's warehouse
    location is used, which is the shared catalog storage of the cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        conf_dir = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(conf_dir)
    return sc.getCheckpointDir() or conf_dir


def _base_dir(spark: SparkSession) -> str:
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/keystone"


def output_path(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``'s file outputs."""
    return f"{_base_dir(spark)}/output/{job}/{uuid.uuid4().hex}"


def state_path(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for a job's durable state, keyed by the job and its input.

    Rerunning the same job on the same input finds the same folder, so streaming
    progress and merged tables resume instead of starting over, in another
    application too: Spark adds a folder of its own for each application to the
    checkpoint folder, and state lies beside it.
    """
    key = hashlib.md5(source.encode("utf-8")).hexdigest()[:16]
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    base = configured or checkpoint_dir(spark).rstrip("/").rpartition("/")[0] + "/keystone"
    return f"{base.rstrip('/')}/state/{job}-{key}"


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt evenly over the cluster's cores.

    A Parquet file with few row groups is read by as few tasks, however many
    rows it has; a job that passes over its rows again and again would leave the
    other cores idle each time.
    """
    return df.repartition(2 * df.sparkSession.sparkContext.defaultParallelism)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and return a DataFrame reading it back.

    Reliable checkpoints survive the loss of the executors that computed them and
    keep the plan of an iterative job from growing round after round.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_through(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and return a DataFrame reading it back.

    Like :func:`cut_lineage` this survives executor loss and cuts the plan, but
    the result carries the real file size as its statistics.  A reliable
    checkpoint keeps the size estimate of the plan it replaced; in jobs that
    join each round's output to the next (tree growing) that estimate is a
    product that gains digits every round until planning itself stalls.  The
    trade-off is that the read-back table has no known partitioning.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/keystone-tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
