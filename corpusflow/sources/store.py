"""Where jobs write their outputs.

Jobs never overwrite what they read. Each run writes new versions under its own
folder inside the shared folder the cluster names in ``spark.checkpoint.dir``;
the same folder holds lineage checkpoints. On a cluster that setting must point
at shared storage. Only a local session without the setting gets a fresh
scratch folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


_scratch_roots: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs, from the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A local
    session without either gets a new scratch folder; any other session must set
    it, because executors on other machines cannot see a local folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = _scratch_roots.get(sc.applicationId)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = os.path.dirname(current.rstrip("/"))
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        # Only a local session gets a scratch folder of its own.
        root = tempfile.mkdtemp(prefix="corpusflow-")
        _scratch_roots[sc.applicationId] = root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "checkpoints"))
    return root


class RunFolder:
    """A fresh folder for one run of a job, holding the tables it writes."""

    def __init__(self, spark: SparkSession, job: str, root: str | None = None):
        self.spark = spark
        base = root or work_root(spark)
        self.path = os.path.join(base, "runs", f"{job}-{uuid.uuid4().hex[:12]}")

    def sub(self, name: str) -> str:
        return os.path.join(self.path, name)

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as Parquet table ``name`` and return it read back.

        Reading back cuts the lineage: later steps and the caller reuse the
        written files instead of recomputing the plan.
        """
        path = self.sub(name)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_version(self, name: str, *tables: str) -> str:
        """Write version ``name`` of a table as the list of folders or files that hold its rows.

        A version that only adds rows does not copy the ones before it. Read it
        with :func:`corpusflow.sources.tables.read_corpus_version`.
        """
        listed = self.spark.createDataFrame([(t,) for t in tables], "value string").coalesce(1)
        listed.write.mode("errorifexists").text(self.sub(name))
        return self.sub(name)

    def write_json_lines(self, df: DataFrame, column: str, name: str) -> str:
        """Write one line per row from string column ``column``; returns the folder."""
        path = self.sub(name)
        df.select(column).write.mode("errorifexists").text(path)
        return path


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder (survives lost executors)."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
