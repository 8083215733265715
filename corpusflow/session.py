"""Making the package importable in Spark's Python workers.

Arrow UDFs and ``mapInPandas`` functions defined in this package are pickled
by reference, so every Python worker must be able to import ``corpusflow``.
When the package is not installed on the executors, :func:`ship_package`
zips it once per Spark context into the shared work folder and registers the
archive with ``addPyFile``.
"""

from __future__ import annotations

import io
import os
import threading
import uuid
import zipfile

from pyspark.sql import SparkSession

_lock = threading.Lock()
_shipped: set[str] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        # Called from a thread without an active session: this returns the
        # session the application already has.
        spark = SparkSession.builder.getOrCreate()
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped:
            return
        import corpusflow
        from corpusflow.sources.store import work_root

        pkg_dir = os.path.dirname(os.path.abspath(corpusflow.__file__))
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
            for base, _, files in os.walk(pkg_dir):
                for name in files:
                    if name.endswith(".py"):
                        full = os.path.join(base, name)
                        zf.write(full, os.path.join("corpusflow", os.path.relpath(full, pkg_dir)))
        # Written through Hadoop's FileSystem API, so the shared folder may be
        # on any store the cluster uses (HDFS, object storage, a local disk).
        archive = os.path.join(work_root(spark), "pyfiles", f"corpusflow-{uuid.uuid4().hex[:8]}.zip")
        jvm = sc._jvm
        path = jvm.org.apache.hadoop.fs.Path(archive)
        stream = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, True)
        try:
            stream.write(bytearray(buf.getvalue()))
        finally:
            stream.close()
        sc.addPyFile(archive)
        _shipped.add(sc.applicationId)
