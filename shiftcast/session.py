"""Making the package importable by Python workers."""

from __future__ import annotations

import hashlib
import io
import os
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def _package_zip() -> bytes:
    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in sorted(os.walk(root)):
            for name in sorted(files):
                if name.endswith(".py") or name.endswith(".sql"):
                    path = os.path.join(folder, name)
                    arc = os.path.relpath(path, os.path.dirname(root))
                    zf.write(path, arc)
    return buf.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Add this package to the session's Python files (once per context).

    The zip is written to the shared folder so every executor can fetch it.
    """
    from shiftcast.sources import tables

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    data = _package_zip()
    digest = hashlib.sha1(data).hexdigest()[:12]
    path = f"{tables.shared_root(spark)}/pyfiles/shiftcast-{digest}.zip"
    if not tables.path_exists(spark, path):
        jvm = sc._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(sc._jsc.hadoopConfiguration())
        stream = fs.create(hpath, True)
        try:
            stream.write(bytearray(data))
        finally:
            stream.close()
    sc.addPyFile(path)
    _SHIPPED.add(key)
