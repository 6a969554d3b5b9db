"""Make the package importable by Python workers on every executor."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Zip this package once per application and add it with ``addPyFile``."""
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="sheenlab-")
    archive = shutil.make_archive(os.path.join(staging, "sheenlab"), "zip", os.path.dirname(package_dir), "sheenlab")
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
