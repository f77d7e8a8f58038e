"""Distribute this package to the Python workers of a running session."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from forecourt.sources.filesystem import Location
from forecourt.sources.scratch import application_path

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship the package source to the executors once per application, so it does not need to be installed there."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    if (
        package_dir.is_dir()
    ):  # Otherwise it was already loaded from an archive passed to spark-submit.
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        target = Location(spark, f"{application_path(spark, package_dir.name)}.zip")
        target.publish(buffer.getvalue())
        spark.sparkContext.addPyFile(target.uri)
    _shipped_contexts.add(spark.sparkContext)
