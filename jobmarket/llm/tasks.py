"""Python functions over Arrow batches, run by workers that get this package from Spark."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

import jobmarket

ARCHIVE = "jobmarket_package.zip"


def _ship_package(context: SparkContext) -> None:
    """Sends the package to the workers, once per application, so that executors need not have
    it installed and a worker's module-level tables outlast a task."""
    if any(name.endswith(ARCHIVE) for name in context._python_includes):
        return
    root = Path(jobmarket.__file__).parent
    path = os.path.join(tempfile.mkdtemp(), ARCHIVE)
    with zipfile.ZipFile(path, "w") as archive:
        for file in root.rglob("*.py"):
            archive.write(file, file.relative_to(root.parent))
    context.addPyFile(path)


def map_batches(rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]],
                                                    Iterator[pa.RecordBatch]],
                schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with a function of this package."""
    _ship_package(rows.sparkSession.sparkContext)
    return rows.mapInArrow(function, schema)
