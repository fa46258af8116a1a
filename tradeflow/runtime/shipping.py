"""Distribute this package to the Python workers, regardless of where the application is launched."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession

from tradeflow.runtime import files
from tradeflow.runtime.scratch import get_application_folder

_PACKAGE = Path(__file__).parents[1]

_shipped_application_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Zip this package and make it importable on the workers, once per application.

    Does nothing if the package was imported from an archive, since ``--py-files`` has then
    already distributed it.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped_application_ids or not _PACKAGE.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in _PACKAGE.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
            )
    zip_path = f"{get_application_folder(spark)}/package-{uuid4().hex}.zip"
    files.create(spark, zip_path, zip_buffer.getvalue())
    sc.addPyFile(zip_path)
    _shipped_application_ids.add(sc.applicationId)
