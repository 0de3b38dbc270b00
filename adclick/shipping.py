"""Making this package importable inside Spark tasks."""

import functools
import io
import uuid
import zipfile
from collections.abc import Iterable
from importlib.util import find_spec
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession

import adclick
from adclick.sources import folders
from adclick.sources.scratch import application_folder

Batches = Iterable[pa.RecordBatch]


@functools.cache
def ship_library(spark: SparkSession) -> None:
    """Send this package to the session's executors, unless they can import it already."""
    name = adclick.__name__
    package = Path(adclick.__file__).parent

    def probe(batches: Batches) -> Batches:
        for _ in batches:
            yield pa.record_batch({"found": [find_spec(name) is not None]})

    if (
        spark.range(0, 1, numPartitions=1)
        .mapInArrow(probe, "found BOOLEAN")
        .collect()[0]
        .found
    ):
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package.rglob("*.py"):
            archive.write(source, source.relative_to(package.parent))
    path = folders.qualify_path(
        spark, f"{application_folder(spark)}/library-{uuid.uuid4().hex}.zip"
    )
    folders.write_bytes(spark, path, content.getvalue())
    spark.sparkContext.addPyFile(path)
