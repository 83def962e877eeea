"""Distribute this package to Python workers that do not have it installed."""

import io
import sys
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from importlib.resources import files
from importlib.resources.abc import Traversable
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext, cloudpickle
from pyspark.sql import SparkSession

from millwright.sources.scratch import lasting_folder

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_shipping_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship the package's code to all current and future executors, once per SparkContext."""
    with _shipping_lock:
        if spark.sparkContext not in _shipped_contexts:
            _ship_package_archive(spark)
            _shipped_contexts.add(spark.sparkContext)


def _ship_package_archive(spark: SparkSession) -> None:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(files(__package__), __package__):
            archive.writestr(name, source)
    folder = lasting_folder(spark)
    folder.write_file(f"{__package__}-code.zip", buffer.getvalue())
    spark.sparkContext.addPyFile(folder / f"{__package__}-code.zip")


@contextmanager
def pickled_by_value() -> Iterator[None]:
    """Pickle this package's code by value instead of by reference within the block.

    Required for Python streaming data sources, because Spark ships no files to their process.
    """
    package = sys.modules[__package__]
    cloudpickle.register_pickle_by_value(package)
    try:
        yield
    finally:
        cloudpickle.unregister_pickle_by_value(package)


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
