"""The data files of a table's folder: listing them, finding damaged ones and moving those out."""

from __future__ import annotations

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from tidemark.errors import explain

_UNREADABLE = ("FAILED_READ_FILE", "CANNOT_READ_FILE_FOOTER", "is not a Parquet file", "Checksum error")


def _file_system(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def data_files(spark: SparkSession, folder: str) -> dict[str, int]:
    """The files that Spark reads from a table's folder, by name, with their sizes; none if there is no folder."""
    path, store = _file_system(spark, folder)
    if not store.exists(path):
        return {}
    found = [(f.getPath().getName(), f.getPath().toString(), f.getLen()) for f in store.listStatus(path) if f.isFile()]
    return {path: size for name, path, size in sorted(found) if name[0] not in "._"}


def _readable(spark: SparkSession, files: list[str]) -> bool:
    """Whether every row of the files can be read; errors that are not about a file are raised."""
    try:
        spark.read.parquet(*files).write.format("noop").mode("overwrite").save()
    except (PySparkException, Py4JError) as error:
        if not any(sign in explain(error) for sign in _UNREADABLE):
            raise
        return False
    return True


def _unreadable(spark: SparkSession, files: list[str]) -> list[str]:
    if not files or _readable(spark, files):
        return []
    if len(files) == 1:
        return [] if _readable(spark, files) else files
    middle = len(files) // 2
    return _unreadable(spark, files[:middle]) + _unreadable(spark, files[middle:])


def damaged_files(spark: SparkSession, files: dict[str, int]) -> list[str]:
    """Those of the Parquet ``files`` (with their sizes) that can't be read to their end.

    All files are read in one job.  Only if that fails are they halved, and
    each half is read on its own, down to single files.  A few damaged files
    among many thus take a few dozen jobs, not one for each file.  A single file
    is tried twice, so that a passing fault of the store does not condemn it.
    Files without content are always damaged, though Spark skips them when it
    has a schema from another file.
    """
    empty = [file for file, size in files.items() if not size]
    return sorted(empty + _unreadable(spark, [file for file, size in files.items() if size]))


def move_file(spark: SparkSession, file: str, folder: str) -> str:
    """Move ``file`` into ``folder``, which is made if needed; returns its new path."""
    source, store = _file_system(spark, file)
    target = spark._jvm.org.apache.hadoop.fs.Path(folder, source.getName())
    store.mkdirs(target.getParent())
    if store.exists(target) or not store.rename(source, target):
        raise OSError(f"{file} could not be moved to {folder}")
    return target.toString()
