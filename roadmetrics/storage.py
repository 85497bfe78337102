"""Shared storage utilities: scratch folders, reliable checkpoints and marker files.

All operations use the Hadoop FileSystem API, so paths can be local, on HDFS or in an object store.
"""

import os
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        folder = _create_temp_folder(spark, f"file:{tempfile.gettempdir()}")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder under the shared folder. It is deleted when the application exits."""
    return _create_temp_folder(spark, get_shared_folder(spark))


@contextmanager
def folder_kept_on_failure(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new folder under ``parent`` and delete it only if the block succeeds."""
    folder = f"{parent}/{uuid.uuid4().hex}"
    fs, path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(path)
    yield folder
    fs.delete(path, True)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified path, including its scheme."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, path = _get_filesystem_and_path(spark, location)
    fs.mkdirs(path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, folder)
    return (
        sorted(status.getPath().getName() for status in fs.listStatus(path))
        if fs.exists(path)
        else []
    )


def compute_fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of the files at ``path`` without reading their contents."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.selectExpr(
        "concat_ws('_', count(*), bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]


def move_parts(
    spark: SparkSession, folder: str, target: str, prefix: str = "part-"
) -> None:
    """Move part files from ``folder`` to ``target``, adding the values of ``key=value`` partitions to their names."""
    make_folder(spark, target)
    for name in list_folder(spark, folder):
        if name.startswith("part-"):
            _rename(
                spark,
                f"{folder}/{name}",
                f"{target}/{prefix}{name.removeprefix('part-')}",
            )
        elif "=" in name:
            move_parts(
                spark, f"{folder}/{name}", target, f"{prefix}{name.partition('=')[2]}-"
            )


def can_concat_parts(spark: SparkSession, folder: str) -> bool:
    """Return whether files in ``folder`` can be concatenated in place, as on HDFS or a local file system."""
    fs, path = _get_filesystem_and_path(spark, folder)
    return fs.getUri().getScheme() == "file" or fs.hasPathCapability(
        path, "fs.capability.paths.concat"
    )


def concat_parts(spark: SparkSession, folder: str) -> None:
    """Concatenate the newly written part files in ``folder`` in file name order.

    Uses the file system's native concat, or executor tasks on a shared disk. No data passes through the driver.
    """
    fs, _ = _get_filesystem_and_path(spark, folder)
    first, *rest = parts = [
        _get_filesystem_and_path(spark, part)[1]
        for part in _list_part_files(spark, folder)
    ]
    if not rest:
        return
    if fs.getUri().getScheme() != "file":
        sources = spark.sparkContext._gateway.new_array(
            spark._jvm.org.apache.hadoop.fs.Path, len(rest)
        )
        sources[:] = rest
        fs.concat(first, sources)
        return
    # Readers ignore names with a leading underscore, so they never see the partially written file.
    temp_path = f"{folder}/_joined-{uuid.uuid4().hex}"
    target, *files = (
        fs.pathToFile(path)
        for path in [_get_filesystem_and_path(spark, temp_path)[1], *parts]
    )
    target.createNewFile()
    _write_at_offsets(
        spark, {file.getPath(): file.length() for file in files}, target.getPath()
    )
    for part in parts:
        fs.delete(part, False)
    _rename(spark, temp_path, first.toString())


def rename_parts(
    spark: SparkSession, folder: str, suffix: str, new_suffix: str
) -> None:
    """Replace ``suffix`` with ``new_suffix`` on the newly written part files in ``folder`` to match their format."""
    for part in _list_part_files(spark, folder):
        _rename(spark, part, part.removesuffix(suffix) + new_suffix)


def write_marker(spark: SparkSession, location: str, text: str = "") -> None:
    """Write a single-line marker file to record progress."""
    fs, path = _get_filesystem_and_path(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def read_marker(spark: SparkSession, location: str) -> str | None:
    """Return the contents of a marker file, or None if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, location)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def _list_part_files(spark: SparkSession, folder: str) -> list[str]:
    return [
        f"{folder}/{name}"
        for name in list_folder(spark, folder)
        if name.startswith("part-")
    ]


def _write_at_offsets(spark: SparkSession, sizes: dict[str, int], target: str) -> None:
    """Concatenate files of known sizes into ``target`` using one task per file. Task retries are idempotent."""

    def write_segment(segment: tuple[str, int]) -> None:
        path, offset = segment
        with open(path, "rb") as source_file, open(target, "r+b") as target_file:
            target_file.seek(offset)
            shutil.copyfileobj(source_file, target_file, 2**20)
            target_file.flush()
            os.fsync(target_file.fileno())

    segments = list(zip(sizes, accumulate(sizes.values(), initial=0)))
    spark.sparkContext.parallelize(segments, len(segments)).foreach(write_segment)


def _rename(spark: SparkSession, location: str, new_location: str) -> None:
    fs, path = _get_filesystem_and_path(spark, location)
    if not fs.rename(path, _get_filesystem_and_path(spark, new_location)[1]):
        raise OSError(f"could not move {location} to {new_location}")


def _create_temp_folder(spark: SparkSession, parent: str) -> str:
    folder = qualify_path(spark, f"{parent}/roadmetrics-{uuid.uuid4().hex}")
    fs, path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def _get_filesystem_and_path(spark: SparkSession, location: str):
    # Looking up the fully qualified class name takes one Py4J call instead of one per package level.
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
