"""Atomic writes on any file system.

Each write goes to a new numbered folder under the table path, and is committed once Spark writes
its success marker. A table's content is its latest snapshot plus the appends that follow it. A
compacted folder supersedes the earlier writes starting from the number in its name, and a patch
supersedes all earlier data in the hash partitions it contains. As a result, a failed job leaves the
content unchanged, a DataFrame keeps seeing the version it was read from, and no row is ever
physically deleted. Concurrent writers to the same path are not supported.
"""

from collections.abc import Callable, Sequence
from functools import partial

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
# Distinguishes hash partition folders from other folders.
PARTITION_INFIX = "_hash_mod_"

_SNAPSHOT = "snapshot"
_APPEND = "append"
_PATCH = "patch"
_MERGED = "merged-from-"
_DIGITS = 8
_NUMBER = "[0-9]" * _DIGITS
_NUMBERED = f"{_NUMBER}-{{{_SNAPSHOT},{_APPEND},{_PATCH},{_MERGED}{_NUMBER}}}"
_PLAIN_FILES = "*.parquet"
_VISIBLE = "[^_.]*"

# Writes a DataFrame to a new folder. The success marker must be written last.
SaveFn = Callable[[DataFrame, str], None]


def save_plain(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = (), **options: str
) -> None:
    """Default ``SaveFn``. ``options`` are passed to Spark's writer and may override ``format``."""
    if partition_by:
        # Rebalance so that a small partition goes to one task and a large one is split across many.
        rows = rows.hint("rebalance", *partition_by)
    writer = rows.write.option(MARK_SUCCESS, "true").format("parquet")
    writer.save(folder, partitionBy=list(partition_by), **options)


def write_snapshot(rows: DataFrame, path: str, save: SaveFn = save_plain) -> str:
    """Write ``rows`` as a new snapshot of ``path`` and return the snapshot folder."""
    return _write(rows, path, _SNAPSHOT, save)


def write_append(rows: DataFrame, path: str, save: SaveFn = save_plain) -> list[str]:
    """Append ``rows`` to ``path`` and return the folders written.

    An empty append is discarded unless it is the first write, which creates the table.
    """
    spark = rows.sparkSession
    folder = _write(rows, path, _APPEND, save)
    if _number(folder) > 1 and _has_no_rows(spark, folder):
        fs, folder_path = _get_fs_and_path(spark, folder)
        fs.delete(folder_path, True)
        return []
    return _list_leaf_folders(spark, folder)


def write_patch(rows: DataFrame, path: str, save: SaveFn) -> None:
    """Write ``rows``, replacing only the hash partitions for which ``save`` creates a folder."""
    _write(rows, path, _PATCH, save)


def write_compacted(rows: DataFrame, path: str, folders: Sequence[str]) -> None:
    """Write ``rows`` to supersede ``folders``, which must be the last active ones in ``path``."""
    _write(
        rows, path, f"{_MERGED}{_first_write_number(folders[0]):0{_DIGITS}}", save_plain
    )


def select_folders_to_compact(folders: Sequence[str]) -> list[str]:
    """Select the append folders, plus earlier compactions unless appends are the majority."""
    candidates = [
        folder for folder in folders if not folder.endswith((_SNAPSHOT, _PLAIN_FILES))
    ]
    appends = [folder for folder in candidates if folder.endswith(_APPEND)]
    return appends if 2 * len(appends) > len(candidates) else candidates


def publish(
    rows: DataFrame,
    path: str,
    name: str,
    partition_by: Sequence[str] = (),
    **options: str,
) -> str:
    """Replace the plain folder ``path/name`` with ``rows`` for external tools; return its path.

    The data is staged in ``path/_versions``, which readers ignore, and then renamed into place.
    The previous version is archived in ``path/_versions``.
    """
    spark = rows.sparkSession
    target = f"{path}/{name}"
    save = partial(save_plain, partition_by=partition_by, **options)
    staging_folder = write_snapshot(rows, f"{path}/_versions/{name}", save)
    fs, target_path = _get_fs_and_path(spark, target)
    renames = [(_get_fs_and_path(spark, staging_folder)[1], target_path)]
    if fs.exists(target_path):
        archive_folder = _next_folder(spark, f"{path}/_versions/{name}", _SNAPSHOT)
        renames.insert(0, (target_path, _get_fs_and_path(spark, archive_folder)[1]))
    for source, destination in renames:
        if not fs.rename(source, destination):
            raise OSError(f"could not rename {source} to {destination}")
    return target


def list_active_folders(spark: SparkSession, path: str) -> list[str]:
    """List the folders in the current version of ``path``. All others are safe to expire.

    Parquet files directly under the path count as the first snapshot, so an existing plain table
    needs no migration. Any other content raises an error, so a table is never mistaken for empty.
    """
    active = []
    for write in _list_active_writes(spark, path):
        leaves = _list_leaf_folders(spark, write)
        if write.endswith(_PATCH):
            replaced = {leaf.rpartition("/")[2] for leaf in leaves}
            active = [
                leaf for leaf in active if leaf.rpartition("/")[2] not in replaced
            ]
        active += leaves
    return active


def list_versions(spark: SparkSession, path: str) -> list[str]:
    """List the committed writes to ``path`` as ``folder_name@timestamp``, oldest first.

    The timestamp distinguishes a write from one of the same name in an earlier table at this path.
    """
    markers = _glob(spark, path, f"{_NUMBERED}/_SUCCESS")
    return [
        f"{m.getPath().getParent().getName()}@{m.getModificationTime()}"
        for m in markers
    ]


def list_writes_after(
    spark: SparkSession, path: str, version: str | None
) -> list[str] | None:
    """List the folders written after ``version``, or return None if the version is unknown."""
    if version not in (history := list_versions(spark, path)):
        return None
    return [
        f"{path}/{later.partition('@')[0]}"
        for later in history[history.index(version) + 1 :]
    ]


def is_append(write: str) -> bool:
    """Return whether the write is an append, which leaves existing rows unchanged."""
    return write.endswith(_APPEND)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    return len(_glob(spark, path, "")) > 0


def is_versioned(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains numbered folders written by this module."""
    return len(_glob(spark, path, _NUMBERED)) > 0


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute URI that includes its file system."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _list_active_writes(spark: SparkSession, path: str) -> list[str]:
    folders = []
    for marker in reversed(_glob(spark, path, f"{_NUMBERED}/_SUCCESS")):
        folder = f"{path}/{marker.getPath().getParent().getName()}"
        if not folders or _number(folder) < _first_write_number(folders[0]):
            folders.insert(0, folder)
        if folder.endswith(_SNAPSHOT):
            return folders
    n_visible, n_numbered, n_plain = (
        len(_glob(spark, path, pattern))
        for pattern in (_VISIBLE, _NUMBERED, _PLAIN_FILES)
    )
    if n_visible > n_numbered + n_plain:
        raise ValueError(f"{path} holds more than Parquet files and numbered folders")
    return [f"{path}/{_PLAIN_FILES}", *folders] if n_plain else folders


def _list_leaf_folders(spark: SparkSession, write: str) -> list[str]:
    """List a write's hash partition folders, or its own folder if unpartitioned and non-empty."""
    if write.endswith(_PLAIN_FILES):
        return [write]
    if len(partitions := _glob(spark, write, f"*{PARTITION_INFIX}*=*")):
        return [f"{write}/{partition.getPath().getName()}" for partition in partitions]
    return [write] if len(_glob(spark, write, _VISIBLE)) else []


def _write(rows: DataFrame, path: str, kind: str, save: SaveFn) -> str:
    folder = _next_folder(rows.sparkSession, path, kind)
    save(rows, folder)
    return folder


def _next_folder(spark: SparkSession, path: str, kind: str) -> str:
    existing = _glob(spark, path, _NUMBERED)
    last_number = _number(existing[-1].getPath().getName()) if existing else 0
    return f"{path}/{last_number + 1:0{_DIGITS}}-{kind}"


def _number(folder: str) -> int:
    return int(folder.rpartition("/")[2][:_DIGITS])


def _first_write_number(folder: str) -> int:
    """Return the sequence number of the earliest write included in ``folder``."""
    return (
        int(folder[-_DIGITS:])
        if folder[:-_DIGITS].endswith(_MERGED)
        else _number(folder)
    )


def _has_no_rows(spark: SparkSession, folder: str) -> bool:
    """Detect empty output, which Spark writes as no partitions or one file with no row groups."""
    files = _glob(spark, folder, _PLAIN_FILES)
    if len(files) != 1:
        return len(_glob(spark, folder, _VISIBLE)) == 0
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    footer = reader.readFooter(spark._jsc.hadoopConfiguration(), files[0].getPath())
    return footer.getBlocks().isEmpty()


def _glob(spark: SparkSession, folder: str, pattern: str) -> Sequence[JavaObject]:
    fs, path = _get_fs_and_path(spark, f"{folder}/{pattern}")
    return fs.globStatus(path) or ()


def _get_fs_and_path(spark: SparkSession, name: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path``, as PySpark has no file system API."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(name)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
