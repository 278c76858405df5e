"""File-system operations on output locations (any Hadoop-supported store)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def move_path(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` to ``dst``, creating the parent folder of ``dst``."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def remove_empty_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder only if it is empty (a non-recursive delete)."""
    fs, p = _fs(spark, path)
    if fs.exists(p) and len(fs.listStatus(p)) == 0:
        fs.delete(p, False)


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Full paths of the files directly in ``folder`` whose names end with ``suffix``."""
    fs, p = _fs(spark, folder)
    return sorted(
        s.getPath().toString()
        for s in fs.listStatus(p)
        if s.isFile() and s.getPath().getName().endswith(suffix)
        and not s.getPath().getName().startswith(("_", "."))
    )


def zero_length_files(spark: SparkSession, folder: str, glob: str = "*") -> list[str]:
    """Full paths of empty files in ``folder`` matching ``glob``."""
    return [path for path, _ in new_zero_length_files(spark, folder, glob)]


def new_zero_length_files(spark: SparkSession, folder: str, glob: str = "*",
                          since: int = 0) -> list[tuple[str, int]]:
    """Paths and modification times (ms) of empty files changed at ``since`` or later.

    File scans skip zero-length files, so a listing is the only way to see
    them; it reads metadata only. Markers such as ``_SUCCESS`` are left out.
    """
    fs, p = _fs(spark, f"{folder.rstrip('/')}/{glob}")
    found = fs.globStatus(p) or []
    return sorted((s.getPath().toString(), s.getModificationTime()) for s in found
                  if s.isFile() and s.getLen() == 0 and s.getModificationTime() >= since
                  and not s.getPath().getName().startswith(("_", ".")))


def scan_path(spark: SparkSession, path: str) -> str:
    """The form in which file scans report ``path`` (``_metadata.file_path``): its URI string.

    Listings give paths as written (``a b.json``); scans give them
    URI-encoded (``a%20b.json``). Matching the two needs this conversion.
    """
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path).toUri().toString()


def remove_tree(spark: SparkSession, path: str) -> None:
    """Remove a folder and everything in it; callers pass only folders they wrote themselves."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    """Names of the sub-folders directly in ``folder``."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write an empty ``_SUCCESS`` marker, as Spark does for a finished write."""
    fs, _ = _fs(spark, folder)
    jvm = spark.sparkContext._jvm
    fs.create(jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS"), True).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file; it appears whole or not at all on stores that publish on close."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode()))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


# Characters Hadoop path globbing treats as patterns.
_GLOB_CHARS = "\\[]{}*?"


def literal_path(path: str) -> str:
    """``path`` with glob characters escaped, so a reader takes it as one file name."""
    return "".join("\\" + c if c in _GLOB_CHARS else c for c in path)
