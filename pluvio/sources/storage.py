"""Small file-system helpers over the Hadoop FileSystem API.

Used on the Spark driver for metadata only - listing folder names, checking
completion markers, creating and renaming folders - so they work on any
storage Spark can write to. No data passes through them.

Versioned folders follow one convention: a folder is *complete* when it holds
the ``_SUCCESS`` marker that Spark's committer writes last. Readers only ever
use complete folders, so a writer that crashes half way leaves nothing
visible, and a rerun writes a new folder instead of overwriting.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Atomic rename where the storage supports it; False if ``dst`` exists."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if fs.exists(d):
        return False
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(s, d))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly under ``path``."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small text file; False if it already exists (never overwrites)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        return False
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return True


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def numbered_dirs(spark: SparkSession, path: str, key: str, files: bool = False) -> list[tuple[int, str, bool]]:
    """Entries named ``<key>=<int>`` or ``<key>=<int>-<tag>``: (number, name, complete).

    Folders by default; with ``files`` every entry (completion is then not
    meaningful and reported as False for files).
    """
    pattern = re.compile(rf"^{re.escape(key)}=(-?\d+)(?:-[0-9a-f]+)?$")
    found = []
    for name in list_names(spark, path) if files else list_dirs(spark, path):
        m = pattern.match(name)
        if m:
            found.append((int(m.group(1)), name, is_complete(spark, f"{path.rstrip('/')}/{name}")))
    return sorted(found)


def numbered_names(spark: SparkSession, path: str, key: str) -> list[tuple[int, str]]:
    """Entries named ``<key>=<int>`` with their numbers, by one listing that looks into none of them."""
    found = [(name.removeprefix(f"{key}="), name) for name in list_names(spark, path) if name.startswith(f"{key}=")]
    return sorted((int(number), name) for number, name in found if re.fullmatch(r"-?\d+", number))


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the entries matching a glob (one listing of the parent folder)."""
    fs, p = _fs(spark, pattern)
    found = fs.globStatus(p)
    return sorted(st.getPath().getName() for st in found) if found else []


def unique_suffix() -> str:
    return uuid.uuid4().hex[:12]
