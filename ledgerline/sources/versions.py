"""Tables that are replaced without disturbing their readers.

Every write of a table gets a fresh folder. An empty marker file, named after its number and the folder, then makes
it the current version: one atomic step on any file system. A reader resolves the current version when it opens the
table and keeps reading that folder, whatever is written later; a write that stops leaves the current version as it
was. Old versions are kept, so let a lifecycle rule of the storage expire them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from ledgerline.sources.tables import on_file_system

_MARKERS = "_versions"


def new_version(table_dir: str, tag: str = "v") -> str:
    """A fresh folder for the next version. ``tag`` says what it is made from."""
    return f"{table_dir}/{tag}-{uuid.uuid4().hex}"


def _markers(spark: SparkSession, table_dir: str) -> list[str]:
    path, fs = on_file_system(spark, f"{table_dir}/{_MARKERS}")
    return sorted(status.getPath().getName() for status in fs.listStatus(path)) if fs.exists(path) else []


def count_versions(spark: SparkSession, table_dir: str) -> int:
    """How often the table has been replaced, its first version included."""
    return len(_markers(spark, table_dir))


def make_current(spark: SparkSession, version_dir: str) -> None:
    """Let readers that come from now on see this version of its table."""
    table_dir, _, name = version_dir.rpartition("/")
    markers = _markers(spark, table_dir)
    number = int(markers[-1].partition("_")[0]) + 1 if markers else 1
    path, fs = on_file_system(spark, f"{table_dir}/{_MARKERS}/{number:010d}_{name}")
    fs.create(path, False).close()


def current_version(spark: SparkSession, table_dir: str, tag: str | None = None) -> str | None:
    """The folder of the current version; None if there is none, or if it is made from something other than ``tag``."""
    markers = _markers(spark, table_dir)
    name = markers[-1].partition("_")[2] if markers else None
    if name is None or (tag is not None and name.rpartition("-")[0] != tag):
        return None
    return f"{table_dir}/{name}"
