"""Tables that are replaced as a whole: a reader gets the old version or the new one, never a part.

A store is a folder. Each version is written to a folder of its own in it, and
counts only once an empty file in ``_published`` names it. Creating that file
is the one step that readers notice, and it is atomic on local disks, HDFS and
object stores. A run that fails before it leaves the store as it was.

A store has one writer at a time. Should two publish at once, one of the two
versions wins, whole. Earlier versions stay, so that running readers can finish;
``superseded`` lists them for whoever cleans up.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from shopflow.sources.tables import hadoop_path, subfolders

_MARKS = "_published"


def create_mark(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    target, fs = hadoop_path(spark, path)
    fs.create(target, True).close()


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, in order; none if there is no such folder."""
    folder, fs = hadoop_path(spark, path)
    return sorted(x.getPath().getName() for x in fs.listStatus(folder)) if fs.exists(folder) else []


def published_folder(spark: SparkSession, store: str) -> str | None:
    """The folder of the current version, if any was published."""
    marks = file_names(spark, f"{store}/{_MARKS}")
    return f"{store}/{marks[-1]}" if marks else None


def publish(spark: SparkSession, store: str, write: Callable[[str], None], day: _dt.date | None = None) -> str:
    """Have ``write`` fill a new folder, make it the current version, and return it.

    With a ``day``, the version only replaces those of the same day or earlier ones.
    """
    marks = file_names(spark, f"{store}/{_MARKS}")
    number = max((int(x.split("-")[-2]) for x in marks), default=0) + 1
    version = f"{f'{day}-' if day else ''}{number:010d}-{uuid.uuid4().hex[:12]}"
    write(f"{store}/{version}")
    create_mark(spark, f"{store}/{_MARKS}/{version}")
    return f"{store}/{version}"


def superseded(spark: SparkSession, store: str) -> list[str]:
    """Folders of versions that a later one has replaced."""
    marks = file_names(spark, f"{store}/{_MARKS}")
    return [x for x in subfolders(spark, store) if x.rsplit("/", 1)[-1] in marks[:-1]]
