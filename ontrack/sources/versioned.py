"""Versioned folders with atomic publication.

A job writes a complete new version into its own folder, checks it, and only
then publishes it by creating a marker file named after the version.
Readers take the newest marker.  Creating one file is atomic, so readers see
either the old set of tables or the new one, never a mix, and a failed or
interrupted job leaves the previous version published.  Nothing is deleted or
overwritten.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

from ontrack.sources import fs

_MARKERS = "_published"


def new_version(root: str) -> tuple[str, str]:
    """A fresh (version name, folder) pair under ``root``; names sort by creation time."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    name = f"{stamp}-{uuid.uuid4().hex[:8]}"
    return name, f"{root.rstrip('/')}/versions/{name}"


def publish(spark: SparkSession, root: str, version: str) -> None:
    fs.create_text(spark, f"{root.rstrip('/')}/{_MARKERS}/{version}", version)


def latest(root: str, spark: SparkSession) -> str | None:
    """Folder of the newest published version, or None when nothing is published."""
    names = [n for n in fs.list_names(spark, f"{root.rstrip('/')}/{_MARKERS}") if not n.startswith(".")]
    if not names:
        return None
    return f"{root.rstrip('/')}/versions/{max(names)}"
