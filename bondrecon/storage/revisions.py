"""Atomic writes on a plain file system.

Spark's overwrite mode deletes the old files first, so a job that fails midway destroys the last
good result. Here each write goes to a new revision directory and is committed by a small manifest
that references it. Earlier revisions are never modified or deleted.
"""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

from bondrecon.storage.files import StoragePath

Manifest = dict[str, Any]

_REVISION_PREFIX = "revision="
_REVISION_NAME_PATTERN = re.compile(_REVISION_PREFIX + "[0-9]{9}-[0-9a-f]{8}")


class RevisionStore:
    """The revisions under one directory, supporting a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = StoragePath(spark, path)

    def current(self) -> Manifest:
        """Return the latest committed manifest, or an empty one if nothing has been committed."""
        return self._last()[1]

    def finished(self) -> list[str]:
        """List current, superseded and aborted revisions, excluding any that may be in progress."""
        next_revision_prefix = f"{_REVISION_PREFIX}{self._last()[0] + 1:09d}"
        revision_dirs = filter(_REVISION_NAME_PATTERN.fullmatch, self._folder.names())
        return [name for name in revision_dirs if name < next_revision_prefix]

    @contextmanager
    def write(self) -> Iterator[tuple[str, Manifest]]:
        """Yield the name of a new revision directory to write to and the manifest to update.

        The manifest is committed when the context exits without an error.
        """
        version, manifest = self._last()
        yield f"{_REVISION_PREFIX}{version + 1:09d}-{uuid4().hex[:8]}", manifest
        self._manifest(version + 1).create_text(json.dumps(manifest, indent=2))

    def _last(self) -> tuple[int, Manifest]:
        # Versions are consecutive, so an exponential search avoids listing years of manifests.
        version, step = 0, 1
        while step:
            if self._manifest(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        return version, (
            json.loads(self._manifest(version).read_text()) if version else {}
        )

    def _manifest(self, version: int) -> StoragePath:
        return self._folder / f"_manifests/{version:09d}.json"
