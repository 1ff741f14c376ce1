"""Metadata file and rename utilities for any file system that Spark supports."""

from __future__ import annotations

import copy
import json
import posixpath
import re
import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark reads the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A directory on a Hadoop-compatible file system. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(path)
        self._files = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._files.makeQualified(hadoop_path).toString()

    def child(self, name: str) -> Folder:
        subfolder = copy.copy(self)
        subfolder.path = f"{self.path}/{name}"
        return subfolder

    def _at(self, name: str) -> Any:
        return self._new_path(f"{self.path}/{name}")

    def name_in_uri(self, name: str) -> str:
        """Return the URI-encoded base name, as it appears in Spark's ``_metadata.file_path``."""
        return posixpath.basename(self._at(name).toUri().getRawPath())

    def has(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def make(self, name: str = "") -> None:
        self._files.mkdirs(self._at(name))

    def subfolders(self, name: str, pattern: str) -> list[str]:
        """List the names of the directories directly under ``name`` that match a glob."""
        return [
            status.getPath().getName()
            for status in self._inside(name, pattern)
            if status.isDirectory()
        ]

    def files(self, name: str, pattern: str) -> list[str]:
        """List the names of the files directly under ``name`` that match a glob."""
        return [
            status.getPath().getName()
            for status in self._inside(name, pattern)
            if status.isFile()
        ]

    def _inside(self, name: str, pattern: str) -> Any:
        return (
            self._files.globStatus(
                self._new_path(f"{escape_glob(f'{self.path}/{name}')}/{pattern}")
            )
            or ()
        )

    def has_match(self, pattern: str) -> bool:
        return bool(
            self._files.globStatus(
                self._new_path(f"{escape_glob(self.path)}/{pattern}")
            )
        )

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of a file or directory tree."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def publish(self, temp_name: str, name: str) -> None:
        """Atomically rename a completed file or directory to its final name, never overwriting the destination."""
        if self.has(name) or not self._files.rename(
            self._at(temp_name), self._at(name)
        ):
            raise FileExistsError(
                f"Can't publish {self.path}/{name}; is another run writing there?"
            )

    def modified(self, name: str) -> int:
        return self._files.getFileStatus(self._at(name)).getModificationTime()

    def set_modified(self, name: str, epoch_millis: int) -> None:
        self._files.setTimes(self._at(name), epoch_millis, -1)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(temp_name, name)


def read_text(spark: SparkSession, path: str) -> str:
    folder, name = posixpath.split(path)
    return Folder(spark, folder or ".").read_text(name)


class VersionedDocument:
    """A JSON document stored as immutable numbered files, so that writes never affect concurrent readers."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder

    def load(self) -> dict[str, Any] | None:
        """Load the latest version, with its number in the ``version`` key. Return None if none has been saved."""
        upper = 1
        while self._folder.has(self._name(upper)):
            upper *= 2
        lower = upper // 2
        # Version numbers are contiguous, so a binary search finds the latest without listing the full history.
        latest = lower + bisect_left(
            range(lower + 1, upper),
            True,
            key=lambda n: not self._folder.has(self._name(n)),
        )
        return (
            json.loads(self._folder.read_text(self._name(latest))) if latest else None
        )

    def save(
        self, content: dict[str, Any], after: dict[str, Any] | None
    ) -> dict[str, Any]:
        """Save the version that follows the loaded document ``after``. Fail if a concurrent writer saved it first."""
        document = {**content, "version": after["version"] + 1 if after else 1}
        self._folder.create_text(
            self._name(document["version"]), json.dumps(document, indent=1)
        )
        return document

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:010d}.json"
