"""File and folder operations on any file system supported by Spark."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import SparkSession


def join_uri(base: str, *parts: str) -> str:
    """Join a base URI and relative parts with single forward slashes."""
    segments = [part.replace("\\", "/").strip("/") for part in parts]
    if not base or not all(segments):
        raise ValueError(
            f"a location needs a base and non-empty parts, not {(base, *parts)!r}"
        )
    return "/".join([base.rstrip("/"), *segments])


@dataclass(frozen=True)
class Location:
    """A path or URI, paired with the Spark session whose configuration is used to access it.

    Access errors propagate and are never treated as a missing path.
    """

    spark: SparkSession = field(repr=False)
    uri: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, join_uri(self.uri, name))

    @property
    def pattern(self) -> str:
        """The URI with glob characters escaped, since Spark's readers treat paths as globs."""
        return re.sub(r"([\[\]{}*?\\])", r"\\\1", self.uri)

    @cached_property
    def mounted_path(self) -> str | None:
        """The local OS path, or None if this location is not on a mounted file system."""
        uri = self._file_system.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def real_uri(self) -> str:
        """Resolve this existing path through any mount table to a full URI for non-Spark tools."""
        return self._file_system.resolvePath(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted non-hidden names in this folder, or an empty list if it is missing."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has_files(self) -> bool:
        """Return whether this folder contains a file at any depth, stopping at the first found."""
        if not self.exists():
            return False
        return any(
            entry.isFile() or (self / entry.getPath().getName()).has_files()
            for entry in self._file_system.listStatus(self._path)
        )

    def make_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        self._file_system.mkdirs(self._path)

    def unique_child(self, prefix: str) -> Location:
        """Return a uniquely named child location without creating it."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[Location]:
        """Create a hidden, uniquely named subfolder and delete it on exit."""
        child = self.unique_child(f"_{prefix}")
        child.make_folder()
        try:
            yield child
        finally:
            child._file_system.delete(child._path, True)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._file_system.getFileStatus(self._path).getLen()

    def read_text(self, max_bytes: int | None = None) -> str:
        """Read a small file in full, or the first `max_bytes` bytes of any file, as text."""
        with closing(self._file_system.open(self._path)) as stream:
            content = (
                stream.readAllBytes()
                if max_bytes is None
                else stream.readNBytes(max_bytes)
            )
        return bytes(content).decode()

    def write_text(self, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(self._file_system.create(self._path, False)) as stream:
            stream.write(text.encode())

    def can_concatenate(self) -> bool:
        """Return whether the file system can concatenate files by relinking their blocks."""
        return self._file_system.hasPathCapability(
            self._path, "fs.capability.paths.concat"
        )

    def concatenate(self, parts: Sequence[Location]) -> None:
        """Natively concatenate staged part files into a new file at this location.

        The parts must be in the same folder and are consumed by the operation.
        """
        # Some file systems append to the target and others replace it. HDFS rejects empty parts.
        temp_file = Location(self.spark, f"{parts[0].uri}.joined")
        temp_file.write_text("")
        non_empty_paths = [part._path for part in parts if part.size()]
        self._file_system.concat(
            temp_file._path, self._hadoop_array("fs.Path", non_empty_paths)
        )
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename this path to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.uri)
        self._file_system.mkdirs(target._path.getParent())
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def publish_as(self, target: Location) -> None:
        """Atomically rename this file to `target`, replacing any existing file."""
        if self.mounted_path:
            os.replace(self.mounted_path, target.mounted_path)
            return
        rename_class = "fs.Options$Rename"
        options = self._hadoop_array(
            rename_class, [self._hadoop(rename_class).OVERWRITE]
        )
        file_context = self._hadoop("fs.FileContext").getFileContext(
            self._file_system.getUri(), self._file_system.getConf()
        )
        file_context.rename(self._path, target._path, options)

    def _hadoop(self, name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.{name}")

    def _hadoop_array(self, class_name: str, items: Sequence):
        array = self.spark.sparkContext._gateway.new_array(
            self._hadoop(class_name), len(items)
        )
        for index, item in enumerate(items):
            array[index] = item
        return array

    @cached_property
    def _path(self):
        return self._hadoop("fs.Path")(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )


class OwnedFolders:
    """Registry of uniquely named folders that this process created and may therefore delete."""

    def __init__(self):
        self._uris: set[str] = set()

    def add(self, folders: Iterable[Location]) -> None:
        self._uris.update([folder.uri for folder in folders])

    def remove_below(self, parent: Location, keeping: Iterable[Location]) -> None:
        """Delete owned folders under `parent`, except those in `keeping` and their ancestors."""
        paths = (folder.uri.split("/") for folder in keeping)
        retained = {
            "/".join(path[: depth + 1]) for path in paths for depth in range(len(path))
        }
        for uri in self._uris - retained:
            if uri.startswith(f"{parent.uri}/"):
                folder = Location(parent.spark, uri)
                folder._file_system.delete(folder._path, True)
                self._uris.discard(uri)
