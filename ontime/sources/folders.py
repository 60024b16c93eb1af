"""Directory listings, success markers and small config files on any file system that Spark can read."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"

_MAX_HEADER_BYTES = 64 * 1024


class Folder:
    """A folder accessed through the Hadoop FileSystem API using the session's configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.location}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this location."""
        return self._files.exists(self._path)

    def entries(self) -> list[str]:
        """Return the sorted names of data files and subfolders, excluding marker and checksum files."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._path).getLength()

    def contains_any(self, uris: Iterable[str]) -> bool:
        """Return whether any of the file URIs, as listed by a reader, is under this folder."""
        folder_uri = urlsplit(self._files.makeQualified(self._path).toUri().toString())
        prefix = f"{unquote(folder_uri.path)}/"
        return any(
            (uri.scheme, uri.netloc) == (folder_uri.scheme, folder_uri.netloc)
            and unquote(uri.path).startswith(prefix)
            for uri in map(urlsplit, uris)
        )

    def complete_subfolders(self) -> list[str]:
        """Return the sorted names of subfolders that contain a success marker."""
        markers = (
            self._files.globStatus(self._path.suffix(f"/*/{SUCCESS_MARKER}")) or []
        )
        return sorted(marker.getPath().getParent().getName() for marker in markers)

    def mark_complete(self) -> None:
        """Create a success marker to indicate that the folder is fully written."""
        self._files.createNewFile(self._path.suffix(f"/{SUCCESS_MARKER}"))

    def write_json(self, name: str, content: dict) -> None:
        """Write a small dictionary to the JSON file ``name``."""
        stream = self._files.create(self._path.suffix(f"/{name}"))
        try:
            stream.write(bytearray(json.dumps(content, indent=2), "utf-8"))
        finally:
            stream.close()

    def read_json(self, name: str) -> dict:
        """Read a JSON file written by :meth:`write_json`."""
        stream = self._files.open(self._path.suffix(f"/{name}"))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def first_line(self) -> str:
        """Read the first line of the file at this location, decompressing it if needed.

        The read is capped at ``_MAX_HEADER_BYTES``, so only the start of a binary file is returned.
        """
        stream = self._files.open(self._path)
        try:
            codec_factory = (
                self.spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
                    self._files.getConf()
                )
            )
            if (codec := codec_factory.getCodec(self._path)) is not None:
                stream = codec.createInputStream(stream)
            head = bytes(stream.readNBytes(_MAX_HEADER_BYTES))
        finally:
            stream.close()
        return (
            head.partition(b"\n")[0].removesuffix(b"\r").decode("utf-8-sig", "replace")
        )

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._path)

    def move_to(self, target: Folder) -> None:
        """Rename the folder to ``target``, which must be on the same file system and must not exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self.location} to {target.location}.")


def literal_path(uri: str) -> str:
    """Decode a file URI and escape glob characters so that readers treat it as a literal path."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))
