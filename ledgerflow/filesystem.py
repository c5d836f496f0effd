"""File system access through Hadoop on the driver and through Arrow on executors."""

import re
from functools import lru_cache
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

# Directories created by this process, which are the only ones it is allowed to delete.
_OWNED_FOLDERS: set[str] = set()


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def resolve_arrow_path(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI from :meth:`FileSystem.absolute` to an Arrow file system and a path in it."""
    scheme, authority, path = re.fullmatch(
        r"(?s)(?:([\w+.-]+):)?(//[^/]*)?(.*)", location
    ).groups()
    arrow_fs, root = _get_arrow_filesystem(
        {"s3a": "s3", None: "file"}.get(scheme, scheme), authority or "//"
    )
    return arrow_fs, root.rstrip("/") + path


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._hadoop.exists(self._path(path))

    def usage(self, path: str) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes of a directory."""
        summary = self._hadoop.getContentSummary(self._path(path))
        return summary.getFileCount(), summary.getLength()

    def matching(self, directory: str, pattern: str) -> list[list[str]]:
        """Return the paths matching a glob pattern, as components relative to ``directory``."""
        statuses = (
            self._hadoop.globStatus(self._path(f"{literal_path(directory)}/{pattern}"))
            or []
        )
        depth = len(pattern.split("/"))
        return sorted(
            status.getPath().toString().split("/")[-depth:] for status in statuses
        )

    def make_folder(self, path: str) -> None:
        """Create a directory and any missing parents."""
        self._hadoop.mkdirs(self._path(path))

    def create(self, path: str, content: bytes = b"") -> None:
        """Write a small new file, failing if it already exists."""
        stream = self._hadoop.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def make_own_folder(self, path: str) -> None:
        """Create a new directory and register it so that :meth:`remove_own` may delete it."""
        if self.exists(path):
            raise FileExistsError(path)
        self.make_folder(path)
        _OWNED_FOLDERS.add(path)

    def remove_own(self, path: str) -> bool:
        """Delete a directory only if this process created it, and return whether it was deleted."""
        if path not in _OWNED_FOLDERS:
            return False
        _OWNED_FOLDERS.discard(path)
        return self._hadoop.delete(self._path(path), True)


@lru_cache
def _get_arrow_filesystem(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(f"{scheme}:{quote(authority, safe='/:@')}/")
