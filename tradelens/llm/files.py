"""Opening files of shared storage from within tasks."""

from pyarrow import fs


def open_storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address as Spark takes them, and the path within it."""
    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:
        return fs.LocalFileSystem(), path
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{rest}")
