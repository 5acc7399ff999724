"""Read and write whole files from inside tasks, where Spark's file system APIs are unavailable.

Paths are :attr:`rollcall.storage.Location.uri` values on a file system that PyArrow supports.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem


def list_folder(uri: str, recursive: bool) -> dict[str, FileInfo]:
    """Return a folder's files and subfolders, keyed by path with the folder prefix removed."""
    filesystem, path = _resolve_filesystem(uri)
    entries = filesystem.get_file_info(FileSelector(path, recursive=recursive))
    return {entry.path.removeprefix(path): entry for entry in entries}


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to ``uri`` on success, replacing any existing file."""
    filesystem, path = _resolve_filesystem(uri)
    folder = posixpath.dirname(path)
    temp_path = posixpath.join(folder, f".{uuid.uuid4().hex}")
    filesystem.create_dir(folder)
    stream = filesystem.open_output_stream(temp_path, buffer_size=2**16)
    try:
        with stream:
            yield stream
        filesystem.move(temp_path, path)
    except BaseException:
        filesystem.delete_file(temp_path)
        raise


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))
