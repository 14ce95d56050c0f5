"""Direct file I/O from tasks, on any file system supported by both Spark and PyArrow.

Each task attempt writes to a unique file name and returns that name as a row. Once Spark commits those rows, they
list exactly the files from successful attempts, so partial files left by a lost executor are never referenced.
"""

import uuid
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs


def create(dir_uri: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a uniquely named file in `dir_uri` and return its URI and output stream."""
    file_system, path = _locate(dir_uri)
    file_system.create_dir(path)
    name = uuid.uuid4().hex + suffix
    return f"{dir_uri}/{name}", file_system.open_output_stream(
        f"{path}/{name}", compression=None
    )


def open_random_access(uri: str) -> pa.NativeFile:
    """Open a file for random access. Files on a mounted file system are memory-mapped for zero-copy reads."""
    file_system, path = _locate(uri)
    return file_system.open_input_file(path)


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(uri).scheme in ("", "file"):
        return fs.LocalFileSystem(use_mmap=True), uri.removeprefix(
            "file:"
        ).removeprefix("//")
    return fs.FileSystem.from_uri(uri)
