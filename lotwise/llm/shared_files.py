"""Binary file I/O from Spark tasks to a shared folder, identified by its fully qualified path.

Each task attempt writes to a unique file name, and a file is only valid once a committed Spark table references
it. Partial files left behind by a lost executor are therefore never read.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs

from lotwise.storage.task_files import resolve_filesystem


@contextmanager
def new_file(folder: str, suffix: str) -> Iterator[tuple[str, pa.NativeFile]]:
    """Create a uniquely named file and yield its name and output stream."""
    filesystem, path = resolve_filesystem(folder)
    filesystem.create_dir(path)
    file_name = f"{uuid.uuid4().hex}{suffix}"
    with filesystem.open_output_stream(
        f"{path}/{file_name}", compression=None
    ) as stream:
        yield file_name, stream


def read_file_buffer(folder: str, file_name: str) -> pa.Buffer:
    """Return a file's contents, memory-mapped on a local or mounted filesystem and read in full otherwise."""
    filesystem, path = resolve_filesystem(folder)
    opener = (
        pa.memory_map
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file
    )
    with opener(f"{path}/{file_name}") as source:
        return source.read_buffer()
