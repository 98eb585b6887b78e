"""Shared storage access from executor tasks, where Spark's readers are unavailable."""

import re
from urllib.parse import quote

from pyarrow import fs


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a URI produced by `folders.qualify_path`."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", location), safe=":/@"))
