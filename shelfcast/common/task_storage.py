"""Shared storage access for Python workers, which have no JVM gateway."""

import sys
from urllib.parse import quote

from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def open_storage(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path."""
    scheme, path = uri.split(":", 1)
    if scheme == "file":
        return fs.LocalFileSystem(), path
    arrow_scheme = "s3" if scheme == "s3a" else scheme
    return fs.FileSystem.from_uri(f"{arrow_scheme}:{quote(path, safe='/:@')}")
