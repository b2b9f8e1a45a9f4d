"""File access for Python tasks via PyArrow, which supports local disks, HDFS and common object stores."""

import os
from urllib.parse import quote

from pyarrow import fs


def locate(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style location (not percent-encoded) to a PyArrow file system and path."""
    scheme, _, rest = location.partition(":/")
    if not rest or "/" in scheme:
        return fs.LocalFileSystem(), os.path.abspath(location)
    if scheme == "file":
        return fs.LocalFileSystem(), os.path.abspath(f"/{rest.lstrip('/')}")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme in ('s3a', 's3n') else scheme}:/{quote(rest, safe='/:@')}"
    )
