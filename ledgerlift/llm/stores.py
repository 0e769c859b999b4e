"""Files in the storage that all executors share, as Python workers reach it."""

from __future__ import annotations

import re

from pyarrow import fs


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``folder`` and the folder's path on it.

    Spark and pyarrow name some stores differently: ``s3a://`` and ``s3n://`` are ``s3://``
    here, and ``dbfs:/`` is mounted as ``/dbfs/``.
    """
    folder = re.sub(r"^s3[an]://", "s3://", folder)
    folder = re.sub(r"^dbfs:/+", "/dbfs/", folder)
    return fs.FileSystem.from_uri(folder)
