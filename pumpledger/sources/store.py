"""Format-agnostic file I/O for use within Spark tasks."""

from __future__ import annotations

import posixpath
import sys
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from pumpledger.sources.folder import Folder

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DRAFTS_DIR = "_drafts"

# Maps Hadoop ``fs.s3a.*`` settings to their Arrow equivalents.
_S3_OPTIONS = {
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
}


class FileStore:
    """A directory that executors access through Arrow. Create one with :func:`open_file_store`."""

    def __init__(self, location: str, uri: str, s3_options: dict[str, str] | None):
        self.location = location
        self._uri = uri
        self._s3_options = s3_options
        self._connection: tuple[fs.FileSystem, str] | None = None

    def connect(self) -> tuple[fs.FileSystem, str]:
        """Return the file system and the store's root path, connecting on first use."""
        if self._connection is None:
            if self._s3_options is None:
                self._connection = fs.FileSystem.from_uri(self._uri)
            else:
                self._connection = (
                    fs.S3FileSystem(**self._s3_options),
                    self.location.partition("://")[2],
                )
        return self._connection

    def open(self, name: str) -> pa.NativeFile:
        """Open a file in the store for random-access reading."""
        filesystem, root = self.connect()
        return filesystem.open_input_file(f"{root}/{name}")

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write a file atomically, overwriting any existing file with the same name.

        The file is staged in ``DRAFTS_DIR`` until the write completes.
        """
        filesystem, root = self.connect()
        target_path = f"{root}/{name}"
        temp_path = f"{root}/{DRAFTS_DIR}/{uuid4().hex}"
        for path in (temp_path, target_path):
            filesystem.create_dir(posixpath.dirname(path))
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            yield stream
        filesystem.move(temp_path, target_path)


def open_file_store(spark: SparkSession, path: str) -> FileStore:
    """Return a file store rooted at ``path``. S3 access uses the session's endpoint and credentials."""
    folder = Folder(spark, path)
    parsed_uri = urlsplit(folder.uri)
    return FileStore(
        folder.location,
        folder.uri,
        get_s3_options(spark, parsed_uri.netloc) if parsed_uri.scheme == "s3" else None,
    )


def get_s3_options(spark: SparkSession, bucket: str) -> dict[str, str]:
    """Return the session's S3A settings for ``bucket`` as keyword arguments for Arrow's ``S3FileSystem``."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()

    def get_setting(name: str) -> str | None:
        return hadoop_conf.get(f"fs.s3a.bucket.{bucket}.{name}") or hadoop_conf.get(
            f"fs.s3a.{name}"
        )

    options = {
        option: value
        for name, option in _S3_OPTIONS.items()
        if (value := get_setting(name))
    }
    return options | {
        "scheme": (
            "http" if get_setting("connection.ssl.enabled") == "false" else "https"
        )
    }
