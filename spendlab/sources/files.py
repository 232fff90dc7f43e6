"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

import json
import posixpath
import uuid
from contextlib import closing
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, xxhash64


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing regular file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that paths can be compared."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a percent-encoded URI for non-Spark readers."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Map a directory's entry names to sizes in bytes. Return an empty dict if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return {}
    return {
        status.getPath().getName(): status.getLen()
        for status in fs.listStatus(hadoop_path)
    }


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def create_json(spark: SparkSession, path: str, document: Any) -> None:
    """Create a new JSON file atomically by writing a temporary file and renaming it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(
        spark, f"{posixpath.dirname(path)}/_draft-{uuid.uuid4().hex}"
    )
    with closing(fs.create(temp_path)) as stream:
        stream.write(json.dumps(document, indent=1).encode())
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another run")


def fingerprint(spark: SparkSession, path: str) -> str:
    """Fingerprint all files under a path by name, size and mtime, without opening them."""
    files_df = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return ":".join(map(str, files_df.agg(count("*"), F.sum("length"), digest).first()))
