"""Completion markers that let a restarted job detect partial or stale output."""

from pyspark.sql import SparkSession

from spendlab.sources import files

_COMPLETION_MARKER = "_receipt.json"


def mark_finished(spark: SparkSession, directory: str, input_fingerprint: str) -> None:
    """Write a completion marker recording the input fingerprint and output file sizes."""
    marker = {
        "source": input_fingerprint,
        "files": files.list_file_sizes(spark, directory),
    }
    files.create_json(spark, f"{directory}/{_COMPLETION_MARKER}", marker)


def is_finished(spark: SparkSession, directory: str, input_fingerprint: str) -> bool:
    """Return whether a completion marker exists and matches the input and current output files."""
    file_sizes = files.list_file_sizes(spark, directory)
    if file_sizes.pop(_COMPLETION_MARKER, None) is None:
        return False
    return files.read_json(spark, f"{directory}/{_COMPLETION_MARKER}") == {
        "source": input_fingerprint,
        "files": file_sizes,
    }
