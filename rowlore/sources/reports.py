"""Outputs that are overwritten on every run, stored as plain Parquet or CSV directories that any tool can read.

Each run writes to a staging directory and then renames it to the target, so the target holds the output of exactly
one complete run. Previous output is moved to a sibling ``_replaced`` directory, whose cleanup is left to the owner.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rowlore.sources.files import FORMAT_OPTIONS, Folder

# Spark and other readers skip names that start with an underscore.
_LAYOUT_FILE = "_layout.json"
_MARKER_FILE = "_rowlore"


def write_report(
    folder: Folder,
    df: DataFrame,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> DataFrame:
    """Overwrite ``folder`` with ``df`` and return a DataFrame that reads the written files."""
    with replacing(folder) as staging_folder:
        write_table(staging_folder, df, partition_by, file_format)
    return read_report(folder)


@contextmanager
def replacing(folder: Folder) -> Iterator[Folder]:
    """Yield a staging directory that replaces ``folder`` on success. All tables in it become visible together.

    Raises:
        FileExistsError: If ``folder`` exists and wasn't written by this library.
    """
    parent = folder.parent
    if (exists := parent.holds(folder.name)) and not (
        folder.holds(_MARKER_FILE) or folder.holds("_commits")
    ):
        raise FileExistsError(f"{folder} holds something else, and is left alone.")
    staging_folder = parent.fresh(f"_draft-{folder.name}-")
    try:
        yield staging_folder
        staging_folder.publish(_MARKER_FILE, b"")
        if exists:
            folder.move_to(
                parent / "_replaced" / f"{folder.name}-{uuid.uuid4().hex[:16]}"
            )
        staging_folder.move_to(folder)
    finally:
        staging_folder.discard()


def write_table(
    folder: Folder,
    df: DataFrame,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> None:
    """Write ``df`` to a new directory with a schema sidecar file, since CSV and empty tables lose their schema."""
    df.write.save(
        folder.path,
        file_format,
        partitionBy=list(partition_by) or None,
        **FORMAT_OPTIONS[file_format],
    )
    folder.publish(
        _LAYOUT_FILE,
        json.dumps({"format": file_format, "schema": df.schema.jsonValue()}).encode(),
    )


def is_report(folder: Folder) -> bool:
    return folder.holds(_LAYOUT_FILE)


def read_report(folder: Folder) -> DataFrame:
    """Read a report with its original column types and order."""
    layout = json.loads(folder.read(_LAYOUT_FILE))
    schema = StructType.fromJson(layout["schema"])
    df = folder.spark.read.load(
        folder.path, layout["format"], schema, **FORMAT_OPTIONS[layout["format"]]
    )
    return df if df.columns == schema.names else df.select(schema.names)
