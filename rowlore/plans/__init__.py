"""End-to-end jobs. Each takes a Spark session and ``data``, the folder that holds the input tables.

A job that writes takes ``out``, the folder for its tables and checkpoints. Running it again with
the same ``out`` resumes or repeats it safely. Without ``out`` it uses a new folder under
``spark.checkpoint.dir``. A streaming job stops at the end of its input, unless ``every`` sets a
trigger interval such as ``"10 seconds"``.

``JOBS`` maps names to jobs. The ``*_sql`` modules provide equivalent queries in DuckDB SQL.
"""

from rowlore.plans import (
    answers,
    capture,
    catalog,
    corpus,
    search,
    store,
    timings,
    topics,
)
from rowlore.plans.registry import JOBS

__all__ = [
    "JOBS",
    "answers",
    "capture",
    "catalog",
    "corpus",
    "search",
    "store",
    "timings",
    "topics",
]
