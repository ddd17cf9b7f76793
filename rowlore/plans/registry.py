"""Marking functions as jobs."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from rowlore.session import tune_session

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """List a job for the command line, and have it tune its session before it runs."""

    @wraps(function)
    def tuned(spark: SparkSession, *args, **kwargs) -> DataFrame:
        tune_session(spark)
        return function(spark, *args, **kwargs)

    JOBS[function.__name__] = tuned
    return tuned
