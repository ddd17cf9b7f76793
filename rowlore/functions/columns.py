"""General-purpose column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod, xxhash64


def lookup(key_col: str, mapping: Mapping[Any, Any]) -> Column:
    """Map the value of ``key_col`` to a literal or column in ``mapping``, or to null if there is no match."""
    cases = [lit(item) for case in mapping.items() for item in case]
    default = lit(None)
    # SQL's ``decode`` is a CASE expression that takes all of its branches in one call.
    return call_function("decode", key_col, *cases, default) if cases else default


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Evaluates to false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def hash_bucket(num_buckets: int | Column, *keys: str | Column) -> Column:
    """Hash the keys to a bucket from 0 to ``num_buckets - 1``, deterministically across task retries."""
    return pmod(xxhash64(*keys), lit(num_buckets))
