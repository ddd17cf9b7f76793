"""Deterministic pseudorandom column expressions.

``rand()`` changes when rows are partitioned or ordered differently, such as after a retry. These
expressions hash a seed, a namespace and the row's ids, so they are reproducible across runs and engines.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat_ws,
    conv,
    lit,
    md5,
    pmod,
    substring,
)

DEFAULT_SEED = 42


@dataclass(frozen=True)
class SeededRandom:
    """Seeded hash-based generator. The same namespace and ids give the same value; others are independent."""

    seed: int = DEFAULT_SEED

    def uniform(self, namespace: str, *ids: str | Column) -> Column:
        """Return a double in [0, 1): the first 32 bits of the MD5 of ``seed:namespace:id``, divided by 2^32."""
        return self._bits(32, namespace, ids) / float(2**32)

    def scaled(self, upper_bound: int, namespace: str, *ids: str | Column) -> Column:
        """Return ``floor(upper_bound * uniform)``, using integer arithmetic so it is exact for any bound."""
        product = lit(upper_bound).cast("decimal(19,0)") * self._bits(
            32, namespace, ids
        ).cast("decimal(10,0)")
        return call_function("div", product, lit(2**32))

    def below(self, upper_bound: Column, namespace: str, *ids: str | Column) -> Column:
        """Return an integer in ``[0, upper_bound)``. Uses 60 bits to limit modulo bias for large ranges."""
        return pmod(self._bits(60, namespace, ids), upper_bound)

    def _bits(
        self, num_bits: int, namespace: str, ids: tuple[str | Column, ...]
    ) -> Column:
        digest = md5(concat_ws(":", lit(f"{self.seed}:{namespace}"), *ids))
        return conv(substring(digest, 1, num_bits // 4), 16, 10).cast("bigint")
