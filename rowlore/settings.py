"""Size thresholds for choosing between execution strategies. None of them affects job results.

Each is a Spark config property, so it can be set with ``--conf`` or ``spark.conf.set``.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a lookup, as an in-memory hash table, to broadcast. Larger lookups are shuffled.
BROADCAST_BYTES = Limit("spark.rowlore.broadcastBytes", 64 * 2**20)

# Maximum number of writer schemas to broadcast. A larger registry is joined to the messages.
BROADCAST_SCHEMAS = Limit("spark.rowlore.broadcastSchemas", 5_000)

# Maximum number of index centroids to broadcast: 400 MB at 768 dimensions, enough for 4 billion records.
BROADCAST_CENTROIDS = Limit("spark.rowlore.broadcastCentres", 65_536)

# Maximum number of (query, cell to probe) pairs to broadcast.
BROADCAST_ROUTES = Limit("spark.rowlore.broadcastRoutes", 2_000_000)

# Maximum number of query vectors per broadcast, or per tile of a larger search: 50 MB at 768 dimensions.
BLOCK_VECTORS = Limit("spark.rowlore.blockVectors", 16_384)

# A join key with more rows than this is skewed and is split across tasks: 150 MB each if the rows hold vectors.
HOT_KEY_ROWS = Limit("spark.rowlore.hotKeyRows", 50_000)

# Maximum input size for merging top-k candidates in a single task. Larger inputs get a partial top-k pass first.
RANK_BYTES = Limit("spark.rowlore.rankBytes", 4 * 2**30)

# Bytes of message files decoded per task. The decoded rows are about ten times larger.
# File size is taken to be at least a quarter of the measured message size, regardless of compression ratio.
DECODE_BYTES = Limit("spark.rowlore.decodeBytes", 4 * 2**20)

# Bytes of input files sorted per task to load or compare documents. Their sentences are about ten times larger.
SORT_BYTES = Limit("spark.rowlore.sortBytes", 8 * 2**20)

# Maximum input size to cache for reuse across writes. Larger inputs are materialized to a scratch table.
CACHE_BYTES = Limit("spark.rowlore.cacheBytes", 256 * 2**30)

# Bytes a file stream reads per micro-batch, which also bounds how much is reprocessed after a restart.
BATCH_BYTES = Limit("spark.rowlore.batchBytes", 256 * 2**30)

# A stream compacts a table's recent writes into one whenever this many accumulate in the same size tier.
OPEN_WRITES = Limit("spark.rowlore.openWrites", 32)
