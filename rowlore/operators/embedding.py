"""Run an embedding model over a text column in batches on the executors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from rowlore.functions import vectors
from rowlore.models.base import Embedder
from rowlore.operators.sizing import repartition_across_cores
from rowlore.session import ship_package


def embed(df: DataFrame, embedder: Embedder, text_col: str = "sentence") -> DataFrame:
    """Embed each text in full and add its ``vector`` and ``norm``. Both are null if the text is null.

    Only the text column is serialized to Python. A failed model call is retried and then fails the task, as
    does a vector of the wrong dimension. These are not data errors, so no rows are quarantined.
    """
    ship_package(df.sparkSession)

    def embed_texts(texts: pa.Array) -> pa.Array:
        valid_indices = np.flatnonzero(texts.is_valid())
        texts_np = texts.to_numpy(zero_copy_only=False)
        batches = (
            valid_indices[i : i + embedder.batch_size]
            for i in range(0, len(valid_indices), embedder.batch_size)
        )
        return vectors.build_packed_array(
            ((batch, embedder.embed(texts_np[batch].tolist())) for batch in batches),
            len(texts),
        )

    # Mark the UDF nondeterministic, or Spark would inline it into filters on its result and run the model twice.
    embed_udf = arrow_udf(embed_texts, vectors.PACKED_TYPE).asNondeterministic()
    return (
        df.withColumn("_packed", embed_udf(text_col))
        .select("*", "_packed.*")
        .drop("_packed")
    )


def repartition_documents(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """Repartition documents evenly for embedding. Tables that are small on disk can still hold a lot of text."""
    return repartition_across_cores(
        documents, key, bytes_per_task=64 * 2**10, unless_per_core=32 * 2**20
    )
