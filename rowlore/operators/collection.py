"""A named collection of vector records.

A record consists of a ``record_id``, a payload (``entity`` and ``sentence``), a ``vector`` and its ``norm``.
Any extra columns supplied by a loader are preserved.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnull,
    lit,
    raise_error,
    size,
    when,
)

from rowlore.functions import vectors
from rowlore.models.base import Embedder
from rowlore.operators.embedding import repartition_documents, embed
from rowlore.operators.nearest import nearest
from rowlore.operators.sizing import bounded_shuffles
from rowlore.operators.versions import DELETE, KeyedTable
from rowlore.sources.files import Folder, materialized, scratch_scope
from rowlore.sources.literals import create_literal_df

PAYLOAD = ("entity", "sentence")

# Position types used to order a feed's record versions. Positions of different types aren't comparable.
TOPIC_OFFSETS = "topic_offsets"
LOG_POSITIONS = "log_positions"
CALL_NUMBERS = "call_numbers"

_RECORD_SCHEMA = (
    "record_id string, entity string, sentence string, op string, position bigint, tiebreak int, "
    "vector binary, norm double"
)
_APPLIED_SCHEMA = "record_id string, change_type string, sentence string, norm double"


class CollectionError(Exception):
    """Raised when a collection or its store rejects a request. No data has been modified."""


class Settings(NamedTuple):
    """Settings fixed at collection creation. ``model`` is None if callers supply their own vectors."""

    name: str
    dim: int
    metric: str = "cosine"
    model: str | None = None


class Collection(KeyedTable):
    """A keyed table of vector records, written with an ``embedding`` or, given an embedder, with text only.

    Text is embedded after version resolution in each batch, so a row that changes a million times
    needs only one model call.
    """

    def __init__(
        self, folder: Folder, settings: Settings, embedder: Embedder | None = None
    ):
        if embedder and (embedder.name, embedder.dim) != (settings.model, settings.dim):
            raise CollectionError(
                f"{settings.name} holds vectors of model {settings.model}, not {embedder.name}."
            )
        super().__init__(folder, ["record_id"])
        self.settings = settings
        # Directories for the state of the streams that write to the collection, and for its optional index.
        self.feeds = folder / "_feeds"
        self.index_folder = folder / "_index"
        self._embedder = embedder

    def with_embedder(self, embedder: Embedder) -> "Collection":
        return Collection(self.table.folder, self.settings, embedder)

    def take_feed(self, position_type: str) -> "Collection":
        """Register a feed's position type, raising ``CollectionError`` if a different one is already registered."""
        marker_folder = self.table.folder / "_positions"
        if not (registered_types := marker_folder.names("[a-z]*")):
            marker_folder.publish(position_type, b"")
        elif registered_types != [position_type]:
            raise CollectionError(
                f"{self.settings.name} is ordered by {registered_types[0]}, so it can't follow {position_type}."
            )
        return self

    def latest(self, *columns: str) -> DataFrame:
        if self.table.exists:
            return super().latest(*columns)
        empty_df = create_literal_df(self.spark, [], _RECORD_SCHEMA)
        return empty_df.withColumns(
            {column: lit(None) for column in columns if column not in empty_df.columns}
        )

    def records(self) -> DataFrame:
        """Return the current records with their vectors unpacked into ``embedding``."""
        return vectors.unpack(self.rows())

    def refresh(self, documents: DataFrame, keep_unmatched: bool = False) -> DataFrame:
        """Sync the collection to match ``documents``, embedding only new and changed sentences.

        Returns the applied changes: ``record_id``, ``change_type``, and the new ``sentence`` and ``norm``.
        Skips the write if there are no changes.
        """
        existing_dfs = [self.table.read()] if self.table.exists else []
        with scratch_scope(), bounded_shuffles(documents, *existing_dfs):
            changes = materialized(self.corrections(documents, keep_unmatched))
            if changes.isEmpty():
                return create_literal_df(self.spark, [], _APPLIED_SCHEMA)
            self.tidy()
            self.put(repartition_documents(changes, "record_id"))
        return self.table.read_last_write().select(
            "record_id", "change_type", "sentence", "norm"
        )

    def corrections(
        self, documents: DataFrame, keep_unmatched: bool = False
    ) -> DataFrame:
        """Compute the changes to pass to ``put`` so that the collection matches ``documents``.

        Each row has a ``change_type`` of insert, update or delete. It sorts just after the version it
        replaces, so later streaming changes still take precedence. With ``keep_unmatched``, records absent
        from ``documents`` are retained, and a null sentence marks a delete.
        """
        existing = self.latest("sentence").select(
            "record_id", col("sentence").alias("stored"), "position", "tiebreak"
        )
        joined = documents.select("record_id", *PAYLOAD).join(
            existing, "record_id", "left" if keep_unmatched else "full"
        )
        change_type = (
            when(isnull("sentence"), "delete")
            .when(isnull("stored"), "insert")
            .otherwise("update")
        )
        return joined.filter("sentence IS DISTINCT FROM stored").select(
            "record_id",
            *PAYLOAD,
            change_type.alias("change_type"),
            isnull("sentence").alias("deleted"),
            coalesce("position", lit(0)).alias("position"),
            coalesce(col("tiebreak") + 1, lit(-(2**30))).alias("tiebreak"),
        )

    def embed_questions(self, questions: DataFrame) -> DataFrame:
        """Embed the ``question`` column the same way as this collection's documents."""
        return embed(questions, self._own_embedder(), "question")

    def search(
        self, questions: DataFrame, k: int, columns: Sequence[str] = PAYLOAD
    ) -> DataFrame:
        """Return the ``k`` records nearest to each question's vector, using the collection's metric."""
        return nearest(
            questions, self.rows("vector", *columns), k, metric=self.settings.metric
        )

    def search_text(
        self, questions: DataFrame, k: int, columns: Sequence[str] = PAYLOAD
    ) -> DataFrame:
        """Embed each question's text and return its ``k`` nearest records."""
        return self.search(
            self.embed_questions(questions.select("question_id", "question")),
            k,
            columns,
        )

    def _own_embedder(self) -> Embedder:
        if self._embedder is None:
            raise CollectionError(
                f"Open {self.settings.name} with its embedder to work with texts."
            )
        return self._embedder

    def _completed(self, versions: DataFrame) -> DataFrame:
        is_live = col("op") != DELETE
        versions = versions.withColumn("sentence", when(is_live, col("sentence")))
        if "embedding" not in versions.columns:
            return embed(versions, self._own_embedder())
        is_valid = (size("embedding") == self.settings.dim) & vectors.all_finite()
        error_prefix = lit(
            f"{self.settings.name} needs {self.settings.dim} finite values for record "
        )
        validated_embedding = when(is_valid, col("embedding")).otherwise(
            raise_error(concat(error_prefix, "record_id"))
        )
        return vectors.pack(
            versions.withColumn("embedding", when(is_live, validated_embedding))
        )
