"""A vector store backed by a folder of collections and a catalog table."""

import hashlib
import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from rowlore.functions.scoring import METRICS
from rowlore.models.base import Embedder
from rowlore.operators.collection import Collection, CollectionError, Settings
from rowlore.operators.ranking import first_per_key
from rowlore.sources.files import Folder, materialized
from rowlore.sources.literals import create_literal_df
from rowlore.sources.output import OutputTable

_ENTRY_SCHEMA = (
    "collection_name string, dim int, metric string, model string, created_by bigint"
)


class Dropped(NamedTuple):
    """Result of a drop: whether the collection existed, and which of its folders need manual cleanup."""

    existed: bool
    left_on_disk: list[str]


class VectorStore:
    """Creates, opens and drops collections. Settings are stored as catalog rows, so any name is allowed."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._catalog = OutputTable(folder / "catalog")

    def catalog(self) -> DataFrame:
        """Return each collection's settings. ``generation`` distinguishes it from earlier ones with the same name."""
        if self._catalog.exists:
            return self._catalog.read()
        return create_literal_df(
            self._folder.spark, [], f"{_ENTRY_SCHEMA}, generation int"
        )

    def existing(self, names: Sequence[str]) -> dict[str, Collection]:
        """Return the requested collections that exist, keyed by name."""
        if not self._catalog.exists:
            return {}
        entries = self.catalog().filter(col("collection_name").isin(list(names)))
        return {
            name: self._collection(Settings(name, *settings), generation)
            for name, *settings, generation in entries.drop("created_by").collect()
        }

    def create(self, *requested: Settings) -> list[Collection]:
        """Create empty collections. If any name already exists, raise without creating any."""
        if conflicts := self.existing([settings.name for settings in requested]):
            raise CollectionError(f"Already there: {', '.join(conflicts)}.")
        return self._create(requested)

    def open(self, name: str) -> Collection:
        return self.open_all([name])[0]

    def open_all(self, names: Sequence[str]) -> list[Collection]:
        """Open collections, ignoring duplicate names. Raise ``CollectionError`` if any is missing."""
        collections = self.existing(names)
        if missing := [name for name in names if name not in collections]:
            raise CollectionError(f"There is no collection {missing[0]!r}.")
        return [collections[name] for name in dict.fromkeys(names)]

    def open_or_create(self, *requested: Settings) -> list[Collection]:
        """Open collections, creating any that are missing. Raise if the requested and stored settings differ."""
        collections = self.existing([settings.name for settings in requested])
        for settings in requested:
            if (
                settings.name in collections
                and collections[settings.name].settings != settings
            ):
                raise CollectionError(
                    f"Asked for {settings}, but found {collections[settings.name].settings}."
                )
        created = self._create(
            [settings for settings in requested if settings.name not in collections]
        )
        collections |= {collection.settings.name: collection for collection in created}
        return [collections[settings.name] for settings in requested]

    def for_texts(self, embedders: Mapping[str, Embedder]) -> list[Collection]:
        """Open or create the named cosine collections and attach each one's text embedder."""
        requested = [
            Settings(name, embedder.dim, model=embedder.name)
            for name, embedder in embedders.items()
        ]
        return [
            collection.with_embedder(embedders[collection.settings.name])
            for collection in self.open_or_create(*requested)
        ]

    def open_requested(self, requests: DataFrame) -> DataFrame:
        """Process requests to open collections (``request_id, collection_name, dim, metric``) in ID order.

        The first request for a missing collection creates it. Returns each requested collection's
        stored settings, with counts of the matching requests and of those rejected as conflicts.
        """
        request_counts = materialized(
            requests.distinct()
            .groupBy("collection_name", "dim", "metric")
            .agg(F.min("request_id").alias("created_by"), count("*").alias("requests"))
        )
        first_requests = first_per_key(
            request_counts, ["collection_name"], "created_by"
        )
        missing = first_requests.join(self.catalog(), "collection_name", "left_anti")
        self._register(
            missing.selectExpr(
                "collection_name",
                "dim",
                "metric",
                "string(NULL) AS model",
                "created_by",
            )
        )

        matching_count = when(
            col("asked") == struct("dim", "metric"), col("requests")
        ).otherwise(0)
        return (
            request_counts.select(
                "collection_name", struct("dim", "metric").alias("asked"), "requests"
            )
            .join(self.catalog(), "collection_name")
            .groupBy("collection_name", "dim", "metric", "created_by")
            .agg(
                F.sum(matching_count).alias("opens"),
                F.sum(col("requests") - matching_count).alias("conflicts"),
            )
        )

    def drop(self, name: str) -> Dropped:
        """Remove a collection's settings and records. Recreating it with the same name uses a new folder."""
        collection = self.existing([name]).get(name)
        if collection is None:
            return Dropped(existed=False, left_on_disk=[])
        self._catalog.replace(self.catalog().filter(col("collection_name") != name))
        if collection.table.exists:
            collection.table.commit({})
        auxiliary_folders = [
            folder
            for folder in (collection.feeds, collection.index_folder)
            if folder.names("*")
        ]
        return Dropped(
            existed=True,
            left_on_disk=[*collection.table.purge(), *map(str, auxiliary_folders)],
        )

    def _create(self, requested: Sequence[Settings]) -> list[Collection]:
        if not requested:
            return []
        if len({settings.name for settings in requested}) < len(requested):
            raise CollectionError("A name is given twice.")
        for settings in requested:
            if settings.dim < 1 or settings.metric not in METRICS:
                raise CollectionError(
                    f"{settings} needs a positive size and a metric out of {list(METRICS)}."
                )
        entries = create_literal_df(
            self._folder.spark,
            [(*settings, None) for settings in requested],
            _ENTRY_SCHEMA,
        )
        generation = self._register(entries)
        return [self._collection(settings, generation) for settings in requested]

    def _register(self, entries: DataFrame) -> int:
        generation = self._catalog.version + 1
        self._catalog.append(entries.withColumn("generation", lit(generation)))
        return generation

    def _collection(self, settings: Settings, generation: int) -> Collection:
        return Collection(
            self._folder / _folder_name(settings.name, generation), settings
        )


def _folder_name(name: str, generation: int) -> str:
    """Build a readable, filesystem-safe folder name, unique even for names that differ only in case or spaces."""
    sanitized_name = re.sub(r"[^A-Za-z0-9_]", "_", name)[:60]
    return f"{generation}-{sanitized_name}-{hashlib.sha256(name.encode()).hexdigest()[:12]}"
