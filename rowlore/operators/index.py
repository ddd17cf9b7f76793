"""An inverted file (IVF) index for approximate cosine similarity search (Jégou et al., 2011).

Records are stored sorted by cell. A search computes exact scores, but only within the cells whose
centroids are nearest to the query. The number of those cells, ``probes``, trades recall against cost.
"""

import math
from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    when,
    xxhash64,
)

from rowlore.functions import vectors
from rowlore.functions.columns import lookup
from rowlore.operators.calls import RECORD_KEY
from rowlore.operators.cells import (
    MAX_TRAINING_EXAMPLES,
    fit_cells,
    fit_cells_from_sample,
)
from rowlore.operators.centres import CELL_KEY, Centroids
from rowlore.operators.collection import PAYLOAD, Collection
from rowlore.operators.nearest import nearest
from rowlore.operators.skew import salted_join
from rowlore.operators.versions import KeyedTable
from rowlore.sources.files import Folder, materialized, scratch_scope
from rowlore.sources.output import OutputTable, Step
from rowlore.sources.reports import is_report, read_report, write_report

_ALL_CELLS = 2**31 - 1


class ProbeConfig(NamedTuple):
    """Settings that determine how many cells to probe when the caller gives no explicit count.

    If ``VectorIndex.calibrate`` has measured a collection at the query's ``k`` or higher, the search uses the
    smallest probe count that reached ``recall``. Otherwise it probes the fraction ``share`` of the cells, at
    least ``least_cells``, and adds cells until they hold ``records_per_hit`` records per requested hit.
    """

    recall: float = 0.97
    share: float = 0.25
    least_cells: int = 8
    records_per_hit: int = 10


class VectorIndex(KeyedTable):
    """An index that stores the centroids and cell-assigned records of a few collections in one folder.

    Records and queries need a ``collection_name`` and a packed or unpacked vector. ``KeyedTable`` writes
    insert, reassign and delete records without updating the centroids.

    For large collections, centroids used only for query routing are trained on a sample of about
    ``most_examples`` records. All records are still indexed.
    """

    def __init__(self, folder: Folder, most_examples: int = MAX_TRAINING_EXAMPLES):
        super().__init__(folder / "records", RECORD_KEY)
        self._folder = folder
        self._most_examples = most_examples
        self._centre_table = OutputTable(folder / "centres")

    @property
    def is_learned(self) -> bool:
        return self._centre_table.exists

    @cached_property
    def centres(self) -> Centroids:
        return Centroids(self._centre_table.read())

    def learn(
        self, records: DataFrame, keep_records: bool = True, step: Step | None = None
    ) -> None:
        """Train centroids on all records and store them. With ``keep_records``, also index the records."""
        if self.is_learned:
            raise FileExistsError(f"{self._centre_table.folder} already holds centres.")
        self._learn(records, keep_records, step)

    def mirror(self, records: DataFrame, keep_centres: bool = True) -> None:
        """Sync the index to exactly these records, which need an ``embedding``. The first call trains the index.

        Later calls write only inserted, updated and deleted records. If there are any and ``keep_centres``
        is false, the index is retrained on all records, so that every centroid is the mean of its cell.
        """
        records = _filter_nonzero_vectors(records).withColumn(
            "fingerprint", xxhash64("embedding")
        )
        if not self.is_learned or not (keep_centres or self._is_as_learned):
            self._learn(records, from_sample=keep_centres)
            return
        stored = self.rows("fingerprint").withColumnRenamed("fingerprint", "stored")
        diff = records.join(stored, RECORD_KEY, "full").filter(
            "fingerprint IS DISTINCT FROM stored"
        )
        with scratch_scope():
            changes = materialized(
                diff.withColumn("deleted", isnull("fingerprint")).drop("stored")
            )
            if changes.isEmpty():
                return
            if keep_centres:
                self.put(changes)
                self.tidy()
            else:
                self._learn(records)

    def follow(self, collection: Collection) -> None:
        """Index a collection with its payloads, using a full load at first and incremental updates afterwards."""
        step = Step("collection", collection.table.version)
        name = lit(collection.settings.name)
        columns = [*PAYLOAD, "vector", "norm"]
        indexed_version = max(
            table.last_step(step.writer) for table in (self.table, self._centre_table)
        )
        if not self.is_learned:
            self._learn(
                collection.rows(*columns).withColumn("collection_name", name),
                step=step,
                from_sample=True,
            )
        elif indexed_version < step.number:
            self.put(
                collection.changed_since(indexed_version, *columns).withColumn(
                    "collection_name", name
                ),
                step,
            )
            self.tidy()

    def members(self, *columns: str) -> DataFrame:
        """Return the indexed records with their ``cell``, excluding zero vectors, which have no direction or cell."""
        return self.rows("cell", *columns).filter(isnotnull("cell"))

    def search(
        self,
        queries: DataFrame,
        k: int | Column,
        probes: int | Column | ProbeConfig = ProbeConfig(),
        query_key: Sequence[str] = ("question_id",),
        fill_up: bool = True,
        columns: Sequence[str] = (),
    ) -> DataFrame:
        """Return the top ``k`` records in each query's nearest cells with ``columns``, ranked as in exact search.

        Only the probed cells are read. ``probes`` is a cell count, a column of ``queries``, or a ``ProbeConfig``.
        With ``fill_up``, more cells are probed when the nearest ones hold fewer than ``k`` records.
        """
        min_candidates = k
        if isinstance(probes, ProbeConfig):
            probes, min_candidates = self._probes_and_covering(probes, lit(k))
        centroids = self._with_current_sizes() if fill_up else self.centres
        queries = vectors.pack(queries)
        routes = centroids.route(
            queries, query_key, probes, min_candidates if fill_up else 0
        )
        records = self.members("vector", *columns)
        return nearest(
            queries, records, k, query_key=query_key, within=CELL_KEY, routes=routes
        )

    def exact_search(
        self,
        queries: DataFrame,
        k: int | Column,
        query_key: Sequence[str] = ("question_id",),
    ) -> DataFrame:
        """Return the exact top ``k`` records in each query's collection, with their cells."""
        return nearest(
            queries,
            self.members("vector"),
            k,
            query_key=query_key,
            within=["collection_name"],
        )

    def calibrate(self, questions: DataFrame, k: int) -> DataFrame:
        """Measure recall by probe count on all questions, and save the curve for searches with the current centroids.

        Runs an exact search and uses the rank of each hit's cell as the probe count needed to find it. Returns
        ``recall`` at ``k`` and top-1 recall for each collection and each value of ``probes`` that adds a hit.
        Both must meet the recall target, since a match on a rare word can lie far from the other hits.
        """
        with scratch_scope():
            questions = materialized(vectors.pack(questions))
            # Weight questions equally regardless of hit count. Integer weights make the sum order-independent.
            weight = ceil(
                1_000_000 / F.count("*").over(Window.partitionBy("question_id"))
            )
            true_hits = self.exact_search(questions, k).withColumn("weight", weight)
            ranks = true_hits.join(
                self.centres.route(questions, ["question_id"], _ALL_CELLS),
                ["question_id", "cell"],
            )
            gains = ranks.groupBy(
                "collection_name", col("cell_rank").alias("probes")
            ).agg(
                F.sum("weight").alias("recall"),
                count_if(col("hit_rank") == 1).alias("best_hit_recall"),
            )
            window = Window.partitionBy("collection_name")
            recalls = [
                (
                    F.sum(metric).over(window.orderBy("probes"))
                    / F.sum(metric).over(window)
                ).alias(metric)
                for metric in ("recall", "best_hit_recall")
            ]
            return write_report(
                self._curve,
                gains.select("collection_name", lit(k).alias("k"), "probes", *recalls),
            )

    def recall_curve(
        self, questions: DataFrame, probe_counts: Sequence[int], k: int
    ) -> DataFrame:
        """Compute mean recall at ``k`` and the mean fraction of records scanned, per collection and probe count.

        Runs a search for every probe count, including 0, which means all cells. A hit is correct if it
        scores at least as high as the last hit of the exact search.
        """
        key = ["question_id", "probes"]
        probes = when(col("probes") > 0, col("probes")).otherwise(_ALL_CELLS)
        questions = materialized(
            vectors.pack(
                questions.select("question_id", "collection_name", "embedding")
            )
        )
        trials = questions.withColumn("probes", explode(lit(sorted(set(probe_counts)))))

        exact = self.exact_search(questions, k).groupBy("question_id")
        exact = exact.agg(F.min("score").alias("bar"), F.count("*").alias("exact_hits"))
        approximate = self.search(trials, k, probes, key, fill_up=False).groupBy(key)
        approximate = approximate.agg(collect_list("score").alias("scores"))

        sizes = self.members().groupBy(CELL_KEY).agg(F.count("*").alias("size"))
        sizes = sizes.withColumn(
            "total", F.sum("size").over(Window.partitionBy("collection_name"))
        )
        scanned = salted_join(
            self.centres.route(trials, key, probes), sizes, CELL_KEY, spread_by=key
        ).groupBy(key)
        scanned = scanned.agg(
            F.sum("size").alias("scanned"), F.max("total").alias("total")
        )

        num_correct = array_size(F.filter("scores", lambda score: score >= col("bar")))
        return (
            trials.select(*key, "collection_name")
            .join(exact, "question_id")
            .join(approximate, key, "left")
            .join(scanned, key, "left")
            .groupBy("collection_name", "probes")
            .agg(
                F.count("*").alias("questions"),
                (F.sum(num_correct) / F.sum("exact_hits")).alias("recall"),
                (F.sum("scanned") / (F.count("*") * F.max("total"))).alias(
                    "scanned_share"
                ),
            )
            .fillna(0.0, ["recall", "scanned_share"])
        )

    @property
    def _curve(self) -> Folder:
        return self._folder / f"recall-of-centres-{self._centre_table.version}"

    @property
    def _is_as_learned(self) -> bool:
        (metadata,) = self._centre_table.writes.values()
        return metadata["counted_at"] == self.table.version

    def _learn(
        self,
        records: DataFrame,
        keep_records: bool = True,
        step: Step | None = None,
        from_sample: bool = False,
    ) -> None:
        with scratch_scope():
            points = vectors.pack(_filter_nonzero_vectors(records))
            if from_sample:
                materialized_points = (
                    materialized(points) if "embedding" in records.columns else points
                )
                members, centroids, is_sampled = fit_cells_from_sample(
                    materialized_points, self._most_examples
                )
            else:
                members, centroids, is_sampled = fit_cells(points)
            if self.is_learned:
                # Clear the old centroids first, so an interrupted run retrains instead of pairing them with new cells.
                self._centre_table.commit({})
            if keep_records:
                self.load(members)
            counts_version = (
                self.table.version if keep_records and not is_sampled else None
            )
            self._centre_table.replace(
                centroids.frame, step, {"counted_at": counts_version}
            )
        vars(self).pop("centres", None)

    def _probes_and_covering(
        self, config: ProbeConfig, k: Column
    ) -> tuple[Column, Column]:
        calibration = {}
        if is_report(self._curve):
            meeting_target = read_report(self._curve).filter(
                least("recall", "best_hit_recall") >= config.recall
            )
            # Safe to collect: there is only one row per collection.
            min_probes = (
                meeting_target.groupBy("collection_name", "k")
                .agg(F.min("probes"))
                .collect()
            )
            calibration = {
                name: when(k <= calibrated_k, probes)
                for name, calibrated_k, probes in min_probes
            }
        probe_counts = {
            name: math.ceil(config.share * count)
            for name, count in self.centres.cell_counts().items()
        }
        default_probes = greatest(
            lookup("collection_name", probe_counts), lit(config.least_cells)
        )
        tuned_probes = lookup("collection_name", calibration)
        min_candidates = least(
            k.cast("bigint") * config.records_per_hit, lit(_ALL_CELLS)
        )
        return coalesce(tuned_probes, default_probes), when(
            tuned_probes.isNull(), min_candidates
        ).otherwise(k)

    def _with_current_sizes(self) -> Centroids:
        """Return the centroids, recomputing their member counts if records have changed since training."""
        if self._is_as_learned:
            return self.centres
        sizes = self.members().groupBy(CELL_KEY).agg(F.count("*").alias("members"))
        return Centroids(
            self._centre_table.read().drop("members").join(sizes, CELL_KEY)
        )

    def _completed(self, versions: DataFrame) -> DataFrame:
        if "cell" in versions.columns:
            return versions
        return self.centres.assign(
            vectors.pack(versions), ["record_id", "position", "tiebreak"]
        )

    def _arranged(self, versions: DataFrame) -> DataFrame:
        # Rebalancing keeps each cell in one file but splits oversized cells. File statistics then let
        # a search skip the cells that it doesn't probe.
        return versions.hint("rebalance", *CELL_KEY).sortWithinPartitions(CELL_KEY)


def _filter_nonzero_vectors(records: DataFrame) -> DataFrame:
    return records.filter(
        col("norm") > 0 if "vector" in records.columns else ~vectors.all_zero()
    )
