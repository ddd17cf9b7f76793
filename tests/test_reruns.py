"""Tests for rerunning jobs into an existing output folder, after other jobs or after the input has changed."""

from pathlib import Path

import pytest
from rowlore.models.offline import hashing_embedder
from rowlore.plans import capture, catalog, corpus, timings
from rowlore.sources.reports import read_report, replacing, write_report, write_table
from tests.builders import DataFolder
from tests.spies import Notebook, make_spy_embedder
from tests.support import assert_same_rows


def write_products_only_shop(folder: Path, product_names: dict[int, str]) -> str:
    products = [
        {"id": product_id, "name": name} for product_id, name in product_names.items()
    ]
    return (
        DataFolder(folder).add("shop_products", products).with_other_tables_empty().path
    )


@pytest.mark.parametrize(
    "job", [corpus.embed_384, corpus.embed_with_model], ids=lambda job: job.__name__
)
def test_incremental_rerun_matches_fresh_run_and_embeds_only_changed_rows(
    spark, tmp_path, out, job
):
    embed_recorder = Notebook(tmp_path)
    embedder = make_spy_embedder(embed_recorder, 384)
    job(
        spark,
        write_products_only_shop(tmp_path / "old", {1: "Cap", 2: "Shoe", 3: "Belt"}),
        out,
        embedder,
    )
    embed_recorder.take()
    updated_dir = write_products_only_shop(
        tmp_path / "new", {1: "Cap", 2: "Boot", 4: "Scarf"}
    )
    assert_same_rows(
        job(spark, updated_dir, out, embedder), corpus.embed_384(spark, updated_dir)
    )
    assert [text.split("'")[1] for text in embed_recorder.take()] == ["Boot", "Scarf"]
    assert (
        job(spark, updated_dir, out, embedder).count() == 3
        and embed_recorder.take() == []
    )


@pytest.mark.parametrize(
    "job, name, file_format",
    [
        (catalog.stock_levels, "stock", "parquet"),
        (capture.cdc_snapshot, "snapshot", "parquet"),
        (corpus.corpus_union, "corpus", "parquet"),
        (timings.ingest_time_mean, "ingest_means", "csv"),
        (timings.query_time_mean, "query_means", "csv"),
        (timings.timing_compare, "comparison", "csv"),
    ],
)
def test_rerun_does_not_duplicate_report_rows_for_external_readers(
    spark, odd_shop, out, job, name, file_format
):
    counts = [job(spark, odd_shop, out).count() for _ in range(2)]
    assert (
        counts[0]
        == counts[1]
        == spark.read.load(f"{out}/{name}", file_format, header=True).count()
        > 0
    )


def test_replaced_report_is_archived_and_failed_run_changes_nothing(spark, folder, out):
    for count in (1, 2):
        write_report(folder / "numbers", spark.range(count))
    with pytest.raises(InterruptedError), replacing(
        folder / "numbers"
    ) as staging_folder:
        write_table(staging_folder, spark.range(3))
        raise InterruptedError
    (archived_dir,) = Path(out, "_replaced").iterdir()
    assert (
        spark.read.parquet(str(archived_dir)).count(),
        read_report(folder / "numbers").count(),
    ) == (1, 2)
    assert folder.names("*") == ["_replaced", "numbers"]


def test_write_report_does_not_overwrite_unrelated_files(spark, folder, out):
    Path(out, "numbers").mkdir(parents=True)
    Path(out, "numbers", "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        write_report(folder / "numbers", spark.range(1))
    assert Path(out, "numbers", "notes.txt").read_text() == "mine"
