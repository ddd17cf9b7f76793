"""Pipeline that turns raw documents into a training sequence layout.

Each stage takes a SparkSession, the previous stage's output, and the data directory. Every stage except the last
preserves the ``documents`` schema. All stages accept empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from rowlore.llm import boilerplate, jobs, language, near_duplicates, quality
from rowlore.llm.frames import nest_columns, materialize_and_clean_up, unnest_columns
from rowlore.sources.inputs import read_table


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on ``lang`` and drop texts that are null, have no letters or are ambiguous.

    If there are no language labels to train on, keep every text that contains a letter.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    predictions_df = language.identify(nest_columns(docs, text=col("text")), model)
    return predictions_df.filter(
        (col("lang_pred") != language.UNDETERMINED) & ~col("ambiguous")
    ).select("row.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on ``labels`` and drop rejected documents. Keep all if there are no labels."""
    model = quality.train(docs, read_table(spark, sf_dir, "labels"))
    return (
        quality.classify(nest_columns(docs, text=col("text")), model)
        .filter("predicted = 1")
        .select("row.*")
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across sites from all but their first document, and recompute ``n_chars``.

    Documents that contained only boilerplate are dropped.
    """
    nested_df = nest_columns(
        docs, doc_id=col("doc_id"), text=col("text"), source=col("source")
    )
    cleaned_df = boilerplate.remove_boilerplate(nested_df, keep_first=True)
    filtered_df = cleaned_df.filter((col("n_removed") == 0) | col("text").rlike(r"\S"))
    return unnest_columns(
        filtered_df, {"text": col("text"), "n_chars": length("text").cast("bigint")}
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping a single row with the smallest id in each group."""
    return near_duplicates.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return each chunk's position in the packed 2,048-token sequences."""
    return jobs.build_sequence_layout(docs)


STAGES = [
    ("language_id", keep_clear_languages),
    ("quality_classifier", keep_good_quality),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_each_group),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared directory and deleted once the next is written.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return jobs.read_documents(spark, sf_dir)
        *upstream_stages, (_, stage) = stages
        return materialize_and_clean_up(
            lambda: stage(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)
