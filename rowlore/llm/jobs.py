"""Jobs that run the operators on the tables of a data directory, using the corpus build settings.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality) and
``embeddings`` (vec_id, embedding), each as ``NAME.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length, sha2

from rowlore.llm import (
    bit_search,
    boilerplate,
    bpe,
    language,
    near_duplicates,
    packing,
    quality,
    segment_search,
    sharding,
)
from rowlore.llm.vocabulary import load_vocabulary
from rowlore.operators.sizing import repartition_across_cores
from rowlore.session import tune_session
from rowlore.sources.files import materialized
from rowlore.sources.inputs import read_table

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20
NUM_SHARDS = 24
RECORD_HEADER_BYTES = 8


def approximate_neighbours(spark: SparkSession, data: str) -> DataFrame:
    """Find the approximate top 20 inner-product neighbours of every twentieth vector, using one-bit codes."""
    vectors = read_table(spark, data, "embeddings")
    return bit_search.search(
        bit_search.build_index(vectors), _queries(vectors), NUM_NEIGHBOURS
    )


def exact_neighbours(spark: SparkSession, data: str) -> DataFrame:
    """Find the exact top 20 inner-product neighbours of every twentieth vector, after quantizing to steps of 1/64."""
    vectors = read_table(spark, data, "embeddings").withColumn(
        "embedding", segment_search.quantize("embedding")
    )
    return segment_search.search(vectors, _queries(vectors), NUM_NEIGHBOURS)


def document_languages(spark: SparkSession, data: str) -> DataFrame:
    """Predict each document's language. A quarter are ``held_out`` from training to measure accuracy."""
    held_out = _fold(4) == 2
    model = language.train(read_table(spark, data, "documents").filter(~held_out))
    predictions = language.identify(read_documents(spark, data), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def quality_scores(spark: SparkSession, data: str) -> DataFrame:
    """Predict each document's probability of being high quality. A fifth are ``held_out`` to measure accuracy."""
    documents = read_documents(spark, data)
    held_out = _fold(5) == 0
    model = quality.train(
        documents, read_table(spark, data, "labels").filter(~held_out)
    )
    return quality.classify(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def near_duplicate_groups(spark: SparkSession, data: str) -> DataFrame:
    """Group near-duplicate documents and flag the one to keep in each group."""
    return near_duplicates.find_groups(read_documents(spark, data))


def texts_without_boilerplate(spark: SparkSession, data: str) -> DataFrame:
    """Remove lines shared by ten or more sources from each document's text."""
    cleaned = boilerplate.remove_boilerplate(read_documents(spark, data))
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")


def document_shards(spark: SparkSession, data: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards, and report its stored size and checksum.

    The balancing invariant (``law``) is ``rows``: shard row counts differ by at most one. Assignment also depends
    on load, so the key alone doesn't determine the shard after scaling out, and ``grown_shard`` is null.
    """
    tune_session(spark)
    content = coalesce(col("text").cast("binary"), lit(b""))
    size = octet_length(content).cast("bigint") + RECORD_HEADER_BYTES
    documents = read_table(spark, data, "documents")
    records = materialized(
        documents.select(
            "doc_id", size.alias("size"), crc32(content).alias("text_crc32")
        )
    )
    sharded = sharding.assign_shards(records, NUM_SHARDS, ties=["size", "text_crc32"])
    return sharded.select(
        *records.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard")
    )


def token_digests(
    spark: SparkSession, data: str, tokenizer: str = TOKENIZER
) -> DataFrame:
    """Compute each document's token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = load_vocabulary(tokenizer)
    encoded = bpe.encode(read_documents(spark, data), vocabulary, packed=True)
    return bpe.decode(encoded.select("doc_id", "token_ids"), vocabulary).select(
        "doc_id",
        (octet_length("token_ids") / bpe.PACKED_ID_BYTES)
        .cast("bigint")
        .alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data: str, tokenizer: str = TOKENIZER
) -> DataFrame:
    """Return the position of each document chunk in packed sequences of 2,048 tokens."""
    return build_sequence_layout(read_documents(spark, data), tokenizer)


def build_sequence_layout(
    documents: DataFrame, tokenizer: str = TOKENIZER
) -> DataFrame:
    """Tokenize, chunk and pack documents, replacing each chunk's token ids with a checksum."""
    encoded = bpe.encode(
        documents.select("doc_id", "text"), load_vocabulary(tokenizer), packed=True
    )
    chunks = packing.chunk_documents(encoded, SEQUENCE_TOKENS, end_id=END_OF_DOCUMENT)
    return packing.pack(
        chunks.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids"),
        SEQUENCE_TOKENS,
    )


def read_documents(spark: SparkSession, data: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is too small to use all cores."""
    tune_session(spark)
    return repartition_across_cores(
        read_table(spark, data, "documents"), bytes_per_task=2**20
    )


def _queries(vectors: DataFrame) -> DataFrame:
    return vectors.filter(col("vec_id") % QUERY_STRIDE == 0)


def _fold(num_folds: int) -> Column:
    """Assign a fold by hashing ``doc_id``. Documents with a null id get no fold and are excluded from training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
