"""Language identification by error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and each bit splits the languages in two. A binary naive Bayes classifier over
hashed character n-grams predicts each bit. Decoding to the nearest codeword tolerates a few bit errors. The
distance is loss-weighted (Escalera, Pujol and Radeva, 2008): for each language, a bit is weighted by its
classifier's training accuracy on that language.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, xxhash64

from rowlore.functions.columns import hash_bucket, lookup
from rowlore.llm.arrays import to_binary_array, to_list_array, sigmoid
from rowlore.llm.frames import prepare_session, make_text_udf, with_struct_fields
from rowlore.operators.sizing import collect_if_within_limit
from rowlore.sources.files import materialized, scratch_scope

UNDETERMINED = "und"

_MAX_LANGUAGES = 256
_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 17
_BUCKETS = 2**_BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARS_PER_CHUNK = 2**15
_RANDOM_CODE_BITS = 47
# Weight of the mean over all languages when smoothing each language's n-gram distribution.
_SMOOTHING = 0.05
# Clip logits so that a single overconfident bit can't dominate the distance.
_MAX_LOGIT = 8.0


@dataclass(frozen=True)
class LanguageIdModel:
    """A trained language identification model, at most 25 MB regardless of the training data.

    Attributes:
        codewords: +1 or -1 per language and bit.
        weights: per n-gram bucket, the log odds for each bit, followed by a 1 if it was seen in training.
        calibration: per bit, the two coefficients that convert a text's summed weights to a logit.
        reliability: per language and bit, the weight of that bit's loss. Each row sums to 1.
    """

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    calibration: np.ndarray
    reliability: np.ndarray

    def distances(self, logits: np.ndarray) -> np.ndarray:
        """Return the weighted logistic loss between each row of bit logits and each codeword."""
        logits = logits.clip(-_MAX_LOGIT, _MAX_LOGIT)
        losses = np.hstack([np.logaddexp(0, -logits), np.logaddexp(0, logits)])
        weights = np.hstack(
            [
                self.reliability * (self.codewords > 0),
                self.reliability * (self.codewords < 0),
            ]
        )
        return np.einsum("tb,lb->tl", losses, weights)


def train(
    labelled: DataFrame,
    *,
    text: str = "text",
    language: str = "lang",
    max_examples: int = 2000,
) -> LanguageIdModel:
    """Train a model on full, deduplicated texts. Rows with a null language or no letters are ignored.

    Args:
        max_examples: the maximum number of training texts per language. Each language's texts are hashed
            into this many buckets, and one is sampled from each.

    Raises:
        ValueError: if there are more than 256 languages.
    """
    spark = labelled.sparkSession
    prepare_session(spark)
    with scratch_scope():
        languages, examples = _sample_examples(labelled, text, language, max_examples)
        codewords = make_codewords(len(languages))
        weights = _compute_bit_weights(
            _count_ngrams(examples, len(languages)), codewords
        )
        broadcast_weights = spark.sparkContext.broadcast(weights)

        def sum_weights(texts: pa.Array) -> pa.Array:
            sums = _sum_ngram_weights(_decode_texts(texts), broadcast_weights.value)
            return to_list_array(sums.ravel(), sums.shape[1] * np.arange(len(sums) + 1))

        sums = make_text_udf(spark, sum_weights, "array<double>")("text")
        scored = examples.select("number", "draw", sums.alias("sums")).toArrow()
        broadcast_weights.unpersist()

    scored = scored.sort_by([("number", "ascending"), ("draw", "ascending")])
    labels = scored["number"].to_numpy()
    sums = (
        scored["sums"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, weights.shape[1])
    )
    calibration = _calibrate(sums, codewords[labels] > 0)
    num_correct = np.ones(codewords.shape)
    np.add.at(
        num_correct, labels, _compute_logits(sums, calibration) * codewords[labels] > 0
    )
    return LanguageIdModel(
        languages,
        codewords,
        weights,
        calibration,
        num_correct / num_correct.sum(axis=1, keepdims=True),
    )


def identify(
    documents: DataFrame,
    model: LanguageIdModel,
    *,
    text: str = "text",
    min_lead: float = 0.1,
) -> DataFrame:
    """Classify each full text, adding ``lang_pred``, a ``score`` from 0 to 1, and an ``ambiguous`` flag.

    Texts that are null or have no letters get ``und`` with score 0 and aren't ambiguous. The same applies to
    all texts if the model has no languages. Ties between codewords are broken alphabetically by language.

    Args:
        min_lead: the minimum score margin over the second-best language for a prediction to be unambiguous.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def predict_language(texts: pa.Array) -> pa.Array:
        return _identify_batch(_decode_texts(texts), broadcast_model.value, min_lead)

    schema = "lang_pred string, score double, ambiguous boolean"
    return with_struct_fields(
        documents, make_text_udf(documents.sparkSession, predict_language, schema)(text)
    )


def make_codewords(num_languages: int) -> np.ndarray:
    """Build an exhaustive code for a few languages, or pick the best-separated of 200 random codes for many."""
    num_splits = 2 ** max(num_languages - 1, 0) - 1
    if num_splits <= _RANDOM_CODE_BITS:
        return (
            np.arange(1, num_splits + 1) >> np.arange(num_languages)[:, None] & 1
        ) * 2 - 1
    rng = np.random.default_rng(0)
    balanced_code = np.tile(
        np.arange(num_languages)[:, None] % 2 * 2 - 1, _RANDOM_CODE_BITS
    )
    codes = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max()
    )


def _sample_examples(
    labelled: DataFrame, text: str, language: str, max_examples: int
) -> tuple[list[str], DataFrame]:
    """Return the sorted languages and a sample with ``number`` (language index), ``draw`` (text hash) and ``text``."""
    df = labelled.select(
        col(language).cast("string").alias("language"), col(text).alias("text")
    )
    df = df.filter(isnotnull("language") & col("text").rlike(r"\p{L}")).withColumn(
        "draw", xxhash64("text")
    )
    buckets = df.groupBy("language", hash_bucket(max_examples, "draw")).agg(
        F.min("draw").alias("draw")
    )
    sample_keys = materialized(buckets.select("language", "draw"))
    if (
        distinct_languages := collect_if_within_limit(
            sample_keys.select("language").distinct(), _MAX_LANGUAGES
        )
    ) is None:
        raise ValueError(
            f"Column {language} holds more than {_MAX_LANGUAGES} languages."
        )
    languages = sorted(distinct_languages["language"].to_pylist())
    label = lookup("language", {name: i for i, name in enumerate(languages)}).cast(
        "int"
    )
    sample = df.join(broadcast(sample_keys), ["language", "draw"], "left_semi")
    return languages, materialized(
        sample.select(label.alias("number"), "draw", "text").distinct()
    )


def _count_ngrams(examples: DataFrame, num_languages: int) -> np.ndarray:
    """Count occurrences of each n-gram bucket per language, pre-aggregating in each task before the shuffle."""

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((num_languages, _BUCKETS), np.int64)
        for batch in batches:
            for label, text in zip(
                batch["number"].to_pylist(), _decode_texts(batch["text"])
            ):
                for buckets in _iter_ngram_buckets(text):
                    np.add.at(counts[label], buckets, 1)
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": flat_indices, "count": counts.ravel()[flat_indices]}
        )

    partial_counts = examples.select("number", "text").mapInArrow(
        count_partition_ngrams, "cell bigint, count bigint"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(num_languages * _BUCKETS, np.float32)
    counts[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return counts.reshape(num_languages, _BUCKETS)


def _compute_bit_weights(counts: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Compute n-gram log odds per bit, weighting each class's languages equally so frequent ones don't dominate."""
    seen = counts.any(axis=0)
    weights = np.zeros((_BUCKETS, codewords.shape[1] + 1), np.float32)
    weights[seen, -1] = 1
    frequencies = counts[:, seen] / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    frequencies += _SMOOTHING * frequencies.sum(axis=0) / max(len(frequencies), 1)
    for bit, signs in enumerate(codewords.T):
        weights[seen, bit] = np.log(
            frequencies[signs > 0].mean(axis=0) / frequencies[signs < 0].mean(axis=0)
        )
    return weights


def _scale_evidence(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Normalize summed weights by the square root of the n-gram count, since a text's n-grams aren't independent."""
    sqrt_counts = np.sqrt(sums[:, -1:])
    return sums[:, :-1] / np.maximum(sqrt_counts, 1), sqrt_counts


def _compute_logits(sums: np.ndarray, calibration: np.ndarray) -> np.ndarray:
    margins, sqrt_counts = _scale_evidence(sums)
    return margins * calibration[:, 0] + sqrt_counts * calibration[:, 1]


def _calibrate(sums: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Fit each bit's slope and bias by logistic regression, regularized towards naive Bayes by a Gaussian prior."""
    margins, sqrt_counts = _scale_evidence(sums)
    prior = np.array([1.0, 0.0])
    precision = np.array([4.0, 100.0])

    def fit(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
        def loss(coefs: np.ndarray) -> float:
            logits = features @ coefs
            return (
                np.sum(np.logaddexp(0, logits) - labels * logits)
                + precision @ (coefs - prior) ** 2 / 2
            )

        coefs = prior
        for _ in range(12):
            probs = sigmoid(features @ coefs)
            hessian = (features.T * probs * (1 - probs)) @ features + np.diag(precision)
            step = np.linalg.solve(
                hessian, features.T @ (probs - labels) + precision * (coefs - prior)
            )
            coefs = min(
                (
                    coefs - step_size * step
                    for step_size in (0, 1, 1 / 4, 1 / 16, 1 / 128)
                ),
                key=loss,
            )
        return coefs

    fitted = [
        fit(np.column_stack([margin, sqrt_counts]), labels)
        for margin, labels in zip(margins.T, bits.T)
    ]
    return np.array(fitted).reshape(-1, 2)


def _identify_batch(
    texts: list[str], model: LanguageIdModel, min_margin: float
) -> pa.StructArray:
    predictions = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    margins = np.full(len(texts), np.inf)
    valid_indices = [i for i, text in enumerate(texts) if any(map(str.isalpha, text))]
    if model.languages:
        sums = _sum_ngram_weights([texts[i] for i in valid_indices], model.weights)
        distances = model.distances(_compute_logits(sums, model.calibration))
        # Two codewords differ in about half their bits, so twice the difference in distance is those bits' mean logit.
        odds = np.exp(-2 * distances)
        probs = np.sort(
            np.column_stack(
                [np.zeros(len(odds)), odds / odds.sum(axis=1, keepdims=True)]
            )
        )
        predictions[valid_indices] = np.array(model.languages, object)[
            distances.argmin(axis=1)
        ]
        scores[valid_indices], margins[valid_indices] = (
            probs[:, -1],
            probs[:, -1] - probs[:, -2],
        )
    columns = [pa.array(predictions, pa.string()), scores, margins < min_margin]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "ambiguous"])


def _sum_ngram_weights(texts: list[str], weights: np.ndarray) -> np.ndarray:
    sums = np.zeros((len(texts), weights.shape[1]))
    for i, text in enumerate(texts):
        for buckets in _iter_ngram_buckets(text):
            sums[i] += np.einsum("gb->b", weights.take(buckets, axis=0))
    return sums


def _iter_ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Yield a text's n-gram hash buckets in bounded chunks. Runs of non-letters collapse to one separator."""
    letters = _build_case_fold_table().take(
        np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    )
    keep_mask = np.concatenate([[True], (letters[1:] | letters[:-1]) != 0])
    letters = letters[keep_mask] + np.uint32(1)
    for start in range(0, len(letters), _CHARS_PER_CHUNK):
        hashes = np.zeros(min(_CHARS_PER_CHUNK, len(letters)), np.uint32)
        buckets = []
        for offset in range(_MAX_NGRAM_LENGTH):
            next_letters = letters[start + offset : start + offset + _CHARS_PER_CHUNK]
            hashes = (hashes[: len(next_letters)] + next_letters) * _HASH_MULTIPLIER
            buckets.append(hashes >> np.uint32(32 - _BUCKET_BITS))
        yield np.concatenate(buckets)


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a code point lookup that maps letters to lower case, combining marks to themselves and the rest to 0."""
    code_points = np.arange(0x110000, dtype=np.uint32)
    folded = np.where(np.strings.isalpha(code_points.view("U1")), code_points, 0)
    marks = [
        code_point
        for code_point in range(0x10000)
        if unicodedata.category(chr(code_point)).startswith("M")
    ]
    folded[marks] = marks
    uppercase = np.flatnonzero(np.strings.isupper(folded.view("U1")))
    folded[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    return folded


def _decode_texts(texts: pa.Array) -> list[str]:
    return [
        text.decode(errors="replace") for text in to_binary_array(texts).to_pylist()
    ]
