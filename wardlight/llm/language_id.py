"""Language identification from averaged subword embeddings, with calibrated rejection.

Each text is represented by the mean embedding of its hashed character n-grams and classified with a linear softmax
(Joulin et al., "Bag of Tricks for Efficient Text Classification", 2017). The model is trained by stochastic gradient
descent in a single task, on a sample of bounded size. The model size is also bounded, and it is broadcast for inference.
"""

import sys
import unicodedata
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlight.llm.batches import (
    Texts,
    map_text_batches,
    broadcast_factory,
    broadcast_with_code,
)
from wardlight.llm.columns import with_struct_fields
from wardlight.sources.outputs import read_output, write_table
from wardlight.sources.storage import Location
from wardlight.sources.tables import create_local_df

UNDETERMINED = "und"
MIN_CONFIDENCE = 0.6

_MAX_SUBWORD_LENGTH = 4
_SUBWORD_BATCH_SIZE = 1 << 14
_CALIBRATION_STRIDE = 5
_MODEL_SCHEMA = (
    "languages array<string>, buckets array<bigint>, embeddings array<float>, weights array<float>, dimensions bigint, "
    "bucket_bits bigint, temperature double, half_evidence double, min_familiarity double"
)
_ARRAY_FIELDS = ("buckets", "embeddings", "weights")
_SCALAR_FIELDS = ("bucket_bits", "temperature", "half_evidence", "min_familiarity")
_SUBWORD_BAG_SCHEMA = "struct<subwords array<int>, shares array<float>, size bigint>"


@dataclass(frozen=True)
class Training:
    """Training settings. ``max_documents`` caps the sample size and memory use, and is split evenly across languages."""

    max_documents: int = 3000
    bucket_bits: int = 18
    dimensions: int = 16
    epochs: int = 5
    learning_rate: float = 0.3
    seed: int = 0


class SubwordHasher:
    """Hashes the lowercased character n-grams (n = 1 to 4) of each word. A word boundary counts as a character."""

    def __init__(self, bucket_bits: int) -> None:
        self.bucket_bits = bucket_bits
        self._folded = np.zeros(sys.maxunicode + 1, np.uint32)
        for code_point in range(len(self._folded)):
            if unicodedata.category(chr(code_point))[0] in "LM":
                self._folded[code_point] = ord(chr(code_point).lower()[0])

    def of(self, text: str) -> np.ndarray:
        """Return the hash bucket of every subword, including duplicates. Empty if the text has no letters."""
        if not any(map(str.isalpha, text)):
            return np.zeros(0, np.uint32)
        code_points = self._folded.take(
            np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
        )
        is_letter = code_points > 0
        multiplier = np.uint32(0x9E3779B1)
        hashes = code_points * multiplier
        ngram_hashes = [hashes[is_letter]]
        within_word = is_letter[1:] | is_letter[:-1]
        for length in range(2, _MAX_SUBWORD_LENGTH + 1):
            hashes = (
                (hashes ^ hashes >> 15)[:-1]
                + code_points[length - 1 :]
                + np.uint32(length << 21)
            ) * multiplier
            ngram_hashes.append(hashes[within_word])
            within_word = within_word[:-1] & is_letter[length - 1 : -1]
        return np.concatenate(ngram_hashes) >> 32 - self.bucket_bits

    def bag(self, text: str) -> dict[str, object]:
        """Return the text's distinct buckets, their relative frequencies, and its total subword count."""
        subwords, counts = np.unique(self.of(text), return_counts=True)
        size = counts.sum()
        return {
            "subwords": subwords.astype(np.int32),
            "shares": np.float32(counts / size),
            "size": size,
        }


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. ``embeddings`` has one row for each of the ``buckets`` seen in training."""

    languages: Sequence[str]
    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bucket_bits: int
    temperature: float = 1.0
    # Subword count at which the logits are halved, so that shorter texts get lower confidence.
    half_evidence: float = 0.0
    # Minimum fraction of subwords seen in training. Texts below it are assumed to be in an unknown language.
    min_familiarity: float = 0.0

    @cached_property
    def subwords(self) -> SubwordHasher:
        return SubwordHasher(self.bucket_bits)

    @cached_property
    def by_bucket(self) -> np.ndarray:
        """Embedding lookup table by bucket. Rows seen in training have a trailing 1; all other rows are zeros."""
        table = np.zeros((1 << self.bucket_bits, len(self.weights) + 1), np.float32)
        table[self.buckets, :-1], table[self.buckets, -1] = self.embeddings, 1
        return table

    def to_table(self) -> pa.Table:
        """Serialise the model to a single-row Arrow table."""
        return pa.table(
            {
                "languages": pa.array([self.languages], pa.list_(pa.string())),
                **{name: [getattr(self, name).ravel()] for name in _ARRAY_FIELDS},
                "dimensions": [len(self.weights)],
                **{name: [getattr(self, name)] for name in _SCALAR_FIELDS},
            }
        )

    @classmethod
    def from_table(cls, table: pa.Table) -> "LanguageModel":
        """Deserialise a model from the output of ``to_table``."""
        languages = table["languages"][0].as_py()
        dimensions = table["dimensions"][0].as_py()
        buckets, embeddings, weights = (
            table[name][0].values.to_numpy() for name in _ARRAY_FIELDS
        )
        matrices = embeddings.reshape(len(buckets), dimensions), weights.reshape(
            dimensions, len(languages)
        )
        return cls(
            languages,
            buckets,
            *matrices,
            **{name: table[name][0].as_py() for name in _SCALAR_FIELDS},
        )

    def probabilities(self, means: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return calibrated language probabilities, given each text's mean embedding and subword count."""
        length_factor = sizes / np.maximum(sizes + self.half_evidence, 1)
        return _softmax(
            means[:, :-1] @ self.weights * (length_factor / self.temperature)[:, None]
        )

    def predict(
        self, texts: Sequence[str], min_confidence: float = MIN_CONFIDENCE
    ) -> dict[str, np.ndarray]:
        """Compute the output columns of ``identify_language`` for a batch of texts."""
        means = np.zeros((len(texts), self.by_bucket.shape[1]))
        sizes = np.zeros(len(texts))
        ones = np.ones(_SUBWORD_BATCH_SIZE, np.float32)
        for row, text in enumerate(texts):
            subwords = self.subwords.of(text)
            sizes[row] = len(subwords)
            for start in range(0, len(subwords), _SUBWORD_BATCH_SIZE):
                vectors = self.by_bucket.take(
                    subwords[start : start + _SUBWORD_BATCH_SIZE], axis=0
                )
                means[row] += ones[: len(vectors)] @ vectors / len(subwords)

        if not self.languages:
            return {
                "lang_pred": np.full(len(texts), UNDETERMINED),
                "score": 0 * sizes,
                "rejected": sizes == 0,
            }
        probabilities = self.probabilities(means, sizes)
        scores = np.where(sizes > 0, probabilities.max(axis=1).round(6), 0)
        return {
            "lang_pred": np.where(
                sizes > 0,
                np.array(self.languages)[probabilities.argmax(axis=1)],
                UNDETERMINED,
            ),
            "score": scores,
            "rejected": (sizes == 0)
            | (scores < min_confidence)
            | (means[:, -1] < self.min_familiarity),
        }


@dataclass(frozen=True)
class _Example:
    subwords: np.ndarray
    shares: np.ndarray
    size: int
    language: str
    calibrates: bool

    @classmethod
    def of(cls, row: pa.StructScalar) -> "_Example":
        size, language, sample_rank = (
            row[name].as_py() for name in ("size", "lang", "turn")
        )
        subwords, frequencies = (
            row[name].values.to_numpy() for name in ("subwords", "shares")
        )
        return cls(
            subwords,
            frequencies,
            size,
            language,
            sample_rank % _CALIBRATION_STRIDE == 0,
        )


def train_language_model(
    labelled_df: DataFrame, config: Training = Training()
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``config.max_documents`` rows, sampled by a hash of the text.

    Each row yields two examples, its full text and an excerpt of a few words, so the model also handles short texts.
    Every fifth row is held out for calibration. Rows with no language or no letters are ignored, and duplicates count
    once. If no rows remain, the model has no languages.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [
            _Example.of(row) for batch in batches for row in batch.to_struct_array()
        ]
        model = _fit_sgd(
            [example for example in examples if not example.calibrates], config
        )
        yield from _calibrate(
            model, [example for example in examples if example.calibrates]
        ).to_table().to_batches()

    examples_df = (
        _build_examples(labelled_df, config)
        .repartition(1)
        .sortWithinPartitions("lang", "turn", "size")
    )
    model_table = examples_df.mapInArrow(fit, _MODEL_SCHEMA).toArrow()
    return (
        LanguageModel.from_table(model_table)
        if model_table.num_rows
        else _fit_sgd([], config)
    )


def identify_language(
    docs_df: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and ``rejected``, based only on the full ``text``.

    A text is rejected if its score is below ``min_confidence`` or too few of its subwords were seen in training. It
    still gets the most likely language, with ties broken alphabetically. Null texts and texts with no letters are
    labelled ``und``, scored 0 and rejected. A model with no languages labels every text ``und`` but rejects only those
    that are null or have no letters. Rows are scored independently, so duplicates get the same result.
    """
    broadcast_model = broadcast_with_code(docs_df.sparkSession, model)

    def predict(texts: Texts) -> dict[str, np.ndarray]:
        return broadcast_model.value.predict(texts.decoded(), min_confidence)

    return with_struct_fields(
        docs_df,
        map_text_batches(predict, "lang_pred string, score double, rejected boolean"),
    )


def save_language_model(model: LanguageModel, folder: Location) -> None:
    """Write the model as a single-row Parquet table."""
    write_table(folder.spark.createDataFrame(model.to_table()), folder)


def load_language_model(folder: Location) -> LanguageModel:
    """Load a model written by ``save_language_model``, so it can be reused on unlabelled corpora."""
    return LanguageModel.from_table(read_output(folder, _MODEL_SCHEMA).toArrow())


def _sample_by_language(labelled_df: DataFrame, config: Training) -> DataFrame:
    """Sample distinct texts up to an equal quota per language, with a 1-based rank per language in ``turn``."""
    labelled_df = labelled_df.select(F.col("lang").cast("string"), "text").filter(
        F.col("lang").isNotNull()
    )
    sample_key = F.pmod(F.xxhash64(F.lit(config.seed), "text"), F.lit(2**53)) / 2**53
    valid_df = labelled_df.filter(F.col("text").rlike(r"\p{L}")).withColumn(
        "draw", sample_key
    )
    counts = (
        valid_df.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .limit(config.max_documents + 1)
        .collect()
    )
    if len(counts) > config.max_documents:
        raise ValueError(
            f"There are more languages than max_documents, which is {config.max_documents}"
        )

    # Pre-filter to about twice the quota so that no task has to sort all the rows of a language.
    quota = config.max_documents // max(len(counts), 1)
    rates = [(language, 2 * quota / count) for language, count in counts]
    rates = F.broadcast(
        create_local_df(labelled_df.sparkSession, rates, "lang string, rate double")
    )
    sampled_df = (
        valid_df.join(rates, "lang").filter(F.col("draw") < F.col("rate")).distinct()
    )
    sample_rank = F.row_number().over(
        Window.partitionBy("lang").orderBy("draw", "text")
    )
    return sampled_df.select("lang", "text", sample_rank.alias("turn")).filter(
        F.col("turn") <= quota
    )


def _build_examples(labelled_df: DataFrame, config: Training) -> DataFrame:
    """Build a bag of subwords for each sampled text and for its excerpt."""
    hasher = broadcast_factory(
        labelled_df.sparkSession, SubwordHasher, config.bucket_bits
    )

    def build_bags(texts: Texts) -> dict[str, list]:
        return {
            "bags": [
                [hasher.value.bag(text), hasher.value.bag(_sample_excerpt(text))]
                for text in texts.decoded()
            ]
        }

    features_df = _sample_by_language(labelled_df, config).withColumn(
        "prepared", map_text_batches(build_bags, f"bags array<{_SUBWORD_BAG_SCHEMA}>")
    )
    return features_df.select("lang", "turn", F.inline("prepared.bags")).filter(
        F.col("size") > 0
    )


def _sample_excerpt(text: str) -> str:
    """Return 1 to 16 consecutive words, chosen deterministically from a hash of the text."""
    words = text.split()
    start, log2_length = divmod(zlib.crc32(text.encode()), 5)
    start %= len(words)
    return " ".join(words[start : start + 2**log2_length])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _fit_sgd(examples: Sequence[_Example], config: Training) -> LanguageModel:
    """Minimise log loss with per-example SGD, decaying the learning rate linearly to 0."""
    languages = sorted({example.language for example in examples})
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((1 << config.bucket_bits, config.dimensions), np.float32)
    seen = np.zeros(len(embeddings), bool)
    weights = np.float32(
        rng.normal(size=(config.dimensions, len(languages)))
        / np.sqrt(config.dimensions)
    )

    order = np.concatenate(
        [rng.permutation(len(examples)) for _ in range(config.epochs)]
    )
    for step, index in enumerate(order):
        example, learning_rate = examples[index], config.learning_rate * (
            1 - step / len(order)
        )
        vectors = embeddings.take(example.subwords, axis=0)
        mean = example.shares @ vectors
        error = _softmax(mean @ weights)
        error[languages.index(example.language)] -= 1
        # Normalise both updates so that the logits of long and short texts change by the same amount.
        step_sizes = example.shares * (
            learning_rate / (example.shares @ example.shares)
        )
        embeddings[example.subwords] = vectors - np.outer(step_sizes, weights @ error)
        weights -= np.outer(mean, error) * (
            learning_rate / (1 + mean @ mean) / config.dimensions
        )
        seen[example.subwords] = True
    return LanguageModel(
        languages, np.flatnonzero(seen), embeddings[seen], weights, config.bucket_bits
    )


def _calibrate(model: LanguageModel, examples: Sequence[_Example]) -> LanguageModel:
    """Grid-search the temperature and short-text discount that minimise log loss on held-out examples."""
    examples = [example for example in examples if example.language in model.languages]
    if not examples:
        return model
    means = np.array(
        [example.shares @ model.by_bucket[example.subwords] for example in examples],
        np.float64,
    )
    sizes = np.array([example.size for example in examples])
    one_hot = np.array(
        [
            [example.language == language for language in model.languages]
            for example in examples
        ]
    )
    # Add-one label smoothing keeps a perfectly classified sample from producing probabilities of 1.
    targets = (one_hot * len(examples) + 1) / (len(examples) + len(model.languages))

    candidates = (
        replace(model, temperature=temperature, half_evidence=float(half_evidence))
        for temperature, half_evidence in product(
            np.geomspace(1 / 16, 16, 33), (0, 4, 16, 32, 64, 128, 256)
        )
    )
    best = max(
        candidates,
        key=lambda candidate: np.sum(
            targets * np.log(candidate.probabilities(means, sizes) + 1e-300)
        ),
    )
    return replace(best, min_familiarity=np.quantile(means[:, -1], 0.05) / 2)
