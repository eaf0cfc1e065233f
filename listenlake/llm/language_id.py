"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and each bit of the code has a logistic classifier over hashed byte n-grams. A text
is assigned the language with the nearest codeword under loss-weighted decoding (Escalera, Pujol and Radeva, 2010),
which weights each bit's loss by that classifier's accuracy on that language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit, pmod, xxhash64

from listenlake.llm.common.frames import (
    stored,
    restore_input_columns,
    to_utf8_bytes,
    wrapped,
)
from listenlake.llm.common.tasks import map_groups, map_values
from listenlake.operators.ordering import top_k_per_group
from listenlake.session import transient_steps

UNDETERMINED = "und"

_MAX_LANGUAGES = 1024
_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 18
_BYTES_AT_ONCE = 2**20

# The sample is split into bags that are trained in parallel, and the resulting weights are averaged.
_ROWS_PER_BAG = 2000
_EPOCHS = 4
_LEARNING_RATE = 0.5

# Map ASCII digits, punctuation and control characters to spaces, since they carry little language signal.
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. `code` and `reliability` have shape (languages, bits); `weights` is (features, bits)."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def predict(self, content: bytes) -> tuple[str, float, float]:
        """Return the predicted language of a UTF-8 text, its probability, and its lead over the runner-up."""
        if not self.languages or not any(
            map(str.isalpha, content.decode(errors="replace"))
        ):
            return UNDETERMINED, 0.0, 0.0
        features, values = extract_ngram_features(content)
        return self.decode(values @ self.weights[features])

    def decode(self, margins: np.ndarray) -> tuple[str, float, float]:
        """Decode the bit classifiers' margins into (language, probability, lead). Ties go to the first language."""
        distances = (self.reliability * np.logaddexp(0, -self.code * margins)).sum(
            axis=1
        )
        # Two codewords differ in about half their bits, so twice the gap in distance is those bits' mean log odds.
        odds = np.exp(2 * (distances.min() - distances))
        second_prob, top_prob = np.sort(np.append(odds / odds.sum(), 0))[-2:]
        return (
            self.languages[distances.argmin()],
            float(top_prob),
            float(top_prob - second_prob),
        )


def fit_language_model(
    labelled_df: DataFrame,
    *,
    sample_rows: int = 12_000,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit a model on at most `sample_rows` untruncated texts, sampled by hash with an equal quota per language.

    Rows with a null label or no letters are ignored, and texts are deduplicated. If no training data remains, the
    model has no languages. Raises `ValueError` if the number of distinct labels exceeds 1,024 or `sample_rows`.
    """
    label = col(label_column).cast("string")
    valid_df = labelled_df.filter(label.isNotNull() & col(text_column).rlike(r"\p{L}"))
    examples = valid_df.select(
        label.alias("label"), to_utf8_bytes(text_column).alias("content")
    )
    label_counts = dict(
        examples.groupBy("label").count().limit(_MAX_LANGUAGES + 1).collect()
    )
    if len(label_counts) > min(_MAX_LANGUAGES, sample_rows):
        raise ValueError(f"{label_column} has too many different values to learn")
    languages = sorted(label_counts)
    code = build_codewords(len(label_counts))
    weights = np.zeros((2**_FEATURE_BITS, code.shape[1]), np.float32)
    n_correct = np.ones(code.shape)
    n_examples = 0
    if len(languages) > 1:
        schema = "bag long, size long, features array<int>, weights array<float>, hits array<double>"
        with transient_steps():
            sample = _sample_into_bags(examples, label_counts, sample_rows)
            bags = (
                stored(
                    map_groups(
                        sample, ["bag"], partial(_train, languages, code), schema
                    )
                )
                .toArrow()
                .sort_by("bag")
            )
        for _, bag_size, features, bag_weights, bag_correct in zip(
            *[column.to_numpy() for column in bags.columns]
        ):
            weights[features] += bag_size * bag_weights.reshape(len(features), -1)
            n_correct += bag_correct.reshape(code.shape)
            n_examples += int(bag_size)
    return LanguageModel(
        languages,
        code,
        weights / max(n_examples, 1),
        n_correct / n_correct.sum(axis=1, keepdims=True),
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    *,
    min_lead: float = 0.1,
    text_column: str = "text",
) -> DataFrame:
    """Add the predicted language `lang_pred`, its probability `score`, and an `ambiguous` flag.

    A prediction is ambiguous if it leads the runner-up by less than `min_lead`. Predictions use the full text and
    no other columns. Texts that are null or contain no letters are labelled `und` with score 0 and flagged as
    ambiguous, as is every text if the model has no languages. No shuffle is needed.
    """
    prediction = map_values(
        model.predict,
        "struct<language: string, score: double, lead: double>",
        to_utf8_bytes(text_column),
    )
    return restore_input_columns(
        wrapped(documents, guess=prediction),
        lang_pred=col("guess.language"),
        score=col("guess.score"),
        ambiguous=(col("guess.lead") < min_lead) | (col("guess.score") == 0),
    )


def build_codewords(languages: int) -> np.ndarray:
    """Build a +1/-1 codeword per language: an exhaustive code for up to six languages, else the best random code."""
    if languages <= 6:
        splits = np.arange(1, max(2, 2**languages // 2))
        return (splits >> np.arange(languages)[:, None] & 1) * 2 - 1
    balanced_code = np.tile(
        np.resize([1, -1], languages)[:, None], 6 * languages.bit_length()
    )
    rng = np.random.default_rng(0)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(32))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(languages, 1)].max(),
    )


def extract_ngram_features(content: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse unit vector of hashed n-gram indices and the square roots of their relative frequencies."""
    letters = content.decode(errors="replace").lower().encode().translate(_LETTERS_ONLY)
    text = np.frombuffer(b" " + letters + b" ", np.uint8)
    text = text[np.append(True, (text[1:] != 32) | (text[:-1] != 32))]
    features, counts = _count_ngrams(text, 0)
    for start in range(_BYTES_AT_ONCE, len(text), _BYTES_AT_ONCE):
        totals = np.bincount(
            *map(np.append, (features, counts), _count_ngrams(text, start))
        )
        features = np.flatnonzero(totals)
        counts = totals[totals > 0]
    return features.astype(np.int32), np.sqrt(counts / counts.sum(), dtype=np.float32)


def _count_ngrams(text: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and count the n-grams that begin in the chunk at offset `start`."""
    chunk = text[start : start + _BYTES_AT_ONCE + _MAX_NGRAM_LENGTH - 1].astype(
        np.uint32
    )
    ngrams = [chunk]
    for offset in range(1, _MAX_NGRAM_LENGTH):
        ngrams.append(ngrams[-1][:-1] << 8 | chunk[offset:])
    # 2^32 divided by the golden ratio, the standard constant for multiplicative hashing.
    hashes = np.concatenate([ngram[:_BYTES_AT_ONCE] for ngram in ngrams]) * np.uint32(
        0x9E3779B1
    )
    return np.unique(hashes >> (32 - _FEATURE_BITS), return_counts=True)


def _sample_into_bags(
    examples: DataFrame, label_counts: dict[str, int], sample_rows: int
) -> DataFrame:
    quota = sample_rows // len(label_counts)
    n_bags = -(
        -sum(min(count, quota) for count in label_counts.values()) // _ROWS_PER_BAG
    )
    label_count = create_map(
        *[lit(value) for entry in label_counts.items() for value in entry]
    )[col("label")]
    hashed = examples.withColumn("draw", pmod(xxhash64("content"), label_count))
    # Filter before the shuffle to drop texts whose `draw` is too high for them to be sampled.
    candidates = hashed.filter(col("draw") < 2 * quota + 32).distinct()
    sample = top_k_per_group(candidates, "label", quota, col("draw"), col("content"))
    return sample.select((col("position") % n_bags).alias("bag"), "label", "content")


def _train(
    languages: list[str], code: np.ndarray, bags: Iterator[list]
) -> Iterator[tuple]:
    """Fit all bit classifiers on each bag with AdaGrad, and count their correct predictions per language."""
    for bag in bags:
        examples = [
            (languages.index(row.label), *extract_ngram_features(row.content))
            for row in sorted(bag)
        ]
        weights = np.zeros((2**_FEATURE_BITS, code.shape[1]), np.float32)
        squared_grad_sum = np.full_like(weights, 1e-4)
        rng = np.random.default_rng(0)
        for _ in range(_EPOCHS):
            for language, features, values in map(
                examples.__getitem__, rng.permutation(len(examples))
            ):
                errors = (code[language] - np.tanh(values @ weights[features] / 2)) / 2
                gradient = np.outer(values, errors.astype(np.float32))
                squared_grad_sum[features] += gradient**2
                weights[features] += (
                    _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum[features])
                )
        n_correct = np.zeros(code.shape)
        for language, features, values in examples:
            n_correct[language] += code[language] * (values @ weights[features]) > 0
        active_features = np.flatnonzero(weights.any(axis=1)).astype(np.int32)
        yield bag[0].bag, len(bag), active_features, weights[
            active_features
        ].ravel(), n_correct.ravel()
