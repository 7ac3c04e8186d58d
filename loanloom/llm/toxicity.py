"""Compression-based toxicity classification: toxic text compresses better with a dictionary built from toxic text.

Two zstandard dictionaries are trained, one on toxic and one on ordinary documents. Every window of a text is compressed
with both. A window is flagged if the bytes saved by the toxic dictionary over the ordinary one reach a threshold, and
logistic regression maps the flagged windows to a probability. The threshold and weights are calibrated on out-of-fold
documents.

Toxic documents differ from ordinary ones by only a few words. Two design choices preserve that signal:

- The compressor's input is an eight-byte hash of each word and of each prefix of four or more characters, rather than
  raw text. Coincidental matches of a few characters then save nothing, while a shared stem always saves bytes.
- Each dictionary holds the most discriminative stems for its class, whereas zstandard's own trainer selects by frequency.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from loanloom.functions.expressions import aliased_columns
from loanloom.llm.columns import (
    make_chunked_udf,
    to_struct_array,
    to_valid_utf8,
    with_struct_fields,
)
from loanloom.llm.ragged import Ragged, lengths_to_offsets
from loanloom.llm.rolling import mix_bits
from loanloom.llm.words import hash_words
from loanloom.operators.lineage import materialize
from loanloom.operators.relational import union_by_name

_MIN_STEM_LENGTH = 4
_WINDOW_BYTES = 512
# Without compressible padding, zstandard stores the window uncompressed, which would hide small savings.
_WINDOW_PADDING = bytes(48)
_MAX_SAVED_BYTES = 32
# Minimum lift over the other class and minimum log-likelihood ratio for including a stem in a dictionary.
_LEAST_LIFT, _LEAST_EVIDENCE = 8, 10
_STEMS_PER_DICTIONARY = 8192
_NUM_FOLDS = 3
_SKETCH_SIZE = 4
_RIDGE_PENALTY = 0.05


@dataclass(frozen=True)
class CompressionDictionaries:
    """Raw contents of the toxic and ordinary zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def savings(self, texts: pa.Array) -> np.ndarray:
        """Return one row per text, where column `i` counts windows saving at least `i` bytes and column 0 counts all."""
        compress_toxic = _make_compressor(self.toxic)
        compress_ordinary = _make_compressor(self.ordinary)
        stems = _encode_stems(texts)
        counts = np.zeros((len(texts), _MAX_SAVED_BYTES + 1), np.int64)
        for histogram, stem_hashes in zip(
            counts, np.split(stems.values, stems.offsets[1:-1])
        ):
            data = stem_hashes.tobytes()
            windows = (
                data[start : start + _WINDOW_BYTES] + _WINDOW_PADDING
                for start in range(0, len(data), _WINDOW_BYTES)
            )
            saved_bytes = np.fromiter(
                (
                    len(compress_ordinary(window)) - len(compress_toxic(window))
                    for window in windows
                ),
                np.int64,
            )
            histogram += np.bincount(
                saved_bytes.clip(0, _MAX_SAVED_BYTES), minlength=len(histogram)
            )
        return counts[:, ::-1].cumsum(axis=1)[:, ::-1]


@dataclass(frozen=True)
class ToxicityModel:
    """Trained dictionaries, the bytes-saved threshold for flagging a window, and the logistic regression weights."""

    dictionaries: CompressionDictionaries
    threshold: int
    weights: tuple[float, ...]

    def score(self, texts: pa.Array) -> pa.Array:
        savings = self.dictionaries.savings(texts)
        score = _logistic(_build_features(savings, self.threshold) @ self.weights)
        return to_struct_array(
            n_windows=savings[:, 0],
            n_toxic_windows=savings[:, self.threshold],
            score=score,
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 12_000
) -> ToxicityModel:
    """Train on the `text` of documents whose `doc_id` has a `toxic` label of 0 or 1; other labels are ignored.

    Up to `max_examples` documents are sampled by id hash, then near-duplicates are dropped. An id with both labels
    counts as toxic. Without examples of both classes, the model gives all texts about the same score.
    """
    examples = _drop_near_duplicates(
        _sample_training_examples(docs, labels, max_examples)
    )
    *fold_dictionaries, final_dictionaries = _train_dictionaries(examples)

    def compute_holdout_savings(
        fold: int, dictionaries: CompressionDictionaries
    ) -> DataFrame:
        savings_udf = make_chunked_udf(
            lambda texts: pa.array(list(dictionaries.savings(texts))), "array<long>"
        )
        return examples.where(col("fold") == fold).select(
            "toxic", savings_udf(col("text")).alias("savings")
        )

    rows = sorted(
        union_by_name(
            [
                compute_holdout_savings(*fold_args)
                for fold_args in enumerate(fold_dictionaries)
            ]
        ).collect()
    )
    targets = np.array([row.toxic for row in rows], float)
    savings = np.array([row.savings for row in rows], np.int64).reshape(
        -1, _MAX_SAVED_BYTES + 1
    )
    fits = {
        threshold: _fit_logistic_regression(
            _build_features(savings, threshold), targets
        )
        for threshold in range(1, _MAX_SAVED_BYTES + 1)
    }
    threshold = min(fits, key=lambda candidate: fits[candidate][0])
    return ToxicityModel(final_dictionaries, threshold, fits[threshold][1])


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, score_threshold: float = 0.7
) -> DataFrame:
    """Score the full `text`, adding `n_windows`, `n_toxic_windows`, `score` (0 to 1) and `predicted`.

    `predicted` is 1 if the score is at least `score_threshold`. Null or empty text has no windows and gets the
    baseline score. Scores depend only on the text, so identical texts get identical scores.
    """
    score_udf = make_chunked_udf(
        model.score, "n_windows long, n_toxic_windows long, score double"
    )
    return with_struct_fields(docs, score_udf(to_valid_utf8("text"))).withColumn(
        "predicted", (col("score") >= score_threshold).cast("int")
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    labels_by_doc = labels.where("doc_id IS NOT NULL AND int(toxic) IN (0, 1)").groupBy(
        "doc_id"
    )
    sampled_labels = (
        labels_by_doc.agg(*aliased_columns(toxic="max(int(toxic))"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", to_valid_utf8("text").alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    # The sample is small but the next steps are CPU-intensive, so repartition across all cores.
    num_partitions = docs.sparkSession.sparkContext.defaultParallelism
    deduplicated_df = (
        texts.groupBy("doc_id", "toxic")
        .agg(*aliased_columns(text="min(text)"))
        .repartition(num_partitions, "doc_id")
    )
    return materialize(
        deduplicated_df.withColumn("fold", pmod(F.hash("text"), lit(_NUM_FOLDS)))
    )


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates using MinHash; otherwise every word of a heavily duplicated toxic document would look toxic."""
    sketch = make_chunked_udf(_compute_minhash_sketches, "array<long>")(col("text"))
    seen_hashes, duplicate_ids = set(), []
    for doc_id, min_hashes in sorted(examples.select("doc_id", sketch).collect()):
        if 2 * len(seen_hashes.intersection(min_hashes)) >= _SKETCH_SIZE:
            duplicate_ids.append(doc_id)
        seen_hashes.update(min_hashes)
    return examples.where(~col("doc_id").isin(duplicate_ids))


def _train_dictionaries(examples: DataFrame) -> list[CompressionDictionaries]:
    """Train one dictionary pair per held-out fold, in fold order, followed by a final pair on all examples."""
    runs = range(_NUM_FOLDS + 1)
    count_exprs = aliased_columns(
        **{
            f"n_{run}_{label}": f"count_if(fold != {run} AND toxic = {label})"
            for run in runs
            for label in (0, 1)
        }
    )
    class_sizes = examples.agg(*count_exprs).first()
    stems = explode(
        array_distinct(
            make_chunked_udf(
                lambda texts: _encode_stems(texts).to_lists(), "array<long>"
            )("text")
        )
    )
    stem_counts = (
        examples.select("fold", "toxic", stems.alias("stem"))
        .groupBy("stem")
        .agg(*count_exprs)
    )

    def log_likelihood_ratio(run: int, label: int) -> Column:
        class_col = f"n_{run}_{label}"
        other_col = f"n_{run}_{1 - label}"
        prior = (class_sizes[class_col] + 0.5) / (
            class_sizes[class_col] + class_sizes[other_col] + 1
        )
        llr_expr = (
            f"{class_col} * ln({class_col} / ({class_col} + {other_col}) / {prior})"
        )
        llr_expr += f" + IF({other_col} > 0, {other_col} * ln({other_col} / ({class_col} + {other_col}) / {1 - prior}), 0)"
        return expr(
            f"IF({class_col} * {1 - prior} > {_LEAST_LIFT * prior} * {other_col}, {llr_expr}, 0)"
        )

    llr_by_dictionary = posexplode(
        array(*(log_likelihood_ratio(run, label) for run in runs for label in (1, 0)))
    )
    top_stems = (
        stem_counts.select("stem", llr_by_dictionary.alias("dictionary", "evidence"))
        .where(col("evidence") >= _LEAST_EVIDENCE)
        .select(
            "*",
            *aliased_columns(
                place="row_number() OVER (PARTITION BY dictionary ORDER BY evidence DESC, stem)"
            ),
        )
        .where(col("place") <= _STEMS_PER_DICTIONARY)
        .collect()
    )
    contents = [
        np.array(
            sorted(row.stem for row in top_stems if row.dictionary == index), np.int64
        ).tobytes()
        for index in range(2 * len(runs))
    ]
    return [CompressionDictionaries(*contents[2 * run : 2 * run + 2]) for run in runs]


def _encode_stems(texts: pa.Array) -> Ragged:
    """Encode each text word by word, emitting the prefix hashes followed by the whole-word hash."""
    words, offsets = hash_words(texts)
    prefixes = words.keep(words.positions() >= _MIN_STEM_LENGTH - 1)
    stem_hashes = np.insert(
        prefixes.values,
        prefixes.offsets[1:],
        mix_bits(words.values[words.offsets[1:] - 1]),
    )
    return Ragged(stem_hashes.view(np.int64), prefixes.offsets[offsets] + offsets)


def _compute_minhash_sketches(texts: pa.Array) -> pa.Array:
    """Compute a bottom-k MinHash sketch of each text's five-word shingles."""
    words, offsets = hash_words(texts)
    sketches = []
    for hashes in np.split(
        mix_bits(words.values[words.offsets[1:] - 1]), offsets[1:-1]
    ):
        prefix_sums = lengths_to_offsets(hashes.view(np.int64))
        sketches.append(np.unique(prefix_sums[5:] - prefix_sums[:-5])[:_SKETCH_SIZE])
    return pa.array(sketches, pa.list_(pa.int64()))


def _make_compressor(content: bytes) -> Callable[[bytes], bytes]:
    # Pad the dictionary: zstandard finds no matches in its last bytes and rejects dictionaries under eight bytes.
    dictionary = zstandard.ZstdCompressionDict(
        b" " * 8 + content + b" " * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        window_log=17,
        hash_log=17,
        chain_log=16,
        search_log=4,
    )
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    ).compress


def _build_features(savings: np.ndarray, threshold: int) -> np.ndarray:
    num_windows = savings[:, 0]
    num_flagged = savings[:, threshold]
    return np.column_stack(
        (
            np.ones(len(savings)),
            np.log1p(num_flagged),
            np.sqrt(num_flagged / np.maximum(num_windows, 1)),
        )
    )


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray
) -> tuple[float, tuple[float, ...]]:
    """Fit a ridge logistic regression with Newton's method and return the log loss and weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        probabilities = _logistic(features @ weights)
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + _RIDGE_PENALTY * np.eye(len(weights))
        weights -= np.linalg.solve(
            hessian, features.T @ (probabilities - targets) + _RIDGE_PENALTY * weights
        )
    logits = features @ weights
    return float(np.sum(np.logaddexp(0, logits) - targets * logits)), tuple(
        weights.tolist()
    )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
