"""Compression-based toxicity scoring: measure the bytes saved per text window by a dictionary trained on toxic text.

Labels are document-level, and most words in a toxic document are non-toxic, so dictionaries trained on the raw text of
each class differ mainly by noise. The toxic dictionary is therefore trained only on discriminative words and
concatenated with the non-toxic one, so non-toxic windows compress to the same size with both. Words are encoded as
8-byte hashes, so a match covers a whole word and saves the same amount regardless of word length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.batches import make_text_udf
from tierline.llm.corpus import select_texts, materialise
from tierline.session import map_concurrently
from tierline.sources.storage import release_scratch_tables

# Compression gain thresholds in bytes. A window is a hit at every level it reaches; calibration weights the levels.
GAIN_LEVELS = (2, 3, 4, 6, 9)

_CODE_BYTES = 8
_SEPARATORS_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
# Without compressible padding, a short window would be stored uncompressed, hiding small gains.
_PADDING = bytes(24)
_UNIFORM_HASH_EXPR = "xxhash64(doc_id) / pow(2, 64) + 0.5D"


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings: the per-label sample limit and the model size parameters."""

    max_examples: int = 6000
    max_toxic_words: int = 8192
    dictionary_bytes: int = 64 * 2**10
    window_words: int = 32
    folds: int = 3
    # Thresholds for selecting a toxic word: its toxic to non-toxic frequency ratio, and its log-likelihood ratio.
    min_lift: float = 10.0
    min_evidence: float = 6.5


def word_codes(text: str) -> np.ndarray:
    words = text.lower().encode().translate(_SEPARATORS_TO_SPACE).split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), "<u8", len(words)).view(
        "<i8"
    )


@dataclass(frozen=True)
class CompressionDictionaries:
    toxic: bytes
    ordinary: bytes
    window_words: int

    def measurer(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that maps a text's word hashes to the square root of its hit rate at each gain level."""
        compress_toxic = _make_compressor(self.toxic + self.ordinary)
        compress_baseline = _make_compressor(self.ordinary)
        window_bytes = _CODE_BYTES * self.window_words
        levels = np.array(GAIN_LEVELS)[:, None]

        def extract_features(codes: np.ndarray) -> np.ndarray:
            data = codes.tobytes()
            windows = [
                data[start : start + window_bytes] + _PADDING
                for start in range(0, len(data), window_bytes)
            ]
            gains = np.array(
                [
                    len(compress_baseline(window)) - len(compress_toxic(window))
                    for window in windows
                ]
            )
            return np.sqrt((gains >= levels).sum(axis=1) / (len(windows) + 1))

        return extract_features


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: CompressionDictionaries
    weights: tuple[float, ...]
    threshold: float


def _make_compressor(content: bytes) -> Callable[[bytes], bytes]:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        window_log=18,
        hash_log=18,
        chain_log=17,
        search_log=3,
    )
    dictionary = zstandard.ZstdCompressionDict(
        _PADDING + content, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress


def _train_dictionary(passages: Sequence[np.ndarray], n_bytes: int) -> bytes:
    """Train a zstandard dictionary, or use the raw passages if they already fit or are too few to train on."""
    samples = [passage.astype("<i8").tobytes() for passage in passages if len(passage)]
    if sum(map(len, samples)) <= n_bytes or len(samples) < 8:
        return b"".join(samples)[-n_bytes:]
    return zstandard.train_dictionary(
        n_bytes, samples, k=4 * _CODE_BYTES, d=_CODE_BYTES, split_point=1.0
    ).as_bytes()


def _sample_examples(
    docs: DataFrame, labels: DataFrame, config: ToxicitySettings
) -> DataFrame:
    """Sample up to ``max_examples`` documents per label, with the inverse sampling rate as ``weight``."""
    valid_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    label_counts = dict(valid_labels.groupBy("toxic").count().collect())
    non_toxic_df, toxic_df = (
        valid_labels.filter(
            f"toxic = {label} AND ({_UNIFORM_HASH_EXPR}) * {label_counts.get(label, 0)} <= {2 * config.max_examples}"
        )
        .orderBy(F.expr(_UNIFORM_HASH_EXPR))
        .limit(config.max_examples)
        .withColumn(
            "weight", F.lit(max(1.0, label_counts.get(label, 0) / config.max_examples))
        )
        for label in (0, 1)
    )
    sampled_df = select_texts(docs).join(
        F.broadcast(non_toxic_df.union(toxic_df)), "doc_id"
    )
    deduplicated_df = sampled_df.groupBy("doc_id", "toxic", "weight").agg(
        F.max("text").alias("text")
    )
    codes = make_text_udf(lambda: word_codes, "array<bigint>")("text").alias("codes")
    fold = F.expr(f"int(pmod(xxhash64(text), {config.folds})) AS fold")
    return materialise(
        deduplicated_df.select(
            "doc_id", F.expr("toxic = 1 AS toxic"), "weight", fold, codes
        )
    )


def _count_word_contexts(examples: DataFrame) -> DataFrame:
    """Count each word's distinct contexts (previous and next word), grouped by label and ``folds`` bitmask.

    Counting contexts rather than occurrences stops duplicates of a toxic document from making all its words look toxic.
    """
    context_expr = "xxhash64(get(codes, at - 1), 0, get(codes, at + 1))"
    occurrences_expr = (
        f"transform(codes, (word, at) -> struct(word, {context_expr} AS setting))"
    )
    occurrences_df = examples.selectExpr("toxic", "fold", f"inline({occurrences_expr})")
    contexts_df = occurrences_df.groupBy("word", "setting", "toxic").agg(
        F.expr("bit_or(shiftleft(1, fold)) AS folds")
    )
    return materialise(contexts_df.groupBy("word", "toxic", "folds").count())


def _select_toxic_words(settings: DataFrame, config: ToxicitySettings) -> np.ndarray:
    agg_exprs = [
        F.expr("coalesce(sum(if(toxic, count, 0)), 0) AS hits"),
        F.expr("coalesce(sum(count), 0) AS seen"),
    ]
    n_toxic, n_total = settings.agg(*agg_exprs).first()
    if n_toxic in (0, n_total):
        return np.empty(0, np.int64)
    toxic_count = F.col("hits")
    non_toxic_count = F.col("seen") - F.col("hits")
    prior = n_toxic / n_total
    log_likelihood_ratio = toxic_count * F.log(
        toxic_count / F.col("seen") / prior
    ) + F.when(
        non_toxic_count > 0,
        non_toxic_count * F.log(non_toxic_count / F.col("seen") / (1 - prior)),
    ).otherwise(
        0
    )
    candidates_df = (
        settings.groupBy("word")
        .agg(*agg_exprs)
        .filter(toxic_count / prior > config.min_lift * non_toxic_count / (1 - prior))
    )
    ranked_df = candidates_df.filter(
        log_likelihood_ratio > config.min_evidence
    ).orderBy(log_likelihood_ratio.desc(), "word")
    return np.array(
        [row.word for row in ranked_df.take(config.max_toxic_words)], np.int64
    )


def _fit_dictionaries(
    examples: DataFrame, settings: DataFrame, config: ToxicitySettings
) -> CompressionDictionaries:
    """Train dictionaries on the toxic words of each toxic example and the middle window of each non-toxic one.

    ``settings`` holds the word context counts from ``_count_word_contexts``.
    """
    toxic_words = _select_toxic_words(settings, config)
    window_words = config.window_words

    def extract_passage(is_toxic: bool, codes: np.ndarray) -> np.ndarray:
        if is_toxic:
            return np.intersect1d(codes, toxic_words)
        middle_window = codes[max(0, len(codes) - window_words) // 2 :][:window_words]
        return middle_window[~np.isin(middle_window, toxic_words)]

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_passages = list(
                map(
                    extract_passage,
                    batch["toxic"].to_pylist(),
                    np.asarray(batch["codes"]),
                )
            )
            yield batch.set_column(
                2, "codes", pa.array(batch_passages, pa.list_(pa.int64()))
            )

    input_df = examples.select("doc_id", "toxic", "codes")
    passages = (
        input_df.mapInArrow(extract_passages, input_df.schema)
        .toArrow()
        .sort_by("doc_id")
    )
    codes = np.asarray(passages["codes"])
    is_toxic = np.asarray(passages["toxic"], bool)
    n_bytes = config.dictionary_bytes
    return CompressionDictionaries(
        _train_dictionary(codes[is_toxic], n_bytes),
        _train_dictionary(codes[~is_toxic], n_bytes // 2),
        window_words,
    )


def _calibrate(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit the gain level weights and threshold by lightly L2-regularised logistic regression (damped Newton steps)."""
    design_matrix = np.column_stack([features, -np.ones(len(features))])
    penalty = 0.05 * np.eye(design_matrix.shape[1])
    coefs = np.zeros(design_matrix.shape[1])
    for _ in range(60):
        probs = _sigmoid(design_matrix @ coefs)
        hessian = (
            design_matrix.T * sample_weights * probs * (1 - probs)
        ) @ design_matrix + penalty
        coefs -= 0.5 * np.linalg.solve(
            hessian,
            design_matrix.T @ (sample_weights * (probs - labels)) + penalty @ coefs,
        )
    return coefs


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a toxicity model on a bounded sample of the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Calibration uses out-of-fold features; the final dictionaries are trained on all folds.
    Null labels and ids are ignored. Rows are deduplicated by id, keeping the maximum label and text. Without
    toxic examples, the model classifies every text as non-toxic.
    """
    examples = _sample_examples(docs, labels, config)
    context_counts = _count_word_contexts(examples)

    def fit_excluding_fold(fold: int) -> CompressionDictionaries:
        return _fit_dictionaries(
            examples.filter(f"fold != {fold}"),
            context_counts.filter(f"folds != {1 << fold}"),
            config,
        )

    *fold_dictionaries, final_dictionaries = map_concurrently(
        docs.sparkSession, fit_excluding_fold, range(config.folds + 1)
    )

    def extract_out_of_fold_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        extractors = [dictionaries.measurer() for dictionaries in fold_dictionaries]
        for batch in batches:
            encoded_docs = zip(np.asarray(batch["fold"]), np.asarray(batch["codes"]))
            features = [extractors[fold](codes) for fold, codes in encoded_docs]
            yield batch.select(["doc_id", "toxic", "weight"]).append_column(
                "hits", pa.array(features)
            )

    feature_rows = examples.mapInArrow(
        extract_out_of_fold_features,
        "doc_id bigint, toxic boolean, weight double, hits array<double>",
    ).collect()
    release_scratch_tables(examples, context_counts)
    # Add an empty text as an extra non-toxic example.
    rows = [
        ([0.0] * len(GAIN_LEVELS), False, 1.0),
        *((row.hits, row.toxic, row.weight) for row in sorted(feature_rows)),
    ]
    *weights, threshold = _calibrate(*map(np.array, zip(*rows))).tolist()
    return ToxicityModel(final_dictionaries, tuple(weights), threshold)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1, over all windows of the text) and ``toxic`` (score >= 0.5) for every row.

    A null or empty text has no windows and scores the same as a text with no hits.
    """

    def make_scorer() -> Callable[[str], float]:
        extract_features = model.dictionaries.measurer()
        weights = np.array(model.weights)
        return lambda text: _sigmoid(
            extract_features(word_codes(text)) @ weights - model.threshold
        )

    scored_df = select_texts(docs).select(
        "doc_id", make_text_udf(make_scorer, "double")("text").alias("score")
    )
    return scored_df.selectExpr("*", "score >= 0.5D AS toxic")
