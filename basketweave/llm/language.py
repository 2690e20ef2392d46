"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text. Each task pre-aggregates its counts, so the
shuffle and model sizes are bounded by languages times buckets, regardless of corpus size.
Prediction broadcasts the log-probability matrix and multiplies each batch's sparse counts by it.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from basketweave.llm.batches import (
    find_run_starts,
    iter_text_chunks,
    limit_arrow_batch_size,
    encode_utf8,
)
from basketweave.llm.frames import with_struct_fields

UNDETERMINED = "und"

# Maximum number of cells in the model matrix (32 MB); with many languages it uses fewer buckets.
_MODEL_CELLS = 2**23
# Number of matrix cells gathered per scoring chunk.
_SCORED_CELLS = 2**21
# The hash multiplier: a prime near 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Translation table that maps non-letter ASCII characters to spaces.
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class NGrams:
    """Character n-grams of up to ``longest`` characters, hashed into ``2 ** bits`` buckets."""

    longest: int
    bits: int

    def count(self, raw: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return n-gram buckets and counts for the lowercased text; empty if it has no letters.

        Long texts are counted in chunks, so a bucket may appear more than once.
        """
        chunk_counts, overlap, has_letter = [], "", False
        for chunk in iter_text_chunks(raw.translate(_LETTERS_ONLY)):
            if text := b" ".join(chunk.split()).decode(errors="replace"):
                has_letter |= any(map(str.isalpha, text))
                padded = f"{overlap or ' '}{text.lower()} "
                chunk_counts.append(self._count_after(padded, len(overlap)))
                overlap = padded[-self.longest :]
        if not has_letter:
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        buckets, counts = zip(*chunk_counts, strict=True)
        return np.concatenate(buckets), np.concatenate(counts)

    def _count_after(self, text: str, offset: int) -> tuple[np.ndarray, np.ndarray]:
        """Count the n-grams that end after the first ``offset`` characters."""
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        hashes = [code_points * _HASH_MULTIPLIER]
        for shift in range(1, self.longest):
            prefix_hashes = hashes[-1][:-1]
            hashes.append(
                ((prefix_hashes ^ prefix_hashes >> 15) + code_points[shift:])
                * _HASH_MULTIPLIER
            )
        new_hashes = [
            grams[max(0, offset - shift) :] for shift, grams in enumerate(hashes)
        ]
        buckets = np.sort(np.concatenate(new_hashes) >> (32 - self.bits))
        starts = find_run_starts(buckets)
        return buckets[starts], np.diff(starts, append=len(buckets))


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model: sorted ``languages``, ``log_priors`` and per-bucket ``log_probabilities``."""

    ngrams: NGrams
    languages: Sequence[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the most probable language of each text and its posterior probability."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if not self.languages or not texts:
            return labels, scores
        buckets, counts = zip(*map(self.ngrams.count, texts), strict=True)
        lengths = np.array([len(row) for row in buckets])
        row_idx = np.repeat(np.arange(len(texts)), lengths)
        buckets, counts = np.concatenate(buckets), np.concatenate(counts)

        log_joint = np.tile(self.log_priors, (len(texts), 1))
        chunk_size = max(1, _SCORED_CELLS // len(self.languages))
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(row_idx), chunk_size)
        ):
            terms = self.log_probabilities[buckets[chunk]] * counts[chunk, None]
            starts = find_run_starts(row_idx[chunk])
            log_joint[row_idx[chunk][starts]] += np.add.reduceat(terms, starts)

        log_joint = log_joint[lengths > 0]
        labels[lengths > 0] = np.array(self.languages, object)[log_joint.argmax(axis=1)]
        scores[lengths > 0] = 1 / np.exp(
            log_joint - log_joint.max(axis=1, keepdims=True)
        ).sum(axis=1)
        return labels, scores


def train_language_model(
    examples: DataFrame, longest: int = 3, bits: int = 18, smoothing: float = 0.1
) -> LanguageModel:
    """Train a model on the full ``text`` and ``lang`` of ``examples``; no other column is read.

    Rows with a null language, null text or no letters are ignored. Duplicate rows count each time.
    With no training examples, the model labels every text as undetermined.
    """
    limit_arrow_batch_size(examples.sparkSession)
    labelled_df = examples.where(col("lang").isNotNull()).select(
        "lang", encode_utf8("text").alias("raw")
    )
    languages_df = labelled_df.select("lang").distinct()
    max_buckets = _MODEL_CELLS // max(1, languages_df.count())
    if max_buckets < 256:
        raise ValueError("lang has too many values to be a column of languages")
    languages = sorted(row.lang for row in languages_df.collect())
    ngrams = NGrams(longest, min(bits, max_buckets.bit_length() - 1))

    partial_counts_df = labelled_df.mapInArrow(
        partial(_count_ngrams, ngrams=ngrams, languages=languages), "cell LONG, n LONG"
    )
    cells = partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    count_matrix = _empty_counts(ngrams, languages)
    count_matrix.flat[cells["cell"].to_numpy()] = cells["n"].to_numpy()

    observed_idx = np.flatnonzero(count_matrix[:, -1])
    doc_counts = count_matrix[observed_idx, -1]
    smoothed = count_matrix[observed_idx, :-1] + smoothing
    log_probabilities = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return LanguageModel(
        ngrams,
        [languages[row] for row in observed_idx],
        np.log(doc_counts / max(1, doc_counts.sum())),
        np.ascontiguousarray(log_probabilities.T, np.float32),
    )


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, predicted from the full ``text`` alone.

    Text that is null or has no letters gets ``und`` with score 0. Ties go to the language that
    sorts first. Rows are independent, so duplicates, null ids and empty inputs need no special
    handling. Existing columns with the output names are overwritten; all others are preserved.
    """
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_matrix = docs.sparkSession.sparkContext.broadcast(model.log_probabilities)
    make_model = partial(LanguageModel, model.ngrams, model.languages, model.log_priors)

    @arrow_udf("lang_pred STRING, score DOUBLE")
    def predict_udf(texts: pa.Array) -> pa.Array:
        labels, scores = make_model(broadcast_matrix.value).predict(texts.to_pylist())
        columns = [pa.array(labels, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    return with_struct_fields(docs, predict_udf(encode_utf8("text")))


def _empty_counts(ngrams: NGrams, languages: Sequence[str]) -> np.ndarray:
    """Create a zeroed language-by-bucket matrix with an extra last column for document counts."""
    return np.zeros((len(languages), 2**ngrams.bits + 1), np.int64)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], ngrams: NGrams, languages: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    count_matrix = _empty_counts(ngrams, languages)
    counts_by_lang = dict(zip(languages, count_matrix, strict=True))
    for batch in batches:
        for lang, raw in zip(
            batch["lang"].to_pylist(), batch["raw"].to_pylist(), strict=True
        ):
            buckets, counts = ngrams.count(raw)
            np.add.at(counts_by_lang[lang], buckets, counts)
            counts_by_lang[lang][-1] += len(buckets) > 0
    cells = np.flatnonzero(count_matrix)
    yield pa.record_batch({"cell": cells, "n": count_matrix.flat[cells]})
