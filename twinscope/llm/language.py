"""Language identification by the nearest of several centroids per language.

A text becomes a vector of its letter sequences (two and three bytes, hashed),
weighted by TF-IDF and normalised. Each language is described by the centres of
a few clusters of its labelled texts, since one language has many registers.
The centre with the largest cosine names the language; a text that is farther
from it than the language's own texts ever are is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinscope.llm.text import groups, utf8
from twinscope.session import shared_folder

#: Length of the vectors.
DIMENSIONS = 4096

#: Labelled texts that the centroids of one language are learned from, at most.
SAMPLE = 400

CENTROIDS = 4

#: A text is rejected below this share of the cosine that 95 % of the language's learned texts reach.
TOLERANCE = 0.5

#: With fewer letter sequences than this, a text can't come as near, and the bound falls with their square root.
FULL_TEXT = 600

#: Byte to byte: ASCII characters other than letters become blanks.
_LETTERS = np.array([b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], np.uint8)


def gram_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """How often each hashed letter sequence occurs, one row for each text, in groups of texts."""
    data, offsets = utf8(pc.utf8_lower(texts))
    for first, last in groups(offsets, texts=512):
        begin, bounds = int(offsets[first]), offsets[first : last + 1] - offsets[first]
        letters = _LETTERS[data[begin : int(offsets[last])]].astype(np.uint32)
        owner = np.repeat(np.arange(last - first, dtype=np.int64), np.diff(bounds)) * DIMENSIONS
        out = np.zeros((last - first) * DIMENSIONS, np.float32)
        for size in (2, 3):
            count = len(letters) - size + 1
            if count <= 0:
                continue
            gram = np.full(count, size, np.uint32)
            blank = np.ones(count, bool)
            for k in range(size):
                gram = gram * np.uint32(0x01000193) ^ letters[k : k + count]
                blank &= letters[k : k + count] == 32
            gram = (gram * np.uint32(0x9E3779B1)) >> np.uint32(20)
            whole = (owner[:count] == owner[size - 1 :]) & ~blank
            out += np.bincount(owner[:count][whole] + gram[whole], minlength=len(out)).astype(np.float32)
        yield out.reshape(-1, DIMENSIONS)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, count: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Centres of up to ``count`` clusters of unit vectors, and the cosine of each vector to its own."""
    centres = _unit(vectors.mean(axis=0, keepdims=True))
    while len(centres) < min(count, len(vectors)):  # start from the vectors farthest from all centres so far
        centres = np.vstack([centres, vectors[[np.argmin((vectors @ centres.T).max(axis=1))]]])
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        centres = _unit(np.vstack([vectors[nearest == k].mean(axis=0) if (nearest == k).any() else centres[k] for k in range(len(centres))]))
    return centres, (vectors @ centres.T).max(axis=1)


@dataclass(frozen=True)
class LanguageModel:
    """``reach`` is the cosine to their centroid that nearly all learned texts of a language have."""

    weights: np.ndarray
    languages: tuple[str, ...]
    centroids: np.ndarray
    reach: np.ndarray

    def nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The number of each text's nearest centroid, the cosine to it, and the cosine that a full match has."""
        best, cosine, expected = [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0)]
        for counts in gram_counts(texts):
            near = _unit(np.log1p(counts) * self.weights) @ self.centroids.T
            best.append(near.argmax(axis=1))
            cosine.append(near.max(axis=1).astype(np.float64))
            expected.append(self.reach[best[-1]] * np.sqrt(np.minimum(1, counts.sum(axis=1) / FULL_TEXT)))
        return np.concatenate(best), np.concatenate(cosine), np.concatenate(expected)


def learn_languages(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    language: str = "lang",
    sample: int = SAMPLE,
    centroids: int = CENTROIDS,
) -> LanguageModel:
    """Learn the centroids from the labelled texts.

    Of each language, the ``sample`` texts whose hashed key is least are used,
    so the model has a fixed size for each language whatever the corpus. Rows
    without a text, a letter in it, or a language teach nothing; without any
    labelled text the model knows no language.
    """
    shared_folder(documents.sparkSession)
    labelled = documents.where(F.col(language).isNotNull()).select(
        F.col(key).alias("key"), F.col(language).alias("language"), F.col(text).alias("text")
    )
    order = Window.partitionBy("language").orderBy(F.xxhash64("key"), "key")
    chosen = labelled.select("language", "key").withColumn("place", F.row_number().over(order)).where(F.col("place") <= sample).select("key").distinct()
    texts = labelled.where(F.col("text").rlike(r"\p{L}")).join(F.broadcast(chosen), "key", "left_semi").select("language", "text")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for counts in gram_counts(batch.column("text")):
                vectors = pa.FixedSizeListArray.from_arrays(pa.array(np.log1p(counts).ravel()), DIMENSIONS)
                names = batch.column("language").slice(first, len(counts))
                yield pa.RecordBatch.from_arrays([names, vectors.cast(pa.list_(pa.float32()))], ["language", "vector"])
                first += len(counts)

    def matrix(group: pa.Table) -> np.ndarray:
        rows = np.array([np.asarray(v) for v in group.column("vector").combine_chunks().to_numpy(zero_copy_only=False)])
        return rows[np.lexsort(rows.T[:8])]  # the same order however the rows arrived

    def present(group: pa.Table) -> pa.Table:
        rows = matrix(group)
        return pa.table({"texts": [len(rows)], "found": [(rows > 0).sum(axis=0).astype(np.int64)]})

    vectors = texts.mapInArrow(counted, "language string, vector array<float>").checkpoint()
    found = vectors.groupBy("language").applyInArrow(present, "texts long, found array<long>").collect()
    total = sum(row.texts for row in found)
    seen = np.sum([row.found for row in found], axis=0) if found else np.zeros(DIMENSIONS)
    weights = np.log((1 + total) / (1 + seen)).astype(np.float32) + np.float32(0.1)

    def clustered(group: pa.Table) -> pa.Table:
        centres, cosines = cluster(_unit(matrix(group) * weights), centroids)
        name = group.column("language")[0].as_py()
        return pa.table(
            {"language": [name] * len(centres), "centroid": list(centres.astype(np.float32)), "reach": [float(np.quantile(cosines, 0.05))] * len(centres)}
        )

    learned = vectors.groupBy("language").applyInArrow(clustered, "language string, centroid array<float>, reach double").collect()
    learned.sort(key=lambda row: (row.language, row.centroid))
    return LanguageModel(
        weights,
        tuple(row.language for row in learned),
        np.array([row.centroid for row in learned], np.float32).reshape(-1, DIMENSIONS),
        np.array([row.reach for row in learned]),
    )


def identify_language(documents: DataFrame, model: LanguageModel, text: str = "text", tolerance: float = TOLERANCE) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to each row.

    ``lang_pred`` is the language of the nearest centroid and ``score`` the
    cosine to it (0 to 1; of equally near centroids the first language's wins).
    ``rejected`` marks texts whose cosine is below ``tolerance`` times what nearly
    all learned texts of that language reach. A text that is null or has no letter
    gets ``und``, score 0, and is rejected, and so is every text if the model
    knows no language. Columns of these names are replaced.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def judged(texts: pa.Array) -> pa.Array:
        known = sent.value
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        names = np.array([*known.languages, "und"], object)
        best, cosine, far = np.full(len(texts), len(names) - 1), np.zeros(len(texts)), np.ones(len(texts), bool)
        if known.languages:
            best, cosine, expected = known.nearest(texts)
            best = np.where(letters, best, len(names) - 1)
            cosine = np.where(letters, np.clip(cosine, 0, 1), 0.0)
            far = ~letters | (cosine < tolerance * expected)
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(cosine), pa.array(far)], ["lang_pred", "score", "rejected"])

    added = ("lang_pred", "score", "rejected")
    kept = F.struct(*(F.col(f"`{c}`") for c in documents.columns if c not in added))
    return documents.select(kept.alias("row"), judged(text).alias("judged")).select("row.*", "judged.*")
