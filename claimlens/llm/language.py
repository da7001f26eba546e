"""Language identification by character models, with rejection of texts in no known language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.char_models import CharacterModels
from claimlens.llm.samples import labelled_sample

#: Training documents of each language; one in four of them calibrates rejection and score.
SAMPLE_DOCUMENTS = 400
#: Training characters, shared equally among the languages.
SAMPLE_CHARACTERS = 6_000_000
ORDER = 4
UNDETERMINED = "und"
#: Nats a character above the worst calibration text at which a text is rejected; short texts get more.
TOLERANCE = 1.0


class LanguageModel:
    def __init__(self, texts: dict[str, list[str]]) -> None:
        self.labels = np.array([UNDETERMINED], object)
        if not texts:
            return
        fitted = {label: part for label, own in texts.items() if (part := [t for k, t in enumerate(own) if k % 4] or own)}
        self.models = CharacterModels(fitted, ORDER)
        self.labels = np.array(self.models.labels, object)
        held = [(label, text) for label, own in texts.items() for text in own[::4]]
        means, sizes = self.models.mean_scores([text for _, text in held])
        used = sizes > 0
        self.worst = float(np.quantile(-means[used].max(axis=1), 0.999)) if used.any() else 0.0
        truth = np.searchsorted(self.models.labels, [label for label, _ in held])
        losses = {s: -np.log(self._shares(means, s)[np.arange(len(held)), truth] + 1e-12)[used].mean() for s in (1.0, 3.0, 10.0, 30.0, 100.0)} if used.any() else {10.0: 0.0}
        self.sharpness = min(losses, key=losses.get)

    @staticmethod
    def _shares(means: np.ndarray, sharpness: float) -> np.ndarray:
        shares = np.exp(sharpness * (means - means.max(axis=1, keepdims=True)))
        return shares / shares.sum(axis=1, keepdims=True)

    def identify(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language, score and rejection of each text; a model of no language rejects all."""
        if self.labels[0] == UNDETERMINED:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts)), np.ones(len(texts), bool)
        means, sizes = self.models.mean_scores(texts)
        best = means.argmax(axis=1)
        empty = sizes == 0
        score = np.where(empty, 0.0, self._shares(means, self.sharpness).max(axis=1))
        rejected = empty | (-means.max(axis=1) > self.worst + TOLERANCE + 4 / np.sqrt(np.maximum(sizes, 1)))
        return np.where(empty, UNDETERMINED, self.labels[best]), score, rejected


def train_languages(documents: DataFrame, per_language: int = SAMPLE_DOCUMENTS, characters: int = SAMPLE_CHARACTERS) -> LanguageModel:
    """Train on at most `per_language` documents of each language and `characters` in all.

    Reads doc_id, text and lang; rows without a text or a language don't count. If there are no others,
    the model knows no language: every text is undetermined and rejected.
    """
    chosen = F.broadcast(labelled_sample(documents.where("text IS NOT NULL").select("doc_id", F.col("lang").alias("label")), per_language))
    rows = documents.select("doc_id", "text").where("text IS NOT NULL").join(chosen, "doc_id").select("label", "number", "text").toPandas()
    texts: dict[str, list[str]] = {}
    for label, own in rows.sort_values(["label", "number"]).groupby("label"):
        before = own["text"].str.len().cumsum() - own["text"].str.len()
        texts[label] = own["text"][before < characters / rows["label"].nunique()].tolist()
    return LanguageModel(texts)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score and rejected for every row of `documents`.

    Reads doc_id and text only. lang_pred is the language with the lowest cross-entropy a character,
    or `und` for a text that is null or has no letter. `score` is its share among the languages.
    Texts that fit no language are rejected, and so are those without a letter. Ties go to the
    first language by name.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language, score, rejected = shared.value.identify(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(language, pa.string()), pa.array(score, pa.float64()), pa.array(rejected, pa.bool_())], ["doc_id", "lang_pred", "score", "rejected"]
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(identify, f"doc_id {kind}, lang_pred string, score double, rejected boolean")


def keep_known_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of `documents` whose text the model doesn't reject, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(~shared.value.identify(batch.column("text").to_pylist())[2]))

    return documents.mapInArrow(keep, documents.schema)
