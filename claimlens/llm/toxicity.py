"""Toxicity by class-conditional Kneser-Ney models of words.

A word is read letter by letter, each letter in the context of the word's beginning. From the eleventh
letter on, as in scripts without spaces, the context is the three letters before. A letter counts once
for every different word or passage that precedes it, so copied passages don't weigh more than single ones. Each class discounts its own counts and backs off
to shorter contexts. The shorter contexts and the weight of the backoff come from the texts of both
classes, so a rare expression gets about the same probability from either, and an unknown one exactly
the same. A toxic text is taken as ordinary text with a small share of toxic expressions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.char_models import BATCH_CHARACTERS, HashArray, discount, symbol_table
from claimlens.llm.samples import labelled_sample
from claimlens.llm.words import mix, power_tables

#: Training documents of each class; one in four of them calibrates the score.
SAMPLE_DOCUMENTS = 4000
#: Letters of a word that are read from its beginning.
WORD_LETTERS = 10
#: Letters that are read together after those, the last in the context of the others.
INNER_LETTERS = 4
#: Share of toxic expressions in a toxic text.
TOXIC_SHARE = 0.01

_BASE = np.uint64(0x9FB21C651E98DF25)
#: Bits of a letter where the last three letters share an integer.
_LETTER_BITS = 21


def _slices(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    at = 0
    while at < len(texts):
        stop, size, part = at, 0, []
        while stop < len(texts) and (not part or size + len(texts[stop] or "") <= BATCH_CHARACTERS):
            part.append(texts[stop] or "")
            size += len(part[-1])
            stop += 1
        yield at, part
        at = stop


def read_letters(texts: list[str]) -> tuple[np.ndarray, ...]:
    """For each letter: hashes of the letters read with it, of those without it, and of what comes before;
    the last three letters in one integer; and its text. The space after a word is its last letter."""
    codes = np.frombuffer(("\0" + "\0".join(texts) + "\0").encode("utf-32-le", "replace"), np.uint32)
    text_of = np.concatenate([[0], np.repeat(np.arange(len(texts)), np.fromiter(map(len, texts), np.int64, len(texts)) + 1)])
    symbols = symbol_table()[codes]
    kept = symbols != 0
    kept[1:] |= symbols[:-1] != 0
    symbols, text_of = symbols[kept], text_of[kept]
    ends = np.flatnonzero(symbols == 0)
    starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    sizes = ends - starts + 1
    word = np.repeat(starts, sizes)
    places = np.arange(len(symbols))
    inner = places - word >= WORD_LETTERS
    first = np.where(inner, places - INNER_LETTERS + 1, word)
    powers, inverse = power_tables(len(symbols) + 1)
    sums = np.concatenate([[np.uint64(0)], np.cumsum((symbols.astype(np.uint64) + np.uint64(1)) * _BASE * powers[: len(symbols)])])
    hashes = mix((sums[1:] - sums[first]) * inverse[first] + inner)
    contexts = mix((sums[:-1] - sums[first]) * inverse[first] + inner)
    previous = np.repeat(np.concatenate([[np.uint64(0)], mix((sums[ends + 1] - sums[starts]) * inverse[starts])[:-1]]), sizes) if len(ends) else hashes
    previous[inner] = hashes[first[inner] - 1]
    last = symbols.astype(np.int64)
    for back in (1, 2):
        last[back:] |= np.where(places[back:] - word[back:] >= back, symbols[:-back], 0).astype(np.int64) << (back * _LETTER_BITS)
    return hashes, contexts, previous, last, text_of


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch.column("label").to_numpy(zero_copy_only=False)
        for at, texts in _slices(batch.column("text").to_pylist()):
            hashes, contexts, previous, last, text_of = read_letters(texts)
            toxic = labels[at + text_of].astype(bool)
            _, once = np.unique((hashes ^ (previous * _BASE)) * np.uint64(2) + toxic, return_index=True)
            columns = (toxic[once], hashes[once].view(np.int64), contexts[once].view(np.int64), previous[once].view(np.int64), last[once])
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["toxic", "letters", "context", "previous", "last"])


def _backed_off(counts: np.ndarray, of: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Kneser-Ney estimates of counts within their contexts, and each context's weight of `lower`."""
    absolute = discount(counts)
    totals = np.bincount(of, counts)
    weight = (absolute * np.bincount(of) / totals)[of]
    return np.maximum(counts - absolute, 0) / totals[of] + weight * lower, weight


class ToxicityModel:
    """Log-likelihood ratio of every known expression, toxic against ordinary."""

    def __init__(self, letters: np.ndarray, contexts: np.ndarray, last: np.ndarray, ordinary: np.ndarray, toxic: np.ndarray) -> None:
        lower = self._shared_backoff(last)
        _, of = np.unique(contexts, return_inverse=True)
        weight = _backed_off(ordinary + toxic, of, lower)[1] if len(of) else lower
        chances = []
        for counts in (ordinary, toxic):
            own = np.maximum(counts - discount(counts), 0)
            totals = np.bincount(of, own)[of] if len(of) else own
            chances.append(np.where(totals > 0, (1 - weight) * own / np.maximum(totals, 1e-9) + weight * lower, lower))
        self.hashes = HashArray(letters)
        ratios = np.log(1 - TOXIC_SHARE + TOXIC_SHARE * chances[1] / chances[0])[self.hashes.order]
        self.ratios = np.append(ratios, 0).astype(np.float32)
        self.hashes.order = None
        self.slope, self.offset = 1.0, 0.0

    @staticmethod
    def _shared_backoff(last: np.ndarray) -> np.ndarray:
        """Probability of each expression's last letter after the two before it, in texts of both classes.

        A letter counts once for every different expression that ends so, then for every pair before it.
        """
        if not len(last):
            return np.zeros(0)
        threes, place, kinds = np.unique(last, return_inverse=True, return_counts=True)
        _, letter, spread = np.unique(threes & ((1 << _LETTER_BITS) - 1), return_inverse=True, return_counts=True)
        _, pair = np.unique(threes >> _LETTER_BITS, return_inverse=True)
        return _backed_off(kinds.astype(float), pair, (spread / spread.sum())[letter])[0][place]

    def evidence(self, texts: list[str | None]) -> np.ndarray:
        """Sum of the ratios over the square root of the letters: as many deviations above chance."""
        found = [np.zeros(0)]
        for _, part in _slices(texts):
            hashes, *_, text_of = read_letters(part)
            sizes = np.bincount(text_of, minlength=len(part))
            found.append(np.bincount(text_of, self.ratios[self.hashes.find(hashes)], len(part)) / np.sqrt(np.maximum(sizes, 1)))
        return np.concatenate(found)

    def calibrate(self, evidence: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> None:
        """Fit a logistic curve from evidence to probability, by Newton's method with a weak prior."""
        scale = evidence.std() or 1.0
        x = np.stack([evidence / scale, np.ones(len(evidence))], axis=1)
        fit = np.zeros(2)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
            curve = (x * (weights * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
            fit += np.clip(np.linalg.solve(curve, x.T @ (weights * (toxic - p)) - 1e-2 * fit), -2, 2)
        self.slope, self.offset = max(fit[0], 0.0) / scale, fit[1]

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.evidence(texts) + self.offset, -30, 30)))


def train_toxicity(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Train on at most `per_class` labelled documents of each class.

    Reads doc_id and text of `documents`, doc_id and toxic of `labels`; null labels don't count.
    """
    labels = labels.select("doc_id", (F.col("toxic") > 0).cast("int").alias("label")).where("label IS NOT NULL")
    sizes = {row["label"]: row["count"] for row in labels.groupBy("label").count().collect()}
    chosen = F.broadcast(labelled_sample(labels, per_class))
    texts = documents.select("doc_id", "text").join(chosen, "doc_id")
    counts = (
        texts.where("number % 4 > 0").select("label", "text")
        .mapInArrow(_count, "toxic boolean, letters long, context long, previous long, last long")
        .distinct()
        .groupBy("letters")
        .agg(F.first("context").alias("context"), F.first("last").alias("last"), F.count_if(~F.col("toxic")).alias("ordinary"), F.count_if("toxic").alias("toxic"))
        .toArrow()
    )
    letters, context, last, ordinary, toxic = (counts[c].to_numpy() for c in ("letters", "context", "last", "ordinary", "toxic"))
    model = ToxicityModel(letters.view(np.uint64), context, last, ordinary.astype(float), toxic.astype(float))
    held = _scored(texts.where("number % 4 = 0").select("doc_id", "text", "label"), model, "evidence", "label int").toPandas()
    if len(held):
        toxic = held["label"].to_numpy(float)
        weights = np.array([sizes.get(k, 0) / max(1, (toxic == k).sum()) for k in (0, 1)])
        model.calibrate(held["evidence"].to_numpy(), toxic, (weights / max(weights.max(), 1e-9))[toxic.astype(int)])
    return model


def _scored(documents: DataFrame, model: ToxicityModel, measure: str, more: str = "") -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = getattr(shared.value, measure)(batch.column("text").to_pylist())
            kept = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(values, pa.float64())], [*kept, measure])

    kinds = ", ".join([f"doc_id {documents.schema['doc_id'].dataType.simpleString()}", *filter(None, [more]), f"{measure} double"])
    return documents.mapInArrow(score, kinds)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score, the probability that a text is toxic, for every row of `documents`.

    Reads doc_id and text only. A null or empty text gets the score of no evidence. Equal texts get
    equal scores, and an empty table gives an empty result.
    """
    return _scored(documents.select("doc_id", "text"), model, "scores").withColumnRenamed("scores", "score")
