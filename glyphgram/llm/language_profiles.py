"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams (one to three letters, with word
ends) of a language in order of frequency.  A text's own list is compared with
each profile by out-of-place distance: how far apart an n-gram stands in both
lists, or the greatest distance if the profile lacks it.  The nearest profile
names the language; among equally near ones, the first in alphabetical order.

Texts that are null or hold no letter are undetermined (``und``) with score 0,
and so is every text where no labelled text has a letter.  Profiles come from a
sample of about ``TEXTS_PER_LANGUAGE`` labelled texts of each language, read whole.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from glyphgram.llm.quality_classifier import held_out
from glyphgram.llm.storage import map_batches
from glyphgram.plans.common import table

UNDETERMINED = "und"
#: Length of the ranked lists.
RANKS = 400
#: Bound of the labelled sample that profiles are learnt from, as expected by language.
TEXTS_PER_LANGUAGE = 2000
#: Letters that are counted at once, which bounds the memory that one very long text needs.
PIECE = 1 << 20
#: A code point takes 21 bits, so three of them fit one signed 64-bit integer.
BITS = 21


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(point).isalpha() for point in range(0x110000)])


def _merge(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, places = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(places, weights=counts, minlength=len(distinct)).astype(np.int64)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text as packed code points, and their counts.

    Letters count in lower case; anything between words counts as one word end.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    is_letter = _letters()[points]
    if not is_letter.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    points[~is_letter] = 0
    starts_gap = ~is_letter & np.concatenate([[True], is_letter[:-1]])
    line = np.concatenate([[0], points[is_letter | starts_gap], [0]])
    keys, counts = [], []
    for at in range(0, len(line), PIECE):
        part = line[at : at + PIECE + 2]
        one, two, three = part[:PIECE], part[1:], part[2:]
        pairs = one[: len(two)] << BITS | two[: len(one)]
        triples = pairs[: len(three)] << BITS | three[: len(pairs)]
        # N-grams hold a word end at their own ends only, and a letter at least.
        grams = np.concatenate(
            [one[one > 0], pairs[pairs > 0], triples[two[: len(triples)] > 0]]
        )
        found = np.unique(grams, return_counts=True)
        keys.append(found[0])
        counts.append(found[1])
    if len(keys) == 1:
        return keys[0], counts[0]
    return _merge(np.concatenate(keys), np.concatenate(counts))


def ranked(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams, most frequent first; equals in code-point order."""
    if len(keys) > RANKS:
        least = np.partition(counts, -RANKS)[-RANKS]
        keys, counts = keys[counts >= least], counts[counts >= least]
    return keys[np.lexsort((keys, -counts))][:RANKS]


@dataclass
class Profiles:
    """``places[i, k]``: rank of the i-th n-gram of ``grams`` in language k, RANKS if it has none."""

    languages: list[str]
    grams: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, lists: dict[str, np.ndarray]) -> Profiles:
        languages = sorted(lists)
        grams = np.unique(np.concatenate([np.zeros(0, np.int64), *lists.values()]))
        places = np.full((len(grams), len(languages)), RANKS)
        for k, language in enumerate(languages):
            places[np.searchsorted(grams, lists[language]), k] = np.arange(len(lists[language]))
        return cls(languages, grams, places)

    def identify(self, text: str | None) -> tuple[str, float]:
        """Language and score: how much nearer its profile is than the next (0 to 1).

        With a single language the score is its nearness itself.
        """
        own = ranked(*ngram_counts(text))
        if not len(own) or not self.languages:
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        places = np.where((self.grams[at] == own)[:, None], self.places[at], RANKS)
        apart = np.abs(places - np.arange(len(own))[:, None])
        distances = np.where(places == RANKS, RANKS, apart).sum(axis=0)
        nearest = int(distances.argmin())
        others = np.delete(distances, nearest)
        limit = others.min() if len(others) else RANKS * len(own)
        return self.languages[nearest], float(1 - distances[nearest] / limit) if limit else 0.0


def train(documents: DataFrame) -> Profiles:
    """Profiles of the languages in ``lang`` from the texts of ``documents`` (``doc_id``, ``text``, ``lang``)."""
    labelled = documents.filter("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("texts"))
    # The same share of each language's checksums, so that no language is gathered in one task.
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) / float(1 << 32)
    sample = (
        labelled.join(F.broadcast(sizes), "lang")  # one row per language
        .filter(share * F.col("texts") < TEXTS_PER_LANGUAGE)
        .select("lang", "text")
    )

    def count(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        found: dict[str, list] = {}
        for language, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            found.setdefault(language, []).append(ngram_counts(text))
        merged = {
            language: _merge(*(np.concatenate(side) for side in zip(*rows, strict=True)))
            for language, rows in found.items()
        }
        sizes = [len(keys) for keys, _ in merged.values()]
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(np.array(list(merged), dtype=object), sizes), pa.string()),
                pa.array(np.concatenate([keys for keys, _ in merged.values()])),
                pa.array(np.concatenate([counts for _, counts in merged.values()])),
            ],
            names=["lang", "gram", "n"],
        )

    counts = (
        map_batches(sample, count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= RANKS)
    lists: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "rank").collect():
        lists.setdefault(row["lang"], []).append(row["gram"])
    return Profiles.of({language: np.array(grams) for language, grams in lists.items()})


def identify_languages(documents: DataFrame, profiles: Profiles) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every text."""
    shared = documents.sparkSession.sparkContext.broadcast(profiles)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [shared.value.identify(text) for text in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array([language for language, _ in found], pa.string()),
                pa.array([score for _, score in found], pa.float64()),
            ],
            names=["doc_id", "lang_pred", "score"],
        )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return map_batches(rows, run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of all documents by profiles that saw no text of the held-out third."""
    documents = table(spark, tables_dir, "documents")
    profiles = train(documents.filter(~held_out()))
    return identify_languages(documents, profiles).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )
