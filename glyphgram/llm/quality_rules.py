"""Quality rules that compare a text's make-up with that of its language.

Two histograms describe a text: its characters by class, and its common words.
The reference of a language is the mean histogram over all its distinct texts,
so neither long texts nor groups of copies dominate it.  A text is rejected if
its Jensen-Shannon distances to the reference are too large.

Short texts have noisy histograms, so each distance counts only from a minimum
length on.  Null and empty texts have no words and fail the base rules.  A null
``lang`` is a language of its own.
"""

from __future__ import annotations

import functools
import re
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphgram.llm.storage import map_batches, stored
from glyphgram.plans.common import table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BLANK = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

#: Frequent function words of English, German, French and Spanish.
COMMON_WORDS = """
the of and to in a is that for on was with as are be at by this from or it an
der die und den das von zu mit sich des auf für ist im dem nicht ein eine auch
le la les et de un une du en est que qui dans pour pas sur au par plus ne
el los las y que por con para del se una lo su al como es
""".split()
WORD_BIN = {word: k for k, word in enumerate(dict.fromkeys(COMMON_WORDS), start=1)}
WORD_BINS = len(WORD_BIN) + 1  # bin 0: all other words

#: Character classes by Unicode category; everything else is "other".
CLASSES = {"Ll": 0, "Lo": 0, "Lm": 0, "Mn": 0, "Mc": 0, "Lu": 1, "Lt": 1, "Nd": 2, "Zs": 3, "Cc": 3}
PUNCTUATION, OTHER = 4, 5
CLASS_BINS = 6
PROSE_MARKS = ".,;:!?'\"-()"

#: From this many words on, a text is judged by the mean of both distances.  Its
#: limit falls with the square root of the length, as sampling noise does.
MIN_COMMON_WORDS = 50
MAX_MEAN_DISTANCE = 0.185
NOISE_OFFSET, NOISE = 0.06, 1.7
#: Prose that switches language has other common words but normal characters.
NORMAL_CLASS_DISTANCE = 0.14
#: Shorter texts are judged by their characters alone, from this length on.
MIN_CLASS_CHARS = 200
MAX_CLASS_DISTANCE = 0.34

PROFILE = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "classes array<int>, words array<int>"
)


@functools.cache
def character_classes() -> np.ndarray:
    """Class of every code point."""
    table = np.full(0x110000, OTHER, dtype=np.uint8)
    for code in range(0x110000):
        table[code] = CLASSES.get(unicodedata.category(chr(code)), OTHER)
    table[[ord(mark) for mark in PROSE_MARKS]] = PUNCTUATION
    return table


def repeated_words(words: list[str], window: int = REPEAT_WINDOW) -> int:
    """Words that lie in a ``window``-word run found twice or more in the text.

    Runs get equal numbers when equal: numbers of single words are paired into
    numbers of two, four and eight words.
    """
    if len(words) <= window:
        return 0
    numbers: dict[str, int] = {}
    runs = np.array([numbers.setdefault(word, len(numbers)) for word in words], dtype=np.int64)
    length = 1
    while length < window:
        pairs = runs[:-length] * len(words) + runs[length:]
        _, runs, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        length *= 2
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    starts = np.flatnonzero(counts[runs] > 1)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def profile(text: str | None) -> tuple:
    """Base counts and both histograms of one text."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if line.strip(BLANK)]
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    bins = WORD_BIN.get
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        np.bincount(character_classes()[codes], minlength=CLASS_BINS).tolist(),
        np.bincount(
            np.array([bins(word, 0) for word in WORD.findall(text.lower())], dtype=np.int64),
            minlength=WORD_BINS,
        ).tolist(),
    )


def text_profiles(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, a text digest, base counts and histograms of every document."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = list(zip(*map(profile, batch.column("text").to_pylist()), strict=True))
        types = [pa.int64()] * 5 + [pa.list_(pa.int32())] * 2
        return pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), batch.column(2)]
            + [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
            names=["doc_id", "lang", "digest"] + [part.split()[0] for part in PROFILE.split(", ")],
        )

    return map_batches(
        documents.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col("lang").cast("string").alias("lang"),
            F.xxhash64("text").alias("digest"),
            "text",
        ),
        run,
        f"doc_id long, lang string, digest long, {PROFILE}",
    )


def _histograms(batch: pa.RecordBatch, column: str, bins: int) -> np.ndarray:
    counts = batch.column(column).flatten().to_numpy(zero_copy_only=False)
    counts = counts.reshape(-1, bins).astype(float)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def language_references(profiles: DataFrame) -> DataFrame:
    """Mean histograms of each language over its distinct, long enough texts."""

    def sums(batch: pa.RecordBatch) -> pa.RecordBatch:
        both = np.hstack(
            [_histograms(batch, "classes", CLASS_BINS), _histograms(batch, "words", WORD_BINS)]
        )
        languages = np.array([lang or "" for lang in batch.column("lang").to_pylist()])
        found, groups = np.unique(languages, return_inverse=True)
        totals = np.zeros((len(found), both.shape[1]))
        np.add.at(totals, groups, both)
        rows = np.repeat(np.arange(len(found)), both.shape[1])
        return pa.RecordBatch.from_arrays(
            [
                pa.array(found[rows].tolist(), pa.string()),
                pa.array(np.tile(np.arange(both.shape[1]), len(found)), pa.int32()),
                pa.array(totals.reshape(-1), pa.float64()),
            ],
            names=["lang", "bin", "total"],
        )

    typical = profiles.filter(F.col("n_words") >= MIN_COMMON_WORDS).dropDuplicates(["lang", "digest"])
    summed = map_batches(
        typical.select("lang", "classes", "words"), sums, "lang string, bin int, total double"
    )
    return (
        summed.groupBy("lang", "bin")
        .agg(F.sum("total").alias("total"))
        .groupBy("lang")
        .agg(F.array_sort(F.collect_list(F.struct("bin", "total"))).alias("bins"))
        .select(F.col("lang").alias("ref_lang"), F.col("bins.total").alias("reference"))
    )


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, 0 to 1) between the rows of two arrays."""
    middle = (p + q) / 2

    def divergence(a: np.ndarray) -> np.ndarray:
        ratio = np.where(a > 0, a / np.where(middle > 0, middle, 1), 1)
        return (a * np.log2(ratio)).sum(axis=1)

    return np.sqrt(np.maximum((divergence(p) + divergence(q)) / 2, 0))


def judge_quality(documents: DataFrame) -> DataFrame:
    """Base counts, both distances and the verdict ``kept`` for every document.

    A distance is null where the text is too short for it, or where no text of
    the language is long enough to give a reference.
    """
    profiles = stored(text_profiles(documents), "quality_profiles")
    references = language_references(profiles)

    def distances(batch: pa.RecordBatch) -> pa.RecordBatch:
        references = batch.column("reference").to_pylist()
        empty = [0.0] * (CLASS_BINS + WORD_BINS)
        reference = np.array([r or empty for r in references]).reshape(-1, len(empty))
        known = reference.sum(axis=1) > 0
        out = []
        for column, at, bins, enough in (
            ("classes", 0, CLASS_BINS, batch.column("chars").to_numpy() >= MIN_CLASS_CHARS),
            ("words", CLASS_BINS, WORD_BINS, batch.column("n_words").to_numpy() >= MIN_COMMON_WORDS),
        ):
            wanted = reference[:, at : at + bins]
            wanted = wanted / np.maximum(wanted.sum(axis=1, keepdims=True), 1e-300)
            distance = jensen_shannon(_histograms(batch, column, bins), wanted)
            out.append(pa.array(distance, pa.float64(), mask=~(enough & known)))
        kept = [c for c in batch.schema.names if c not in ("classes", "words", "reference", "chars")]
        return pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in kept), *out],
            names=[*kept, "class_distance", "word_distance"],
        )

    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    judged = map_batches(
        profiles.join(references, F.coalesce("lang", F.lit("")) == F.col("ref_lang"), "left").select(
            "doc_id",
            *(part.split()[0] for part in counts.split(", ")),
            "classes",
            "words",
            "reference",
            F.aggregate("classes", F.lit(0), lambda total, n: total + n).alias("chars"),
        ),
        distances,
        f"doc_id long, {counts}, class_distance double, word_distance double",
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    limit = F.greatest(F.lit(MAX_MEAN_DISTANCE), NOISE_OFFSET + NOISE / F.sqrt("n_words"))
    normal = F.coalesce(
        (F.col("class_distance") <= NORMAL_CLASS_DISTANCE)
        | ((F.col("class_distance") + F.col("word_distance")) / 2 <= limit),
        F.col("class_distance") <= MAX_CLASS_DISTANCE,
        F.lit(True),
    )
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & normal)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document against its language's reference histograms."""
    return judge_quality(table(spark, tables_dir, "documents"))
