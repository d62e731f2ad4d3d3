"""Groups spelling variants of words by walking a trie stored as a table.

Every prefix of a word is a node of a trie; the edge table says which letter
leads from which node to which.  A state (word, position, node, edits) says
that the letters before the position, with that many edits, spell the node.
At each level, joins with its edges move all states one letter down: edited ones
along their own letter, unedited ones also along another letter (replacement) or
past their own (deletion).  States that use up their word at the end of another word
after one edit are its neighbours; an insertion is the other word's deletion.

An edit leaves the first or the second half of a word as it is.  Words
therefore start in the middle of two tries, one of words and one of reversed
words, below the crowded nodes near the root.

Texts that are null or hold no word add nothing.  Words of more than
``LONGEST`` letters would need one join for each letter; they are compared with
the words that share a half with them instead.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glyphgram.llm.storage import partitions, stored

LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS = 6
MIN_COUNT = 5
#: A word is taken for a variant of a neighbour that is at least so many times as frequent.
FACTOR = 5
LONGEST = 40


def letter_runs(texts: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """(doc_id, word): the runs of letters in ``text``, A to Z in lower case.

    Runs of fewer than ``min_letters`` are left out.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{min_letters},}}"), F.lit(0))
    upper = "".join(map(chr, range(65, 91)))
    return texts.select("doc_id", F.explode(runs).alias("word")).withColumn(
        "word", F.translate("word", upper, upper.lower())
    )


def _letter(word: str, position: Column) -> Column:
    return F.col(word).substr(position + 1, F.lit(1))


def _node(length: Column) -> Column:
    return F.xxhash64("backwards", F.left("word", length))


def _both_ways(words: DataFrame) -> DataFrame:
    """(backwards, word, start): words and reversed words, and where their edits may begin."""
    size = F.length("word")
    ways = F.array(
        F.struct(F.lit(False).alias("backwards"), "word", F.floor(size / 2).alias("start")),
        F.struct(
            F.lit(True).alias("backwards"),
            F.reverse("word").alias("word"),
            F.ceil(size / 2).alias("start"),
        ),
    )
    return words.select(F.inline(ways)).withColumn("start", F.col("start").cast("int"))


def _edges(spelled: DataFrame, first: int) -> DataFrame:
    """(depth, node, letter, child, whole): ``whole`` is the word that ends at the child."""
    steps = spelled.select(
        "backwards", "word", F.explode(F.sequence(F.lit(first), F.length("word") - 1)).alias("depth")
    )
    whole = F.when(F.length("word") == F.col("depth") + 1, F.col("word"))
    return (
        steps.select(
            "depth",
            _node(F.col("depth")).alias("node"),
            _letter("word", F.col("depth")).alias("letter"),
            _node(F.col("depth") + 1).alias("child"),
            whole.alias("whole"),
        )
        .groupBy("depth", "node", "letter", "child")
        .agg(F.max("whole").alias("whole"))
    )


def _first_edits(words: DataFrame, edges: DataFrame, depth: int) -> DataFrame:
    """States of ``words`` whose first edit is at the letter after ``depth``.

    ``near`` is set on those that end at a neighbour.
    """
    size, letter = F.length("word"), F.col("letter")
    own, following = _letter("word", F.lit(depth)), _letter("word", F.lit(depth + 1))

    def moved(applies: Column, letters: int) -> Column:
        after = F.lit(depth + letters)
        near = F.when(after == size, F.col("whole")).alias("near")
        return F.when(applies, F.struct(after.alias("position"), near))

    moves = F.array(
        # Replacement; the other word of the pair finds the opposite one.
        moved(letter > own, 1),
        # Deletion of a letter, then of the last one.
        moved(letter == following, 2),
        moved((letter == own) & (size == depth + 2), 2),
    )
    return (
        words.join(edges, "node")
        .select("backwards", "word", F.col("child").alias("node"), F.explode(F.filter(moves, F.isnotnull)).alias("to"))
        .select("backwards", "word", "node", "to.*")
    )


def _own_letter(states: DataFrame, edges: DataFrame) -> DataFrame:
    """Edited states moved along their own next letter; those without such an edge end."""
    after = F.col("position") + 1
    return (
        states.filter("near is null")
        .withColumn("letter", _letter("word", F.col("position")))
        .join(edges, ["node", "letter"])
        .select(
            "backwards",
            "word",
            F.col("child").alias("node"),
            after.alias("position"),
            F.when(after == F.length("word"), F.col("whole")).alias("near"),
        )
    )


def _trie_pairs(words: DataFrame, min_letters: int) -> DataFrame:
    """(word, near) one edit apart, each pair once or more, by walking both tries."""
    spark = words.sparkSession
    tasks = partitions(spark)
    spelled = stored(_both_ways(words).repartition(tasks, "word"), "trie_words")
    first = min_letters // 2
    # In order of depth, so that a level's join skips the pages of the others.
    edges = stored(_edges(spelled, first).sortWithinPartitions("depth"), "trie_edges")
    deepest = edges.agg(F.max("depth")).first()[0]
    state = "backwards boolean, word string, node long, position int, near string"
    states = pairs = spark.createDataFrame([], state)
    for depth in range(first, (deepest or 0) + 1):
        level = edges.filter(F.col("depth") == depth).drop("depth")
        unedited = spelled.filter((F.col("start") <= depth) & (F.length("word") > depth)).select(
            "backwards", "word", _node(F.lit(depth)).alias("node")
        )
        moved = _first_edits(unedited, level, depth).unionByName(_own_letter(states, level))
        states = stored(moved.filter("near is not null or position < length(word)"), "trie_states")
        pairs = pairs.unionByName(states.filter("near is not null"))

    def forwards(word: str) -> Column:
        return F.when(F.col("backwards"), F.reverse(word)).otherwise(F.col(word)).alias(word)

    return pairs.select(forwards("word"), forwards("near"))


def _half_pairs(words: DataFrame) -> DataFrame:
    """(word, near) that share a half and may be one edit apart."""
    size = F.length("word")
    halves = [
        F.struct(F.lit(way).alias("way"), length.cast("int").alias("size"), F.xxhash64(half(length)).alias("half"))
        for way, half, length in (
            (0, lambda n: F.left("word", n), F.floor(size / 2)),
            (0, lambda n: F.left("word", n), F.floor((size + 1) / 2)),
            (1, lambda n: F.right("word", n), F.ceil(size / 2)),
            (1, lambda n: F.right("word", n), F.ceil((size + 1) / 2)),
        )
    ]
    keyed = words.select("word", F.inline(F.array_distinct(F.array(*halves))))
    return keyed.join(keyed.withColumnRenamed("word", "near"), ["way", "size", "half"]).select(
        "word", "near"
    )


def near_words(words: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """(word, near): distinct words one inserted, deleted or replaced letter apart, both ways round.

    ``min_letters`` is the length of the shortest word, four at least.
    """
    size = F.length("word")
    found = _trie_pairs(words.filter(size <= LONGEST), min_letters).unionByName(
        _half_pairs(words.filter(size >= LONGEST))
    )
    turned = found.select(F.col("near").alias("word"), F.col("word").alias("near"))
    # Nodes are known by a hash; the distance rules out words that share one by chance.
    return found.unionByName(turned).distinct().filter(F.levenshtein("word", "near", 1) == 1)


def spelling_variants(
    occurrences: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT
) -> DataFrame:
    """One row per distinct word of ``occurrences`` (``word``) that is long and frequent enough.

    Returns ``word``, ``n`` (occurrences), ``n_near`` (words one edit away),
    ``form`` (the most frequent of them, the first in code-point order among
    equals, if at least ``FACTOR`` times as frequent as the word; else null),
    ``form_n`` (its occurrences) and ``root`` (where following forms ends; the
    word itself if it has none).
    """
    words = stored(
        occurrences.filter(F.length("word") >= min_letters)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= min_count),
        "word_counts",
    )
    near = near_words(words.select("word"), min_letters)
    best = (
        near.join(words.withColumnRenamed("word", "near"), "near")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("n")).alias("rarity"), "near")).alias("best"))
        .select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.rarity")).alias("form_n"))
    )
    frequent = F.col("form_n") >= FACTOR * F.col("n")
    formed = stored(
        words.join(best, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, F.col("form")).alias("form"),
            F.when(frequent, F.col("form_n")).alias("form_n"),
        ),
        "word_forms",
    )
    links = formed.filter("form is not null").select(F.col("word").alias("root"), F.col("form").alias("next"))
    # Each form is FACTOR times as frequent as the word before it, so chains are short.
    highest = words.agg(F.max("n")).first()[0] or min_count
    chains = formed.withColumn("root", F.coalesce("form", "word"))
    for _ in range(int(math.log(highest / min_count, FACTOR) + 1e-9)):
        chains = chains.join(links, "root", "left").withColumn("root", F.coalesce("next", "root")).drop("next")
    return chains.select("word", "n", "n_near", "form", "form_n", "root")
