import itertools
import random
from collections import Counter

from glyphgram.llm import spelling_variants as sv


def one_edit(a, b):
    """Plain check: one letter inserted, deleted or replaced."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(words):
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 6 and n >= 5}
    near = {w: [] for w in counts}
    for a, b in itertools.permutations(counts, 2):
        if one_edit(a, b):
            near[a].append(b)
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None
    rows = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, n, len(near[word]), form[word], counts.get(form[word]), root))
    return rows


def found(spark, words):
    df = spark.createDataFrame([(w, 0, "clash") for w in words], "word string, n int, node string")
    return {tuple(row) for row in sv.spelling_variants(df).collect()}


def test_equals_all_pairs(spark):
    chance = random.Random(5)
    words = []
    for _ in range(40):
        # Few letters, so that words repeat letters and lie close together.
        stem = "".join(chance.choice("abé") for _ in range(chance.randint(5, 9)))
        for n in (1, 5, 6, 30, 160):
            at = chance.randrange(len(stem))
            spelling = stem[:at] + chance.choice(["", "a", "b", "éb"]) + stem[at + chance.randint(0, 1) :]
            words += [spelling] * n
    expected = plain_variants(words)
    assert found(spark, words) == expected
    assert any(row[3] for row in expected) and any(row[5] not in (row[0], row[3]) for row in expected)


def test_words_longer_than_the_trie(spark, monkeypatch):
    monkeypatch.setattr(sv, "LONGEST", 10)
    long = "abcdefghij"  # as long as the trie goes
    words = []
    for word, n in [
        (long, 50), (long + "x", 5), ("y" + long, 6), (long[:-1], 7), (long * 3, 40),
        (long * 2 + "ab" + long[2:], 5), (long * 2 + "abx" + long[2:], 8), ("z" + long[1:], 5),
    ]:
        words += [word] * n
    assert found(spark, words) == plain_variants(words)


def test_odd_input(spark):
    assert found(spark, []) == set()
    assert found(spark, [None] * 9 + ["abcdef"] * 5 + ["short"] * 9) == {("abcdef", 5, 0, None, None, "abcdef")}


def test_runs_of_letters(spark):
    texts = [(1, "Ünderstand l'ÉCOLES, abcde x÷abcdef1ABCDEFG"), (2, None), (3, ""), (None, "Straßen")]
    df = spark.createDataFrame(texts, "doc_id long, text string")
    runs = sorted((row["doc_id"] or 0, row["word"]) for row in sv.letter_runs(df).collect())
    assert runs == sorted([(1, "Ünderstand"), (1, "Écoles"), (1, "x÷abcdef"), (1, "abcdefg"), (0, "straßen")])
