from collections import Counter

import numpy as np

from glyphgram.llm import language_profiles as lp


def plain_grams(text):
    """Letters, pairs and triples of each word between two blanks, by plain counting."""
    counts = Counter()
    words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
    for word in words:
        padded = f" {word} "
        for n in (1, 2, 3):
            counts.update(padded[i : i + n] for i in range(len(padded) - n + 1))
    del counts[" "]
    return counts


def as_keys(grams):
    keys = {}
    for gram, n in grams.items():
        key = 0
        for c in gram:
            key = key << lp.BITS | (0 if c == " " else ord(c))
        keys[key] = keys.get(key, 0) + n
    return keys


def test_counts_equal_plain_counts(monkeypatch):
    text = "Ein Haus, 2 Häuser\n\n𐐨𐐩 o'clock — L'été…"
    for piece in (lp.PIECE, 7):
        monkeypatch.setattr(lp, "PIECE", piece)
        keys, counts = lp.ngram_counts(text)
        assert dict(zip(keys.tolist(), counts.tolist(), strict=True)) == as_keys(plain_grams(text))


def test_distance_equals_plain_distance():
    texts = {"a": "the cat and the dog and the hen", "b": "le chat et le chien et la poule"}
    profiles = lp.Profiles.of({k: lp.ranked(*lp.ngram_counts(t)) for k, t in texts.items()})
    own = lp.ranked(*lp.ngram_counts("the chien")).tolist()
    distance = {}
    for language, text in texts.items():
        order = lp.ranked(*lp.ngram_counts(text)).tolist()
        distance[language] = sum(abs(order.index(g) - i) if g in order else lp.RANKS for i, g in enumerate(own))
    near, far = sorted(distance, key=distance.get)
    assert profiles.identify("the chien") == (near, 1 - distance[near] / distance[far])
    assert profiles.identify("12 ?") == profiles.identify(None) == ("und", 0.0)


def test_held_out_accuracy(spark, data_root):
    tables = str(data_root / "sf0.01")
    out = lp.document_languages(spark, tables).filter("held_out")
    truth = spark.read.parquet(f"{tables}/documents.parquet").filter("n_chars >= 40").select("doc_id", "lang")
    rows = out.join(truth, "doc_id").collect()
    assert len(rows) > 250
    assert np.mean([row["lang_pred"] == row["lang"] for row in rows]) >= 0.98
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_odd_rows(spark):
    rows = [(1, "hello there", "en", "x"), (1, "hello there", "en", "x"), (None, None, "en", None), (3, "", None, None), (4, "bon", "fr", None), (5, "ab", None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, texts string")
    out = sorted((r["doc_id"] or 0, r["lang_pred"]) for r in lp.identify_languages(df, lp.train(df)).collect())
    assert [lang for _, lang in out] == ["und", "en", "en", "und", "fr", out[-1][1]]
    nothing = lp.identify_languages(df, lp.train(df.limit(0))).collect()
    assert len(nothing) == 6 and {r["lang_pred"] for r in nothing} == {"und"}
