"""Straightforward single-process versions of the corpus jobs, for tests.

They walk the rows in Python with the standard library, one file at a
time, so they are easy to check by eye and independent of the Spark plans.
"""

import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

NUM, SYM, OTH = "■", "▲", "●"
CLAUSE = ",.?!;:，。！？；："
TAG = re.compile(r" ?/[a-zA-Z]{1,5} ?")
NUMBER = re.compile(r"[0-9]+[.,]?[0-9]*")
OTHER_TWO = re.compile(r"[^一-鿿■a-zA-Z ]")
OTHER_THREE = re.compile(r"[^一-鿿■a-zA-Z ,.?!;:，。！？；：]")
CLAUSE_RE = re.compile(r"[,.?!;:，。！？；：]")


def decode(raw):
    if raw is None:
        return None
    text = raw.decode("gbk", errors="replace")
    return text[:-1] if text.endswith("\r") else text


def collapse(text, mark):
    return re.sub(f"{mark}(?: ?{mark})*+", mark, text)


def clean(text, three_class=False):
    if text is None:
        return None
    t = TAG.sub("", text)
    t = NUMBER.sub(NUM, t)
    if three_class:
        t = OTHER_THREE.sub(OTH, t)
        t = CLAUSE_RE.sub(SYM, t)
        for m in (SYM, NUM, OTH):
            t = collapse(t, m)
    else:
        t = OTHER_TWO.sub(SYM, t)
        for m in (SYM, NUM):
            t = collapse(t, m)
    return t


def distinct_lines(tables_dir):
    rows = pq.read_table(f"{tables_dir}/corpus_lines.parquet").to_pylist()
    seen = {}
    for r in rows:
        seen.setdefault(r["line_id"], r)
    return list(seen.values())


def stitched(tables_dir, three_class=False):
    """{file_path: text} for files with at least one non-null line."""
    markers = (SYM, NUM, OTH) if three_class else (SYM, NUM)
    per_file = defaultdict(list)
    for r in distinct_lines(tables_dir):
        if r["raw"] is None:
            continue
        per_file[r["file_path"]].append((r["line_no"], clean(decode(r["raw"]), three_class)))
    texts = {}
    for path, lines in per_file.items():
        joined = "".join(t for _, t in sorted(lines))
        for m in markers:
            joined = re.sub(f"{m}{m}+", m, joined)
        texts[path] = joined
    return texts


def ngram_counts(texts, start=1, end=3):
    c = Counter()
    for text in texts.values():
        for n in range(start, end + 1):
            for i in range(len(text) - n + 1):
                c[text[i : i + n]] += 1
    return c
