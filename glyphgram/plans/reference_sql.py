"""Reference SQL (DuckDB dialect) stating what several jobs compute.

Each constant is a self-contained query over the input tables registered as
views under their own names.  The test suite runs them in DuckDB and compares
with the Spark jobs, so the formulas are checked by a second engine.
"""

from __future__ import annotations

_HIST = "SELECT n, cnt AS r, count(*) AS n_r FROM {src} GROUP BY n, cnt"


def _merged(start: int = 1, end: int = 5, unify: bool = True) -> str:
    key = "replace(ngram, '●', '▲')" if unify else "ngram"
    return f"""
    SELECT CAST(length(k) AS INTEGER) AS n, k AS ngram, CAST(sum(cnt) AS BIGINT) AS cnt
    FROM (SELECT {key} AS k, cnt
          FROM (SELECT DISTINCT shard, ngram, cnt FROM count_shards)
          WHERE length(ngram) BETWEEN {start} AND {end})
    GROUP BY k"""


def _discounts(hist: str, clamp: bool = False) -> str:
    steps = ", ".join(
        f"CASE WHEN s{i}.n_r IS NOT NULL THEN (h.r + 1) * s{i}.n_r::DOUBLE / h.n_r END"
        for i in range(1, 5)
    )
    joins = " ".join(
        f"LEFT JOIN {hist} s{i} ON s{i}.n = h.n AND s{i}.r = h.r + {i}" for i in range(1, 5)
    )
    floors = ", ".join(f"b{b}.n_r" for b in range(8, 13))
    floor_joins = " ".join(
        f"LEFT JOIN {hist} b{b} ON b{b}.n = h.n AND b{b}.r = {b}" for b in range(8, 13)
    )
    discount = (
        "CASE WHEN a IS NULL OR a = 1 THEN 1.0 ELSE (r_star / r - a) / (1 - a) END"
    )
    if clamp:
        discount = f"CASE WHEN ({discount}) <= 0 OR ({discount}) > 1 THEN 1.0 ELSE {discount} END"
    return f"""
    SELECT n, r, r_star, a, {discount} AS discount FROM (
      SELECT h.n, h.r, COALESCE({steps}, h.r::DOUBLE) AS r_star,
             8.0 * COALESCE({floors}, 0) / one.n_r AS a
      FROM {hist} h {joins} {floor_joins}
      LEFT JOIN {hist} one ON one.n = h.n AND one.r = 1
      WHERE h.n > 1 AND h.r <= 7)"""


def _probs(counts: str, min_count: int = 3, clamp: bool = False) -> str:
    return f"""
    WITH c AS ({counts}),
    h AS ({_HIST.format(src='c')}),
    d AS ({_discounts('h', clamp)}),
    m AS (SELECT n, ngram, cnt,
                 cnt::DOUBLE / sum(cnt) OVER (PARTITION BY n, left(ngram, length(ngram) - 1)) AS mle
          FROM c)
    SELECT m.n, m.ngram, m.cnt,
           CASE WHEN m.n = 1 OR m.cnt > 7 THEN mle
                WHEN mle * COALESCE(d.discount, 1.0) > 1 THEN 1.0
                ELSE mle * COALESCE(d.discount, 1.0) END AS prob
    FROM m LEFT JOIN d ON d.n = m.n AND d.r = m.cnt
    WHERE m.cnt >= {min_count}"""


def _suffix(probs: str, start: int = 1, end: int = 5) -> str:
    return f"""
    WITH p AS ({probs})
    SELECT a.n, a.ngram, a.prob, COALESCE(b.prob, 0.0) AS suffix_prob
    FROM p a LEFT JOIN (SELECT ngram, prob FROM p WHERE n < {end}) b
      ON b.ngram = substr(a.ngram, 2)
    WHERE a.n > {start} AND a.n <= {end}"""


def _backoff(suffix: str) -> str:
    return f"""
    SELECT context,
           CASE WHEN s >= 1 - 1e-12 OR t >= 1 - 1e-12 THEN -6.0
                ELSE log10(1 - s) - log10(1 - t) END AS log10_backoff
    FROM (SELECT left(ngram, length(ngram) - 1) AS context, sum(prob) AS s, sum(suffix_prob) AS t
          FROM ({suffix}) WHERE n > 1 GROUP BY 1)"""


def _model(probs: str, backoff: str, min_count: int = 3) -> str:
    return f"""
    WITH p AS ({probs}), b AS ({backoff})
    SELECT reverse(p.ngram) AS rev_ngram, p.ngram, p.n, p.cnt, p.prob,
           CASE WHEN p.prob > 0 THEN log10(p.prob) END AS log10_prob, b.log10_backoff
    FROM p LEFT JOIN b ON b.context = p.ngram
    WHERE p.cnt >= {min_count}"""


def _clean_document(col: str) -> str:
    t = f"regexp_replace({col}, ' ?/[a-zA-Z]{{1,5}} ?', '', 'g')"
    t = f"regexp_replace({t}, '[0-9]+[.,]?[0-9]*', '■', 'g')"
    t = f"regexp_replace({t}, '[^\\x{{4e00}}-\\x{{9fff}}■a-zA-Z \\r\\n]', '▲', 'g')"
    t = f"regexp_replace({t}, '▲(?: ?▲)*', '▲', 'g')"
    t = f"regexp_replace({t}, '■(?: ?■)*', '■', 'g')"
    t = f"regexp_replace({t}, '[\\r\\n]', '', 'g')"
    t = f"regexp_replace({t}, '▲▲+', '▲', 'g')"
    return f"regexp_replace({t}, '■■+', '■', 'g')"


def _slices(n: int) -> str:
    parts = " || ".join(f"ch[i + {j}]" for j in range(n))
    return f"list_transform(range(1, len(ch) - {n - 2}), lambda i: {parts})"


DOCUMENT_NGRAM_COUNTS = f"""
WITH t AS (SELECT string_split({_clean_document('text')}, '') AS ch
           FROM documents WHERE text IS NOT NULL),
g AS (SELECT unnest(list_concat(ch, {_slices(2)}, {_slices(3)})) AS ngram
      FROM t WHERE len(ch) > 0 AND ch[1] <> '')
SELECT CAST(length(ngram) AS INTEGER) AS n, ngram, CAST(count(*) AS BIGINT) AS cnt
FROM g GROUP BY ngram"""

MERGED_COUNTS = _merged()
MERGED_COUNTS_EXACT_KEYS = _merged(1, 10**6, unify=False)
MERGED_HISTOGRAM_ORDERS_1_3 = (
    f"WITH c AS ({_merged()}) SELECT n, r, n_r FROM ({_HIST.format(src='c')}) WHERE n BETWEEN 1 AND 3"
)
MERGED_PROBS = _probs(_merged())
MERGED_PROBS_CLAMPED = _probs(_merged(), clamp=True)
MERGED_SUFFIX_PROBS = _suffix(_probs(_merged()))
MERGED_BACKOFF = _backoff(_suffix(_probs(_merged())))
MERGED_MODEL = _model(_probs(_merged()), _backoff(_suffix(_probs(_merged()))))
MERGED_DISCOUNTS = f"WITH c AS ({_merged()}), h AS ({_HIST.format(src='c')}) {_discounts('h')}"
MERGED_CONDITIONAL_PROBS = f"""
WITH c AS ({_merged()})
SELECT n, ngram, left(ngram, length(ngram) - 1) AS context, cnt,
       cnt::DOUBLE / sum(cnt) OVER (PARTITION BY n, left(ngram, length(ngram) - 1)) AS mle
FROM c"""
MERGED_GOOD_TURING_COUNTS = f"""
WITH c AS ({_merged()}), h AS ({_HIST.format(src='c')}), d AS ({_discounts('h')})
SELECT c.n, c.ngram, c.cnt,
       CASE WHEN c.n > 1 AND c.cnt <= 7 AND d.r_star IS NOT NULL THEN d.r_star ELSE c.cnt::DOUBLE END AS r_star
FROM c LEFT JOIN d ON d.n = c.n AND d.r = c.cnt"""
DOCUMENT_MODEL = _model(
    _probs(DOCUMENT_NGRAM_COUNTS),
    _backoff(_suffix(_probs(DOCUMENT_NGRAM_COUNTS), 1, 3)),
)
SHARD_ORDERS_2_4 = """
SELECT shard, CAST(length(ngram) AS INTEGER) AS n, ngram, cnt
FROM count_shards WHERE length(ngram) BETWEEN 2 AND 4"""
UNIFIED_3CLASS_SHARD = f"""
SELECT CAST(length(k) AS INTEGER) AS n, k AS ngram, CAST(sum(cnt) AS BIGINT) AS cnt
FROM (SELECT replace(ngram, '●', '▲') AS k, cnt
      FROM (SELECT DISTINCT shard, ngram, cnt FROM count_shards WHERE shard = 'run000_3_3class'))
GROUP BY k"""
PRUNED_MERGED_COUNTS = f"SELECT * FROM ({_merged()}) WHERE cnt >= 3"
SHARD_OVERLAP = """
SELECT CAST(length(ngram) AS INTEGER) AS n, k AS n_shards, count(*) AS n_ngrams
FROM (SELECT ngram, count(DISTINCT shard) AS k FROM count_shards GROUP BY ngram)
GROUP BY 1, 2"""
NONPOSITIVE_PROBS = f"""
SELECT n, count(*) AS n_rows, count(*) FILTER (WHERE prob <= 0) AS n_nonpositive,
       min(prob) AS min_prob, count(*) FILTER (WHERE prob = 1.0) AS n_capped
FROM ({_probs(_merged())}) GROUP BY n"""
MLE_SUMS = f"""
SELECT n, context, count(*) AS n_continuations, sum(mle) AS mle_sum
FROM ({MERGED_CONDITIONAL_PROBS}) GROUP BY n, context"""
HISTOGRAM_GAPS = f"""
WITH c AS ({_merged()}), h AS ({_HIST.format(src='c')})
SELECT o.n, r.r FROM (SELECT DISTINCT n FROM h) o, range(1, 13) r(r)
WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.n = o.n AND h.r = r.r)"""

_INT = "'[+-]?[0-9]+'"
_NUM = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _f(i: int) -> str:
    return f"string_split(rec_value, '\t')[{i}]"


_SIZE = "len(string_split(rec_value, '\t'))"

IMPORTED_COUNTS = f"""
SELECT path, CAST(length(rec_key) AS INTEGER) AS n, rec_key AS ngram, CAST(rec_value AS BIGINT) AS cnt
FROM stage_records WHERE kind = 'counts' AND regexp_full_match(rec_value, {_INT})"""
IMPORTED_PROBS = f"""
SELECT path, CAST(length(rec_key) AS INTEGER) AS n, rec_key AS ngram,
       CAST({_f(2)} AS BIGINT) AS cnt, CAST({_f(1)} AS DOUBLE) AS prob
FROM stage_records WHERE kind = 'probs' AND rec_value IS NOT NULL AND {_SIZE} = 2
  AND regexp_full_match({_f(1)}, {_NUM}) AND regexp_full_match({_f(2)}, {_INT})"""
IMPORTED_SUFFIX_PROBS = f"""
SELECT path, CAST(length(rec_key) AS INTEGER) AS n, rec_key AS ngram,
       CAST({_f(1)} AS DOUBLE) AS prob, CAST({_f(2)} AS DOUBLE) AS suffix_prob
FROM stage_records WHERE kind = 'suffix_probs' AND rec_value IS NOT NULL AND {_SIZE} = 2
  AND regexp_full_match({_f(1)}, {_NUM}) AND regexp_full_match({_f(2)}, {_NUM})"""
IMPORTED_BACKOFF = f"""
SELECT path, rec_key AS context, CAST(rec_value AS DOUBLE) AS log10_backoff
FROM stage_records WHERE kind = 'backoff' AND regexp_full_match(rec_value, {_NUM})"""
IMPORTED_MODEL = f"""
SELECT path, rec_key AS rev_ngram, reverse(rec_key) AS ngram, CAST(length(rec_key) AS INTEGER) AS n,
       CAST({_f(2)} AS BIGINT) AS cnt,
       CASE WHEN {_f(1)} <> 'NaN' THEN CAST({_f(1)} AS DOUBLE) END AS log10_prob,
       CASE WHEN {_SIZE} = 3 THEN CAST({_f(3)} AS DOUBLE) END AS log10_backoff
FROM stage_records WHERE kind = 'model' AND rec_value IS NOT NULL AND {_SIZE} IN (2, 3)
  AND (regexp_full_match({_f(1)}, {_NUM}) OR {_f(1)} = 'NaN')
  AND regexp_full_match({_f(2)}, {_INT})
  AND ({_SIZE} = 2 OR regexp_full_match({_f(3)}, {_NUM}))"""
IMPORTED_COC = f"""
SELECT path, CAST(string_split(rec_key, '\t')[1] AS INTEGER) AS n,
       CAST(string_split(rec_key, '\t')[2] AS BIGINT) AS r, CAST(rec_value AS BIGINT) AS n_r
FROM stage_records WHERE kind = 'coc' AND len(string_split(rec_key, '\t')) = 2
  AND regexp_full_match(string_split(rec_key, '\t')[1], {_INT})
  AND regexp_full_match(string_split(rec_key, '\t')[2], {_INT})
  AND regexp_full_match(rec_value, {_INT})"""
STAGE_COUNT_PROBS = _probs(
    f"""SELECT CAST(length(ngram) AS INTEGER) AS n, ngram, CAST(sum(cnt) AS BIGINT) AS cnt
        FROM ({IMPORTED_COUNTS}) WHERE n BETWEEN 1 AND 5 GROUP BY ngram"""
)
STAGE_SUFFIX_BACKOFF = _backoff(IMPORTED_SUFFIX_PROBS)
