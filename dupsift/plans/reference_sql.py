"""Reference SQL (DuckDB dialect) stating what the table jobs return.

Each constant is a standalone query over views named after the input tables
(corpus_docs, hub_records, minhash_coefficients, link_edges, ...). They are
written for clarity, not speed, and serve as independent checks of the Spark
jobs on small tables. DuckDB's regex engine has no Alphabetic property class,
so job tokens use letters plus letter-numbers (\\p{L}\\p{Nl}), which agree on
the character sets these tables use.
"""

from __future__ import annotations

# Job tokens: alphabetic runs, with a leading empty token after a leading separator.
_JOB_TOKENS = r"""
job_tokens AS (
  SELECT doc_id, CASE
      WHEN text IS NULL THEN []::VARCHAR[]
      WHEN text = '' THEN ['']
      WHEN regexp_matches(text, '^[^\p{L}\p{Nl}0-9]')
           AND len(regexp_extract_all(text, '[\p{L}\p{Nl}0-9]+')) > 0
        THEN list_prepend('', regexp_extract_all(text, '[\p{L}\p{Nl}0-9]+'))
      ELSE regexp_extract_all(text, '[\p{L}\p{Nl}0-9]+') END AS tokens
  FROM corpus_docs
)"""

_JOB_SHINGLES = """
job_shingles AS (
  SELECT doc_id, (i - 1)::INTEGER AS pos, array_to_string(tokens[i:i + 2], ' ') AS shingle
  FROM (SELECT doc_id, tokens, unnest(range(1, len(tokens) - 1)) AS i FROM job_tokens WHERE len(tokens) >= 3)
)"""

_JOB_HASHES = """
job_hashes AS (
  SELECT doc_id, pos, CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END AS hash
  FROM (SELECT doc_id, pos, ('0x' || sha1(shingle)[1:8])::BIGINT AS u FROM job_shingles)
)"""

# Signed MinHash: wrap h*a+b to signed 64 bits, signed remainder by 2^61-1,
# minimum, then the low 32 bits as a signed int; -1 in every slot without shingles.
_JOB_SIGNATURES = """
coef AS (SELECT slot, a::HUGEINT AS a, b::HUGEINT AS b FROM minhash_coefficients WHERE slot < 32),
job_wrapped AS (
  SELECT doc_id, slot, (((hash::HUGEINT * a + b) % 18446744073709551616) + 18446744073709551616)
                       % 18446744073709551616 AS w
  FROM job_hashes CROSS JOIN coef
),
job_slot_min AS (
  SELECT doc_id, slot,
         min((CASE WHEN w >= 9223372036854775808 THEN w - 18446744073709551616 ELSE w END)
             % 2305843009213693951) AS m
  FROM job_wrapped GROUP BY doc_id, slot
),
job_slots AS (
  SELECT d.doc_id, c.slot,
         coalesce(CASE WHEN ((m % 4294967296) + 4294967296) % 4294967296 >= 2147483648
                       THEN ((m % 4294967296) + 4294967296) % 4294967296 - 4294967296
                       ELSE ((m % 4294967296) + 4294967296) % 4294967296 END, -1)::BIGINT AS v
  FROM corpus_docs d CROSS JOIN coef c LEFT JOIN job_slot_min s ON s.doc_id = d.doc_id AND s.slot = c.slot
),
job_signatures AS (SELECT doc_id, list(v ORDER BY slot) AS signature FROM job_slots GROUP BY doc_id)"""

_JOB_BANDS = """
job_bands AS (
  SELECT doc_id, i::INTEGER AS band_idx, signature[3 * i + 1:3 * i + 3] AS band
  FROM job_signatures CROSS JOIN range(10) AS r(i)
)"""

_JOB_EDGES = """
job_edges AS (
  SELECT DISTINCT m AS src, doc_id AS dst
  FROM (SELECT doc_id, min(doc_id) OVER (PARTITION BY band_idx, band) AS m FROM job_bands)
  WHERE doc_id <> m
)"""

# Notebook tokens, 2-gram shingles, little-endian unsigned hashes, unsigned MinHash.
_NOTEBOOK_CHAIN = r"""
nb_tokens AS (
  SELECT id, coalesce(regexp_extract_all(text, '[\p{L}\p{N}_]+'), []::VARCHAR[]) AS tokens FROM hub_records
),
nb_shingles AS (
  SELECT id, (i - 1)::INTEGER AS pos, array_to_string(tokens[i:i + 1], ' ') AS shingle
  FROM (SELECT id, tokens, unnest(range(1, len(tokens))) AS i FROM nb_tokens WHERE len(tokens) >= 2)
),
nb_hashes AS (
  SELECT id, pos, ('0x' || d[7:8] || d[5:6] || d[3:4] || d[1:2])::BIGINT AS hash
  FROM (SELECT id, pos, sha1(shingle) AS d FROM nb_shingles)
),
nb_coef AS (SELECT slot, a::HUGEINT AS a, b::HUGEINT AS b FROM minhash_coefficients WHERE slot < 32),
nb_slot_min AS (
  SELECT id, slot, min(((hash::HUGEINT * a + b) % 18446744073709551616) % 2305843009213693951 % 4294967296) AS m
  FROM nb_hashes CROSS JOIN nb_coef GROUP BY id, slot
),
nb_signatures AS (
  SELECT r.id, list(coalesce(m, 4294967295)::BIGINT ORDER BY c.slot) AS signature
  FROM hub_records r CROSS JOIN nb_coef c LEFT JOIN nb_slot_min s ON s.id = r.id AND s.slot = c.slot
  GROUP BY r.id
),
nb_bands AS (
  SELECT id, i::INTEGER AS band_idx, signature[2 * i + 1:2 * i + 2] AS band
  FROM nb_signatures CROSS JOIN range(16) AS r(i)
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


TOKENIZE_ALPHABETIC_SQL = _with(_JOB_TOKENS) + "\nSELECT doc_id, tokens FROM job_tokens"

TOKENIZE_WORDS_SQL = _with(_NOTEBOOK_CHAIN) + "\nSELECT id, tokens FROM nb_tokens"

SHINGLES_JOB_SQL = _with(_JOB_TOKENS, _JOB_SHINGLES) + "\nSELECT doc_id, pos, shingle FROM job_shingles"

SHINGLES_NOTEBOOK_SQL = _with(_NOTEBOOK_CHAIN) + "\nSELECT id, pos, shingle FROM nb_shingles"

SHINGLE_HASHES_JOB_SQL = _with(_JOB_TOKENS, _JOB_SHINGLES, _JOB_HASHES) + "\nSELECT doc_id, pos, hash FROM job_hashes"

SHINGLE_HASHES_NOTEBOOK_SQL = _with(_NOTEBOOK_CHAIN) + "\nSELECT id, pos, hash FROM nb_hashes"

SHORT_DOCUMENTS_SQL = (
    _with(_JOB_TOKENS) + "\nSELECT doc_id, len(tokens)::INTEGER AS n_tokens FROM job_tokens WHERE len(tokens) < 3"
)

SHORT_DOCUMENTS_BY_LANG_SQL = _with(_JOB_TOKENS) + """
SELECT d.lang, count(*) AS documents, sum(CASE WHEN len(t.tokens) < 3 THEN 1 ELSE 0 END)::BIGINT AS short,
       sum(CASE WHEN len(t.tokens) < 3 THEN 1 ELSE 0 END) / count(*) AS share
FROM corpus_docs d JOIN job_tokens t USING (doc_id) GROUP BY d.lang"""

_JOB_SIGNATURE_CHAIN = (_JOB_TOKENS, _JOB_SHINGLES, _JOB_HASHES, _JOB_SIGNATURES)

MINHASH_SIGNED_SQL = _with(*_JOB_SIGNATURE_CHAIN) + "\nSELECT doc_id, signature FROM job_signatures"

MINHASH_UNSIGNED_SQL = _with(_NOTEBOOK_CHAIN) + "\nSELECT id, signature FROM nb_signatures"

LSH_BANDS_SQL = _with(*_JOB_SIGNATURE_CHAIN, _JOB_BANDS) + "\nSELECT doc_id, band_idx, band FROM job_bands"

LSH_BANDS_AUTO_SQL = _with(_NOTEBOOK_CHAIN) + "\nSELECT id, band_idx, band FROM nb_bands"

LSH_BUCKETS_SQL = _with(*_JOB_SIGNATURE_CHAIN, _JOB_BANDS) + """
SELECT band_idx, band, min(doc_id) AS min_id, count(*) AS size FROM job_bands GROUP BY band_idx, band"""

CANDIDATE_EDGES_SQL = _with(*_JOB_SIGNATURE_CHAIN, _JOB_BANDS, _JOB_EDGES) + "\nSELECT src, dst FROM job_edges"

NEAR_DUPLICATE_PAIRS_SQL = _with(_NOTEBOOK_CHAIN) + """
SELECT DISTINCT m AS src, id AS dst
FROM (SELECT id, min(id) OVER (PARTITION BY band_idx, band) AS m FROM nb_bands) WHERE id <> m"""

EDGE_TEXTS_SQL = _with(*_JOB_SIGNATURE_CHAIN, _JOB_BANDS, _JOB_EDGES) + """
SELECT e.src, e.dst, a.text AS src_text, b.text AS dst_text
FROM job_edges e JOIN corpus_docs a ON a.doc_id = e.src JOIN corpus_docs b ON b.doc_id = e.dst"""

BUCKET_SIZE_HISTOGRAM_SQL = _with(*_JOB_SIGNATURE_CHAIN, _JOB_BANDS) + """
SELECT band_idx, size, count(*) AS buckets
FROM (SELECT band_idx, count(*) AS size FROM job_bands GROUP BY band_idx, band) GROUP BY band_idx, size"""

# Components: the smallest label reachable from each node, propagated only downhill.
_LINK_COMPONENTS = """
RECURSIVE sym AS (
  SELECT src AS a, dst AS b FROM link_edges WHERE src <> dst
  UNION SELECT dst, src FROM link_edges WHERE src <> dst
),
reach(node, label) AS (
  SELECT a, a FROM sym
  UNION SELECT sym.b, reach.label FROM reach JOIN sym ON sym.a = reach.node WHERE reach.label < sym.b
),
link_labels AS (SELECT node, min(label) AS component FROM reach GROUP BY node)"""

CONNECTED_COMPONENTS_SQL = _with(_LINK_COMPONENTS) + """
SELECT node, component FROM link_labels WHERE node <> component"""

GROUP_CLUSTERS_SQL = _with(_LINK_COMPONENTS) + """
SELECT component, list(node ORDER BY node) AS members FROM link_labels WHERE node <> component GROUP BY component"""

GRAPH_COMPONENT_SIZES_SQL = _with(_LINK_COMPONENTS) + """
SELECT component, count(*) AS size FROM link_labels GROUP BY component"""

WRITE_CLUSTER_REPORT_SQL = _with(_LINK_COMPONENTS) + """
SELECT component::VARCHAR || ' ' || string_agg(node::VARCHAR, ' ' ORDER BY node) AS line
FROM link_labels WHERE node <> component GROUP BY component"""

LARGE_STAR_SQL = """
WITH nb AS (SELECT src AS u, dst AS v FROM link_edges UNION ALL SELECT dst, src FROM link_edges),
m AS (SELECT u, least(min(v), u) AS m FROM nb GROUP BY u)
SELECT DISTINCT nb.v AS src, m.m AS dst FROM nb JOIN m USING (u) WHERE nb.v > nb.u"""

SMALL_STAR_SQL = """
WITH o AS (SELECT greatest(src, dst) AS u, least(src, dst) AS v FROM link_edges),
m AS (SELECT u, least(min(v), u) AS m FROM o GROUP BY u)
SELECT DISTINCT src, dst FROM (
  SELECT o.v AS src, m.m AS dst FROM o JOIN m USING (u) UNION ALL SELECT u, m FROM m
) WHERE src <> dst"""

EDGE_CHANGES_SQL = f"""
SELECT src, dst FROM ({LARGE_STAR_SQL})
EXCEPT SELECT src, dst FROM link_edges"""

LINE_CORPUS_SUMMARY_SQL = r"""
WITH f AS (
  SELECT file_name, count(*) AS lines,
         sum(CASE WHEN line = '' THEN 1 ELSE 0 END)::BIGINT AS empty_lines,
         sum(CASE WHEN line <> '' AND regexp_full_match(line, '[ \t]+') THEN 1 ELSE 0 END)::BIGINT AS blank_lines,
         sum(CASE WHEN eol = chr(13) || chr(10) THEN 1 ELSE 0 END)::BIGINT AS crlf_lines
  FROM corpus_lines GROUP BY file_name
)
SELECT file_name, lines, empty_lines, blank_lines, lines - empty_lines AS documents, crlf_lines,
       CASE WHEN lines > empty_lines
            THEN (sum(lines - empty_lines) OVER (ORDER BY file_name) - (lines - empty_lines))::BIGINT END
         AS first_doc_id
FROM f"""

READ_LINE_CORPUS_SQL = """
SELECT (row_number() OVER (ORDER BY file_name, line_no) - 1)::BIGINT AS doc_id, line AS text
FROM corpus_lines WHERE line <> ''"""

ASSIGN_DENSE_IDS_SQL = """
SELECT (row_number() OVER (ORDER BY doc_id) - 1)::BIGINT AS dense_id, doc_id FROM corpus_docs"""

CORPUS_SLICE_SQL = """
SELECT doc_id, text FROM corpus_docs WHERE lang = 'uk' ORDER BY doc_id LIMIT 1000"""

LOOKUP_DOCUMENTS_SQL = """
SELECT doc_id, text FROM corpus_docs
WHERE doc_id IN (SELECT doc_a FROM pair_judgments UNION SELECT doc_b FROM pair_judgments)"""

EXACT_DUPLICATE_GROUPS_SQL = """
SELECT min(doc_id) AS root, list(doc_id ORDER BY doc_id)[2:] AS members, count(*) AS copies
FROM corpus_docs WHERE text IS NOT NULL GROUP BY text HAVING count(*) >= 2"""

JUDGED_PAIR_MAJORITY_SQL = """
WITH d AS (SELECT DISTINCT * FROM pair_judgments WHERE label IS NOT NULL),
p AS (SELECT least(doc_a, doc_b) AS doc_a, greatest(doc_a, doc_b) AS doc_b, count(*) AS votes,
             sum(label)::BIGINT AS positives
      FROM d GROUP BY 1, 2)
SELECT doc_a, doc_b, votes, positives,
       (CASE WHEN 2 * positives > votes THEN 1 WHEN 2 * positives < votes THEN 0 END)::INTEGER AS label
FROM p"""

SIGNATURE_SIMILARITY_SQL = _with(*_JOB_SIGNATURE_CHAIN) + """,
pairs AS (
  SELECT DISTINCT least(doc_a, doc_b) AS doc_a, greatest(doc_a, doc_b) AS doc_b FROM pair_judgments
  WHERE doc_a <> doc_b
    AND doc_a IN (SELECT doc_id FROM corpus_docs) AND doc_b IN (SELECT doc_id FROM corpus_docs)
)
SELECT p.doc_a, p.doc_b,
       len(list_filter(list_zip(a.signature, b.signature), lambda x: x[1] = x[2])) / 32.0 AS similarity
FROM pairs p JOIN job_signatures a ON a.doc_id = p.doc_a JOIN job_signatures b ON b.doc_id = p.doc_b"""

DEDUP_DELIVERIES_SQL = """
SELECT DISTINCT event_id, doc_id, host, text, event_time, arrival_time FROM doc_arrivals"""

LATEST_DOCUMENT_VERSIONS_SQL = """
WITH v AS (
  SELECT doc_id, host, text, fetched_at AS updated_at, 'corpus' AS source, 0 AS rank, NULL::BIGINT AS event_id
  FROM corpus_docs
  UNION ALL
  SELECT DISTINCT doc_id, host, text, event_time, 'arrival', 1, event_id FROM doc_arrivals WHERE text IS NOT NULL
)
SELECT doc_id, host, text, updated_at, source FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY updated_at DESC, rank DESC, event_id DESC NULLS LAST) AS n
  FROM v
) WHERE n = 1"""

STREAM_EXACT_COPY_FLAGS_SQL = """
WITH e AS (SELECT DISTINCT event_id, event_time, text FROM doc_arrivals),
f AS (
  SELECT event_id, CASE WHEN text IS NULL THEN event_id
                        ELSE first_value(event_id) OVER (PARTITION BY text ORDER BY event_time, event_id) END AS first_event
  FROM e
)
SELECT event_id, first_event, first_event <> event_id AS is_copy FROM f"""

ARRIVALS_PER_HOUR_SQL = """
WITH e AS (SELECT DISTINCT event_id, doc_id, event_time, arrival_time FROM doc_arrivals)
SELECT date_trunc('hour', event_time) AS window_start, count(*) AS events, count(DISTINCT doc_id) AS documents,
       sum(CASE WHEN arrival_time > event_time + INTERVAL 1 HOUR THEN 1 ELSE 0 END)::BIGINT AS late_events
FROM e GROUP BY 1"""

# Arrival events signed with the job chain: the corpus chain over a table of
# signable distinct events, keyed by event_id.
_EVENT_CHAIN = tuple(
    part.replace("corpus_docs", "ev_docs").replace("job_", "ev_").replace("coef AS", "ev_coef AS")
    .replace("CROSS JOIN coef", "CROSS JOIN ev_coef")
    for part in (_JOB_TOKENS, _JOB_SHINGLES, _JOB_HASHES, _JOB_SIGNATURES, _JOB_BANDS)
)

STREAM_NEAR_DUPLICATE_ARRIVALS_SQL = _with(
    *_JOB_SIGNATURE_CHAIN,
    _JOB_BANDS,
    "\nev_all AS (SELECT DISTINCT event_id AS doc_id, doc_id AS owner, text FROM doc_arrivals)",
    "\nev_docs AS (SELECT doc_id, text FROM ev_all)",
    *_EVENT_CHAIN,
) + """,
signable AS (SELECT t.doc_id AS event_id, a.owner FROM ev_tokens t JOIN ev_all a USING (doc_id) WHERE len(t.tokens) >= 3)
SELECT s.event_id, s.owner AS doc_id,
       (SELECT min(j.doc_id) FROM ev_bands e JOIN job_bands j ON j.band_idx = e.band_idx AND j.band = e.band
        WHERE e.doc_id = s.event_id AND j.doc_id <> s.owner) AS match
FROM signable s"""

# Clusters of linked corpus documents, from the job's candidate edges.
_EDGE_COMPONENTS = """
RECURSIVE sym AS (SELECT src AS a, dst AS b FROM job_edges UNION SELECT dst, src FROM job_edges),
reach(node, label) AS (
  SELECT a, a FROM sym
  UNION SELECT sym.b, reach.label FROM reach JOIN sym ON sym.a = reach.node WHERE reach.label < sym.b
),
doc_labels AS (SELECT node, min(label) AS component FROM reach GROUP BY node)"""

_JOB_CLUSTER_CHAIN = ("RECURSIVE " + _JOB_TOKENS.lstrip(), _JOB_SHINGLES, _JOB_HASHES, _JOB_SIGNATURES, _JOB_BANDS,
                      _JOB_EDGES, _EDGE_COMPONENTS.replace("RECURSIVE ", ""))

NEAR_DUPLICATE_CLUSTERS_DOCS_SQL = _with(*_JOB_CLUSTER_CHAIN) + """
SELECT component, list(node ORDER BY node) AS members FROM doc_labels WHERE node <> component GROUP BY component"""

DOCUMENT_CLUSTER_LABELS_SQL = _with(*_JOB_CLUSTER_CHAIN) + """
SELECT d.doc_id, coalesce(l.component, d.doc_id) AS component, coalesce(l.component, d.doc_id) <> d.doc_id AS is_duplicate
FROM corpus_docs d LEFT JOIN doc_labels l ON l.node = d.doc_id"""

CLUSTER_SIZE_DISTRIBUTION_SQL = _with(*_JOB_CLUSTER_CHAIN) + """
SELECT size, count(*) AS clusters FROM (SELECT component, count(*) AS size FROM doc_labels GROUP BY component)
GROUP BY size"""

CLUSTER_TEXTS_SQL = _with(*_JOB_CLUSTER_CHAIN) + """
SELECT l.component, l.node AS doc_id, l.node = l.component AS is_root, d.text
FROM doc_labels l JOIN corpus_docs d ON d.doc_id = l.node"""

# Skip-short variant: only documents with at least 3 tokens enter banding.
_SKIP_SHORT_CHAIN = tuple(
    part.replace(
        "FROM job_signatures CROSS JOIN range(10) AS r(i)",
        "FROM job_signatures CROSS JOIN range(10) AS r(i)\n  WHERE doc_id IN (SELECT doc_id FROM job_tokens WHERE len(tokens) >= 3)",
    )
    for part in _JOB_CLUSTER_CHAIN
)

NEAR_DUPLICATE_CLUSTERS_SKIP_SHORT_SQL = _with(*_SKIP_SHORT_CHAIN) + """
SELECT component, list(node ORDER BY node) AS members FROM doc_labels WHERE node <> component GROUP BY component"""

DUPLICATE_RATE_BY_HOST_SQL = _with(*_SKIP_SHORT_CHAIN) + """
SELECT d.host, count(*) AS documents, count(l.node) AS duplicates, count(l.node) / count(*) AS rate
FROM corpus_docs d LEFT JOIN (SELECT node FROM doc_labels WHERE node <> component) l ON l.node = d.doc_id
GROUP BY d.host"""

DUPLICATE_RATE_BY_LANG_SQL = DUPLICATE_RATE_BY_HOST_SQL.replace("d.host", "d.lang")

DEDUPLICATED_CORPUS_SQL = _with(*_SKIP_SHORT_CHAIN) + """
SELECT * FROM corpus_docs WHERE doc_id NOT IN (SELECT node FROM doc_labels WHERE node <> component)"""

# Distinct job shingles per signable document, for exact Jaccard similarity.
_JOB_SHINGLE_SETS = """
job_sets AS (SELECT doc_id, list_distinct(list(shingle)) AS s FROM job_shingles GROUP BY doc_id)"""


def _jaccard(a: str, b: str) -> str:
    return (
        f"CASE WHEN {a} IS NULL AND {b} IS NULL THEN 0.0 ELSE "
        f"len(list_intersect(coalesce({a}, []), coalesce({b}, [])))::DOUBLE / "
        f"(len(coalesce({a}, [])) + len(coalesce({b}, [])) - len(list_intersect(coalesce({a}, []), coalesce({b}, [])))) END"
    )


SHINGLE_JACCARD_CANDIDATES_SQL = _with(*_JOB_SIGNATURE_CHAIN, _JOB_BANDS, _JOB_EDGES, _JOB_SHINGLE_SETS) + f"""
SELECT e.src, e.dst, {_jaccard("a.s", "b.s")} AS jaccard
FROM job_edges e LEFT JOIN job_sets a ON a.doc_id = e.src LEFT JOIN job_sets b ON b.doc_id = e.dst"""

MINHASH_ESTIMATE_ERROR_SQL = _with(*_JOB_SIGNATURE_CHAIN, _JOB_BANDS, _JOB_EDGES, _JOB_SHINGLE_SETS) + f""",
scored AS (
  SELECT abs(len(list_filter(list_zip(sa.signature, sb.signature), lambda x: x[1] = x[2])) / 32.0
             - {_jaccard("a.s", "b.s")}) AS err
  FROM job_edges e JOIN job_sets a ON a.doc_id = e.src JOIN job_sets b ON b.doc_id = e.dst
  JOIN job_signatures sa ON sa.doc_id = e.src JOIN job_signatures sb ON sb.doc_id = e.dst
)
SELECT count(*) AS pairs, avg(err) AS mean_abs_error, max(err) AS max_abs_error FROM scored"""

_KNOWN_PAIRS = """
known_pairs AS (
  SELECT DISTINCT least(doc_a, doc_b) AS doc_a, greatest(doc_a, doc_b) AS doc_b FROM pair_judgments
  WHERE doc_a <> doc_b
    AND doc_a IN (SELECT doc_id FROM corpus_docs) AND doc_b IN (SELECT doc_id FROM corpus_docs)
)"""

LSH_RECALL_BY_SIMILARITY_SQL = _with(*_JOB_SIGNATURE_CHAIN, _JOB_BANDS, _JOB_SHINGLE_SETS, _KNOWN_PAIRS) + f""",
scored AS (
  SELECT floor(10 * {_jaccard("a.s", "b.s")}) / 10 AS bin,
         EXISTS (SELECT 1 FROM job_bands x JOIN job_bands y ON x.band_idx = y.band_idx AND x.band = y.band
                 WHERE x.doc_id = p.doc_a AND y.doc_id = p.doc_b) AS candidate
  FROM known_pairs p JOIN job_sets a ON a.doc_id = p.doc_a JOIN job_sets b ON b.doc_id = p.doc_b
)
SELECT bin::DOUBLE AS bin, count(*) AS pairs, sum(candidate::INT)::BIGINT AS candidates,
       sum(candidate::INT) / count(*) AS rate,
       CASE WHEN bin >= 1.0 THEN 1.0 ELSE 1 - pow(1 - pow(bin + 0.05, 3), 10) END AS expected
FROM scored GROUP BY bin"""

_MAJORITY_PAIRS = """
majority AS (
  SELECT least(doc_a, doc_b) AS doc_a, greatest(doc_a, doc_b) AS doc_b,
         CASE WHEN 2 * sum(label) > count(*) THEN 1 WHEN 2 * sum(label) < count(*) THEN 0 END AS label
  FROM (SELECT DISTINCT * FROM pair_judgments WHERE label IS NOT NULL) GROUP BY 1, 2
),
scored_pairs AS (
  SELECT * FROM majority WHERE label IS NOT NULL AND doc_a <> doc_b
    AND doc_a IN (SELECT doc_id FROM corpus_docs) AND doc_b IN (SELECT doc_id FROM corpus_docs)
)"""

JUDGED_PAIR_EVALUATION_SQL = _with(*_JOB_CLUSTER_CHAIN, _MAJORITY_PAIRS) + """,
predicted AS (
  SELECT p.label, coalesce(la.component, p.doc_a) = coalesce(lb.component, p.doc_b) AS same
  FROM scored_pairs p LEFT JOIN doc_labels la ON la.node = p.doc_a LEFT JOIN doc_labels lb ON lb.node = p.doc_b
),
c AS (
  SELECT coalesce(sum(CASE WHEN same AND label = 1 THEN 1 ELSE 0 END), 0)::BIGINT AS tp,
         coalesce(sum(CASE WHEN same AND label = 0 THEN 1 ELSE 0 END), 0)::BIGINT AS fp,
         coalesce(sum(CASE WHEN NOT same AND label = 1 THEN 1 ELSE 0 END), 0)::BIGINT AS fn,
         coalesce(sum(CASE WHEN NOT same AND label = 0 THEN 1 ELSE 0 END), 0)::BIGINT AS tn
  FROM predicted
)
SELECT tp, fp, fn, tn, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM c"""

DUPLICATE_THRESHOLD_FIT_SQL = _with(*_JOB_SIGNATURE_CHAIN, _MAJORITY_PAIRS) + """,
s AS (
  SELECT p.label, len(list_filter(list_zip(a.signature, b.signature), lambda x: x[1] = x[2])) / 32.0 AS sim
  FROM scored_pairs p JOIN job_signatures a ON a.doc_id = p.doc_a JOIN job_signatures b ON b.doc_id = p.doc_b
),
f AS (
  SELECT t.sim AS threshold,
         sum(CASE WHEN s.sim >= t.sim AND s.label = 1 THEN 1 ELSE 0 END) AS tp,
         sum(CASE WHEN s.sim >= t.sim AND s.label = 0 THEN 1 ELSE 0 END) AS fp,
         sum(CASE WHEN s.sim < t.sim AND s.label = 1 THEN 1 ELSE 0 END) AS fn,
         count(*) AS pairs
  FROM (SELECT DISTINCT sim FROM s) t CROSS JOIN s GROUP BY t.sim
)
SELECT threshold::DOUBLE AS threshold,
       (CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END)::DOUBLE AS f1, pairs
FROM f ORDER BY f1 DESC, threshold ASC LIMIT 1"""

LARGEST_BUCKETS_SQL = _with(*_JOB_SIGNATURE_CHAIN, _JOB_BANDS) + """
SELECT row_number() OVER (ORDER BY size DESC, band_idx, min_id)::INTEGER AS rank, band_idx, min_id, size
FROM (SELECT band_idx, min(doc_id) AS min_id, count(*) AS size FROM job_bands GROUP BY band_idx, band)
ORDER BY rank LIMIT 20"""

LARGEST_CLUSTERS_SQL = _with(*_JOB_CLUSTER_CHAIN) + """
SELECT row_number() OVER (ORDER BY size DESC, component)::INTEGER AS rank, component, size
FROM (SELECT component, count(*) AS size FROM doc_labels GROUP BY component) ORDER BY rank LIMIT 10"""

CLUSTER_EARLIEST_FETCH_SQL = _with(*_JOB_CLUSTER_CHAIN) + """
SELECT l.component, arg_min(d.doc_id, (d.fetched_at, d.doc_id)) AS first_doc, min(d.fetched_at) AS first_fetched_at
FROM doc_labels l JOIN corpus_docs d ON d.doc_id = l.node GROUP BY l.component"""

CROSS_HOST_DUPLICATE_PAIRS_SQL = _with(*_JOB_SIGNATURE_CHAIN, _JOB_BANDS, _JOB_EDGES) + """
SELECT e.src, e.dst, a.host AS src_host, b.host AS dst_host
FROM job_edges e JOIN corpus_docs a ON a.doc_id = e.src JOIN corpus_docs b ON b.doc_id = e.dst
WHERE a.host IS DISTINCT FROM b.host"""

PREVIEW_CANDIDATE_EDGES_SQL = _with(*_JOB_SIGNATURE_CHAIN, _JOB_BANDS, _JOB_EDGES) + """
SELECT row_number() OVER (ORDER BY e.src, e.dst)::INTEGER AS rank, e.src, e.dst, a.text AS src_text, b.text AS dst_text
FROM job_edges e JOIN corpus_docs a ON a.doc_id = e.src JOIN corpus_docs b ON b.doc_id = e.dst
ORDER BY rank LIMIT 20"""

NOTEBOOK_SLICE_PAIRS_SQL = _with(
    "\nnb_slice AS (SELECT id, text FROM hub_records WHERE lang = 'uk' ORDER BY id LIMIT 1000)",
    _NOTEBOOK_CHAIN.replace("FROM hub_records", "FROM nb_slice"),
) + """
SELECT DISTINCT m AS src, id AS dst
FROM (SELECT id, min(id) OVER (PARTITION BY band_idx, band) AS m FROM nb_bands) WHERE id <> m"""

VERIFIED_DUPLICATE_CLUSTERS_SQL = _with(
    "RECURSIVE " + _JOB_TOKENS.lstrip(), _JOB_SHINGLES, _JOB_HASHES, _JOB_SIGNATURES, _JOB_BANDS,
    _JOB_EDGES.replace("job_edges AS", "all_edges AS"), _JOB_SHINGLE_SETS,
) + f""",
job_edges AS (
  SELECT e.src, e.dst FROM all_edges e LEFT JOIN job_sets a ON a.doc_id = e.src LEFT JOIN job_sets b ON b.doc_id = e.dst
  WHERE {_jaccard("a.s", "b.s")} >= 0.5
),""" + _EDGE_COMPONENTS.replace("RECURSIVE ", "") + """
SELECT component, list(node ORDER BY node) AS members FROM doc_labels WHERE node <> component GROUP BY component"""
