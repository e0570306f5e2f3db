"""DuckDB common table expressions (CTEs) shared by the ``..._SQL`` constants in the query modules."""

_VALID_HASH_PREDICATE = (
    "(hash_size = 8 AND regexp_full_match(hash_hex, '[0-9a-fA-F]{16}') "
    "OR hash_size = 32 AND regexp_full_match(hash_hex, '[0-9a-fA-F]{256}'))"
)

HASH_CTES = f"""
archive AS (SELECT DISTINCT * REPLACE (lower(hash_hex) AS hash_hex) FROM archive_hashes WHERE {_VALID_HASH_PREDICATE}),
current AS (SELECT * FROM archive QUALIFY seq = max(seq) OVER (PARTITION BY url)),
current_full AS (SELECT * FROM archive WHERE hash_size = 32 QUALIFY seq = max(seq) OVER (PARTITION BY url)),
catalog AS MATERIALIZED (
    SELECT hash_hex, hash_size, count(DISTINCT url) AS n_urls, arg_min(url, seq) AS first_url,
           arg_max(url, seq) AS last_url, unhex(lpad(hash_hex, 256, '0'))::BIT AS bits
    FROM archive GROUP BY hash_hex, hash_size),
requests AS MATERIALIZED (
    SELECT DISTINCT * REPLACE (lower(hash_hex) AS hash_hex, coalesce(radius, 10) AS radius),
           unhex(lpad(hash_hex, 256, '0'))::BIT AS bits
    FROM search_requests WHERE {_VALID_HASH_PREDICATE}),
compared AS NOT MATERIALIZED (
    SELECT r.request_id, r.radius, c.* EXCLUDE (bits), bit_count(xor(r.bits, c.bits))::INT AS distance
    FROM requests r JOIN catalog c USING (hash_size)),
full_hits AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distance, hash_hex)::INT AS rank
    FROM compared WHERE hash_size = 32 AND distance <= 10),
near_pairs AS (
    SELECT hash_size, a.hash_hex AS hash_a, b.hash_hex AS hash_b, bit_count(xor(a.bits, b.bits))::INT AS distance,
           a.n_urls AS n_urls_a, b.n_urls AS n_urls_b
    FROM catalog a JOIN catalog b USING (hash_size) WHERE a.hash_hex < b.hash_hex AND distance <= 10),
verdicts AS (
    SELECT request_id, any_value(requested_at) AS requested_at,
           CASE WHEN request_id NOT IN (SELECT request_id FROM requests) THEN 'invalid'
                WHEN count(distance) = 0 THEN 'not_found' ELSE 'found' END AS status,
           first(last_url ORDER BY distance, h.hash_hex) AS url, min(distance) AS distance
    FROM search_requests LEFT JOIN (FROM compared WHERE distance <= radius) h USING (request_id) GROUP BY request_id),
scored AS (
    SELECT DISTINCT s.request_id, s.compare_url, s.is_copy, s.hash_size,
           CASE WHEN r.bits IS NULL THEN 'invalid' WHEN c.url IS NULL THEN 'unknown_url'
                WHEN c.hash_size != s.hash_size THEN 'size_mismatch' ELSE 'scored' END AS status,
           CASE WHEN status = 'scored' THEN bit_count(xor(r.bits, k.bits))::INT END AS distance
    FROM search_requests s LEFT JOIN requests r USING (request_id) LEFT JOIN current c ON c.url = s.compare_url
    LEFT JOIN catalog k ON k.hash_hex = c.hash_hex WHERE s.compare_url IS NOT NULL)"""

OWNER_CTES = f"""{HASH_CTES},
pool AS (SELECT *, split_part(url[6:], '-', 1) AS image_uid FROM archive_hashes WHERE starts_with(url, 'pool/')),
first_files AS (
    SELECT image_uid, count(DISTINCT url) AS n_files, arg_min(url, seq) AS url FROM pool GROUP BY image_uid),
claims AS (
    SELECT * FROM current_full JOIN image_owners
    ON starts_with(url, 'pool/') AND split_part(url[6:], '-', 1) = image_uid
    WHERE owner_id IS NOT NULL),
first_claims AS (
    SELECT hash_hex, image_uid, owner_id FROM claims
    QUALIFY row_number() OVER (PARTITION BY hash_hex ORDER BY uploaded_at NULLS LAST, image_uid) = 1),
gone AS (
    SELECT DISTINCT image_uid FROM image_owners JOIN delete_requests
    ON target_kind = 'image' AND target_id = image_uid AND requester = owner_id
    OR target_kind = 'owner' AND target_id = owner_id AND requester = 'ADMIN' AND owner_id != 'ADMIN')"""

VECTOR_CTES = """
vectors AS MATERIALIZED (
    FROM image_vectors WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64),
neighbours AS (
    SELECT p.vector_id AS probe_id, p.category, c.vector_id AS match_id, c.url, c.category AS match_category,
           round(list_distance(p.embedding::DOUBLE[], c.embedding::DOUBLE[]) ** 2, 6) AS distance,
           row_number() OVER (PARTITION BY probe_id ORDER BY distance, match_id)::INT AS rank
    FROM vectors p, vectors c WHERE p.origin = 'upload' AND c.origin = 'corpus' QUALIFY rank <= 10)"""
