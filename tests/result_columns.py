"""Expected output schema of each named query."""

RESULT_COLUMNS = {
    "bisecting_buckets": "hash_hex string, branch string",
    "bucket_count": "n_rows bigint, n_buckets bigint, n_singletons bigint, n_shards bigint",
    "bucket_key": "dhash string, bucket string",
    "bucket_members": "bucket string, n_rows bigint, n_hashes bigint, share double",
    "bucket_recall": "distance int, n_pairs bigint, n_same_bucket bigint, share double",
    "build_full_index": "hash_hex string, n_urls bigint, first_url string, last_url string",
    "build_index": (
        "line_no bigint, url string, status string, dhash string, bucket string, shard string, dictionary_url string"
    ),
    "build_vector_table": "url string, dim int, component double",
    "catalog_store": "dhash string, url string, n_rows bigint",
    "changed_pictures": "seq bigint, url string, previous_seq bigint, distance int, verdict string",
    "copy_probability": "request_id bigint, distance int, labelled boolean, probability double",
    "delete_images": "delete_id bigint, image_uid string, outcome string, removed_url string",
    "delete_owner_images": "image_uid string, owner_id string, delete_id bigint, removed_url string",
    "dhash": "url string, hash_size int, hash_hex string",
    "dictionary_import": "seq bigint, url string, valid boolean, hash_hex string, n_set_bits int",
    "digit_vector": "seq bigint, n_digits int, positions array<int>, digits array<int>",
    "displayed_match": "run_id bigint, found boolean, answer string",
    "edit_robustness": "edit string, hash_size int, n_pictures bigint, n_matched bigint, mean_distance double",
    "extension_filter": "upload_id bigint, extension string, allowed boolean",
    "folder_distinct_hashes": "folder string, n_rows bigint, approx_hashes bigint",
    "folder_overlap": "folder_a string, folder_b string, n_shared bigint, jaccard double",
    "full_index_append": "upload_id bigint, rank int, distance int, hash_hex string, n_urls bigint, last_url string",
    "gradient_bits": "url string, bits array<boolean>",
    "grayscale": "url string, height int, width int, grey array<int>",
    "hamming_pairs": "request_id bigint, compare_url string, status string, distance int",
    "hash_bit_balance": "hash_size int, bit_no int, n_set bigint, share double",
    "hash_catalog": "hash_hex string, hash_size int, n_urls bigint, first_url string, last_url string",
    "hash_round53": "seq bigint, dhash string, overflow boolean",
    "hybrid_search": "upload_id bigint, found_by string, url string, hash_distance int, vector_distance double",
    "image_decode": "url string, readable boolean, height int, width int, pixels_sha256 string",
    "image_embed": "url string, dim int, component double",
    "image_fetch": "line_no bigint, url string, fetched boolean, n_bytes bigint, sha256 string",
    "index_after_deletes": "hash_hex string, n_removed bigint, n_left bigint, last_url string",
    "index_append": "url string, seq bigint, hash_size int, hash_hex string, action string",
    "index_refresh": "url string, modified_at timestamp, hash_hex string, run_no int",
    "index_scan": "hashes_per_key bigint, n_keys bigint",
    "index_write": "hash_hex string, n_urls bigint, first_url string, last_url string",
    "indexed_range_search": (
        "request_id bigint, rank int, distance int, hash_hex string, n_urls bigint, last_url string"
    ),
    "jpeg_fingerprints": "url string, hash_size int, readable boolean, hash_hex string",
    "kmeans_buckets": "seq bigint, dhash string, cluster_id int",
    "log_hits": "run_id bigint, line_no bigint, hit_no int, distance int, dhash string, url string",
    "manifest_audit": "url string, n_lines bigint, first_line bigint, status string",
    "match_export": "url string, n_uploads bigint, n_bytes bigint, sha256 string",
    "match_report": "request_id bigint, line_no int, line_text string",
    "match_verdict": "request_id bigint, status string, url string, distance int",
    "merge_shard_hits": "request_id bigint, index_name string, url string, distance int",
    "minhash_signature": "seq bigint, h1 bigint, h2 bigint, h3 bigint, h4 bigint, bucket string",
    "mirrored_search": "upload_id bigint, mirrored boolean, distance int, url string",
    "most_matched_images": "rank int, hash_hex string, last_url string, n_requests bigint, n_identical bigint",
    "near_duplicate_clusters": "hash_hex string, cluster_hash string, n_hashes bigint",
    "near_duplicate_pairs": "hash_a string, hash_b string, distance int, n_urls_a bigint, n_urls_b bigint",
    "near_duplicate_pairs_short": "hash_a string, hash_b string, distance int",
    "owner_copy_report": "owner_id string, n_owned bigint, n_copies bigint, n_identical bigint",
    "owner_images": (
        "image_uid string, owner_id string, list_no bigint, n_owned bigint, image_name string, uploaded_at timestamp"
    ),
    "ownership_conflicts": "hash_hex string, n_owners bigint, n_images bigint, first_uid string, first_owner string",
    "photo_landing_match": (
        "upload_id bigint, readable boolean, hash_hex string, found boolean, url string, distance int, match_sha256 "
        "string"
    ),
    "pool_file_lookup": "image_uid string, n_files bigint, url string",
    "projection_buckets": "seq bigint, table_no int, projection double, bucket bigint",
    "radius_precision_recall": (
        "hash_size int, radius int, true_hits bigint, false_hits bigint, missed bigint, hit_precision double, "
        "hit_recall double"
    ),
    "radius_sweep": "radius int, n_hits bigint, n_found bigint, found_share double",
    "range_search": "request_id bigint, hash_hex string, distance int",
    "ranked_matches": "request_id bigint, rank bigint, distance int, hash_hex string, url string",
    "ranking_network_embed": "url string, dim int, component double, model_id bigint",
    "ranking_network_search": "upload_id bigint, rank int, url string, distance double, model_id bigint",
    "ranking_network_train": (
        "stage string, held_out boolean, edit string, n_triplets bigint, accuracy double, mean_loss double"
    ),
    "ranking_projection": "vector_id bigint, dim int, component double",
    "resize": "url string, thumbnail array<int>",
    "resolve_urls": "request_id bigint, n_urls bigint, url string",
    "result_line_filter": "run_id bigint, line_no bigint, marker string, line_text string",
    "rounding_false_matches": "request_id bigint, n_full bigint, n_rounded bigint, n_false bigint, n_lost bigint",
    "search_full_index": "upload_id bigint, rank int, distance int, hash_hex string, n_urls bigint, last_url string",
    "search_images": "upload_id bigint, rank int, distance int, dhash string, shard string, url string",
    "search_latency_quantiles": (
        "n_images bigint, n_searches bigint, max_seconds double, p50 double, p95 double, p99 double"
    ),
    "search_stats": (
        "hash_size int, n_hashes bigint, n_requests bigint, n_found bigint, n_hits bigint, urls_per_hit double"
    ),
    "shard_top_k": "request_id bigint, shard string, place int, distance int, dhash string, url string",
    "singleton_pool": "seq bigint, dhash string, shard string",
    "stream_deletes": "image_uid string, owner_id string, image_name string, uploaded_at timestamp",
    "stream_index_upsert": "url string, seq bigint, hash_size int, hash_hex string, indexed_at timestamp",
    "stream_match_rate": "hour_start timestamp, n_requests bigint, n_invalid bigint, n_found bigint, match_rate double",
    "stream_owner_alerts": "request_id bigint, hash_hex string, distance int, image_uid string, owner_id string",
    "stream_repeat_uploads": (
        "hash_hex string, n_uploads bigint, n_owners bigint, first_upload_id bigint, first_owner string, last_at "
        "timestamp"
    ),
    "stream_request_verdicts": "request_id bigint, status string, url string, distance int",
    "stream_seen_before": "request_id bigint, earlier_id bigint, distance int",
    "top_k_matches": "request_id bigint, rank int, url string, distance int",
    "trace_originals": "url string, original_url string, hops int, distance int",
    "upload_index_append": "dhash string, n_entries bigint, dictionary_url string, shard string",
    "upload_stream_match": "upload_id bigint, status string, answer string, n_hits bigint, match_sha256 string",
    "upload_vector_search": "upload_id bigint, rank int, url string, distance double",
    "vector_clusters": "vector_id bigint, cluster_id int, distance double, typical boolean",
    "vector_near_pairs": "id_a bigint, id_b bigint, distance double",
    "vector_precision_at_k": "category string, n_probes bigint, n_judged bigint, n_same bigint, share_same double",
    "vector_search": "probe_id bigint, rank int, match_id bigint, url string, distance double",
    "vector_search_approx": "probe_id bigint, rank int, match_id bigint, distance double",
    "vector_store": "url string, vector_id bigint, origin string, category string, embedding array<float>",
    "wide_radius_pairs": "hash_a string, hash_b string, distance int",
}
