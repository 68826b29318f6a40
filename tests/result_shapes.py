"""Expected result schemas for the queries. Columns prefixed with `*` together form the unique key."""

import pyarrow as pa
from pyspark.sql import DataFrame

EXPECTED_SCHEMAS = {
    "protect_auths": (
        "auth_id bigint, file_name string, auth_time string, card_no string, account_no string, amount string, "
        "merchant_code string, merchant_name string, category string, country string, entry_mode string, "
        "ref_no string, wallet_no string, chargeback string"
    ),
    "protect_notes": (
        "*note_id bigint, file_name string, logged_stamp string, card_no string, operator_code string, "
        "subject string, device_no string, note_1 string, note_2 string, note_3 string, note_4 string, note_5 string, "
        "note_6 string, note_7 string"
    ),
    "protect_landing_files": "*file_name string, *record_no bigint, *column_no int, column_name string, cell string",
    "combine_deliveries": (
        "*file_name string, *record_no bigint, name_date string, rec_no string, card_no string, memo string, "
        "amount string, posted_stamp string, remark string, channel string"
    ),
    "publish_extracts": (
        "*table_name string, *file_name string, outcome string, data_path string, marker_path string, "
        "row_count bigint"
    ),
    "ingest_files": "*file_name string, outcome string, data_path string, row_count bigint, keys_added bigint",
    "resume_ingest": "*file_name string, recovery string, outcome string, row_count bigint, final_status string",
    "stream_ingest_files": (
        "*file_name string, status string, outcome string, data_path string, row_count bigint, marked boolean"
    ),
    "landing_manifest": (
        "*file_name string, modified_at timestamp_ntz, size_bytes bigint, line_feeds bigint, kind string, "
        "ready boolean"
    ),
    "route_files": (
        "*file_name string, table_name string, name_date string, route string, field_sep string, data_path string, "
        "marker_path string"
    ),
    "read_extracts": "*file_name string, *record_no bigint, *column_no int, column_name string, cell string",
    "ragged_records": "*file_name string, *record_no bigint, header_fields int, record_fields int, lost_values int",
    "leak_gate": "*file_name string, scanned_columns int, leaks bigint, leaking_columns array<string>, blocked boolean",
    "header_drift": (
        "*file_name string, table_name string, previous_file string, added_columns array<string>, "
        "removed_columns array<string>, reordered boolean"
    ),
    "policy_coverage": (
        "*table_name string, *column_name string, column_role string, has_policy boolean, table_files bigint, "
        "files_with_column bigint"
    ),
    "duplicate_deliveries": "*file_name string, data_objects bigint, has_marker boolean, last_written timestamp_ntz",
    "verify_publication": "*stem string, *object_name string, *published_path string, verdict string",
    "audit_markers": (
        "*table_name string, *stem string, data_objects bigint, data_bytes bigint, marked_at timestamp_ntz, "
        "verdict string"
    ),
    "merge_token_map": "*card_key string, token string, delivery_id bigint",
    "compact_token_map": "*card_key string, token string, stored_rows bigint, distinct_tokens bigint",
    "grow_token_map": "*card_key string, token string",
    "mint_via_service": "*card_key string, token string",
    "mint_tokens_ff1": "*card_key string, token string",
    "mint_completeness": "*request_id bigint, keys_sent int, items_returned int, missing_values int, verdict string",
    "append_minted_pairs": "*card_key string, token string, request_id bigint",
    "mint_demand": (
        "*file_name string, stored_keys bigint, reused_keys bigint, new_keys bigint, requests bigint, map_size bigint"
    ),
    "token_map_integrity": (
        "*table_name string, pair_rows bigint, null_keys bigint, null_tokens bigint, malformed_keys bigint, "
        "malformed_tokens bigint, repeated_rows bigint, conflicting_keys bigint, shared_tokens bigint, "
        "self_mapped_keys bigint, usable boolean"
    ),
    "token_collisions": "*token string, key_count bigint, keys_in_use bigint, auth_rows bigint",
    "preview_map_imports": (
        "*delivery_id bigint, pair_rows bigint, null_tokens bigint, refused boolean, new_keys bigint, "
        "confirmed_keys bigint, overruled_keys bigint, conflicting_keys bigint"
    ),
    "new_seed_rows": "*card_key string, token string, delivery_id bigint",
    "map_coverage": (
        "*table_name string, *column_name string, keyed_values bigint, stored_values bigint, distinct_keys bigint, "
        "distinct_stored_keys bigint, hit_rate double"
    ),
    "unused_map_entries": "*card_key string, token string, reachable boolean",
    "resolve_token_chains": "*card_key string, final_token string, hops int, looping boolean",
    "token_conflict_groups": "*card_key string, group_key string, key_count bigint, token_count bigint",
    "approx_distinct_cards": "*table_name string, *file_name string, keyed_rows bigint, approx_cards bigint",
    "approx_map_membership": "*card_key string, maybe_stored boolean",
    "tokenize_key_columns": (
        "auth_id bigint, file_name string, card_token string, card_origin string, account_token string, "
        "account_origin string"
    ),
    "tokenize_text": "*doc_id bigint, protected_text string, cards_replaced int",
    "tokenize_text_columns": "*page_id bigint, url string, html string",
    "extract_candidates": (
        "*note_id bigint, *column_name string, *ordinal int, start_pos int, candidate string, luhn_valid boolean, "
        "card_key string"
    ),
    "segment_text": "*note_id bigint, *column_name string, *ordinal int, gap string, candidate string, token string",
    "scan_blind_spots": "*note_id bigint, *column_name string, *token string, misses bigint",
    "mistyped_cards": "*note_id bigint, *column_name string, *ordinal int, neighbours int, token string, wrong_pos int",
    "stable_row_ids": (
        "row_id bigint, auth_id bigint, file_name string, auth_time string, card_no string, account_no string, "
        "amount string, merchant_code string, merchant_name string, category string, country string, "
        "entry_mode string, ref_no string, wallet_no string, chargeback string"
    ),
    "overlength_report": (
        "*table_name string, *file_name string, *column_name string, overlong_values bigint, max_length int"
    ),
    "scan_leaks": (
        "*table_name string, *file_name string, *row_id bigint, *column_name string, *ordinal int, masked string"
    ),
    "reconcile_row_counts": (
        "*table_name string, *file_name string, rows_in bigint, rows_out bigint, keyed_in bigint, keyed_out bigint, "
        "distinct_keys bigint, distinct_tokens bigint, balanced boolean"
    ),
    "key_column_quality": (
        "*table_name string, *column_name string, *value_class string, value_count bigint, distinct_values bigint"
    ),
    "merged_spellings": "token string, spellings bigint, value_count bigint, zero_key boolean",
    "already_tokenized_files": (
        "*table_name string, *file_name string, distinct_keys bigint, known_as_key bigint, known_as_token bigint, "
        "luhn_valid_keys bigint, suspect boolean"
    ),
    "audit_skip_lists": (
        "*table_name string, *column_name string, filled_cells bigint, leaks bigint, known_cards bigint, "
        "verdict string"
    ),
    "discover_card_columns": (
        "*table_name string, *column_name string, filled_cells bigint, candidate_cells bigint, card_cells bigint, "
        "whole_card_cells bigint, luhn_share double"
    ),
    "current_file_status": (
        "*file_name string, event_id bigint, event_at timestamp_ntz, status string, reason string, attempts bigint, "
        "restart_status string"
    ),
    "reconcile_queue": (
        "*file_name string, finding string, last_status string, modified_at timestamp_ntz, watched boolean"
    ),
    "unresolved_failures": (
        "*file_name string, failed_at timestamp_ntz, reason string, failures bigint, hours_open bigint"
    ),
    "oldest_pending": (
        "*file_name string, modified_at timestamp_ntz, queue_pos bigint, size_bytes bigint, bytes_ahead bigint"
    ),
    "ingest_metrics": "*period_start timestamp_ntz, processed bigint, failed bigint, queue_size bigint",
    "processing_attempts": (
        "*file_name string, *attempt_no int, started_at timestamp_ntz, ending string, reason string, "
        "wait_seconds double, work_seconds double"
    ),
    "approx_processing_quantiles": (
        "*table_name string, runs bigint, p50_seconds double, p95_seconds double, p99_seconds double"
    ),
    "stale_uploads": "*file_name string, first_seen timestamp_ntz, age_seconds bigint",
    "missing_deliveries": "*table_name string, *gap_start date, gap_end date, missing_days int",
    "delivery_latency": (
        "*table_name string, *stem string, marked_at timestamp_ntz, arrived_at timestamp_ntz, latency_seconds double, "
        "later_arrivals bigint"
    ),
    "spend_per_token": "*token string, auth_rows bigint, total_amount bigint, merchants bigint",
    "approx_hot_cards": "*token string, approx_rows bigint, keyed_rows bigint",
    "tokens_without_master": "*token string, auth_rows bigint, note_rows bigint, named_as_parent boolean",
    "check_join_preservation": "*link_name string, pairs_by_key bigint, pairs_by_token bigint, preserved boolean",
    "upsert_auths": (
        "*auth_id bigint, file_name string, deliveries bigint, auth_time timestamp_ntz, card_token string, "
        "account_token string, amount bigint"
    ),
    "upsert_card_master": (
        "*card_token string, record_id bigint, parent_token string, product string, card_status string, "
        "updated_stamp string"
    ),
    "card_status_history": (
        "*card_token string, *valid_from string, valid_to string, card_status string, record_count bigint"
    ),
    "card_family_roots": "*card_token string, root_token string, hops int, family_size bigint, looping boolean",
    "spend_by_product": "*auth_month string, *product string, auth_rows bigint, cards bigint, total_amount bigint",
    "auths_before_mentions": "*note_id bigint, *token string, auth_rows bigint, total_amount bigint",
    "leak_exposure": "*token string, leaks bigint, leaking_files bigint, card_status string",
    "stream_arrivals": (
        "*file_name string, first_event_id bigint, first_seen timestamp_ntz, event_count bigint, "
        "completed_at timestamp_ntz, size_bytes bigint"
    ),
    "stream_upload_timeouts": (
        "*file_name string, final_name string, started_at timestamp_ntz, finished_at timestamp_ntz"
    ),
    "stream_queue_metrics": "*table_name string, processed bigint, failed bigint, queue_size bigint",
    "stream_tokenize_notes": (
        "*note_id bigint, card_no string, note_1 string, note_2 string, note_3 string, note_4 string, note_5 string, "
        "note_6 string, note_7 string"
    ),
    "stream_daily_spend": "*token string, *auth_date date, auth_count bigint, total_amount bigint",
    "stream_leak_alerts": (
        "*file_name string, *column_name string, leaks bigint, leaking_rows bigint, distinct_cards bigint, "
        "first_auth_id bigint"
    ),
    "classify_findings": "*review_id bigint, card_score double, is_card int",
    "score_chargebacks": "*auth_id bigint, token string, risk_score double, chargeback string",
    "predict_processing_time": (
        "*event_id bigint, file_name string, size_bytes bigint, work_seconds double, predicted_seconds double"
    ),
}


def assert_result_schema(
    query_name: str, result_df: DataFrame, result_table: pa.Table
) -> None:
    """Assert that a query result has the expected schema and no duplicate keys.

    Queries whose output schema depends on their input have no entry and are skipped.
    """
    if query_name in EXPECTED_SCHEMAS:
        assert ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_SCHEMAS[
            query_name
        ].replace("*", "")
        if key_columns := [
            column.split()[0][1:]
            for column in EXPECTED_SCHEMAS[query_name].split(", ")
            if column.startswith("*")
        ]:
            assert len(result_table.group_by(key_columns).aggregate([])) == len(
                result_table
            )
