"""Small input datasets with hand-computed query results. All card numbers are public test numbers."""

from collections.abc import Callable
from datetime import date, datetime, timedelta
from typing import NamedTuple

from cardveil.plans import (
    analytics,
    audits,
    intake,
    landing,
    operations,
    streams,
    text,
    tokens,
)
from tests.support import AMEX, VISA, expected_token


class Example(NamedTuple):
    """A query with its input tables and expected rows.

    Each ``tables`` entry holds the space-separated names of its populated columns, followed by its rows.
    Omitted tables are empty.
    """

    query: Callable
    tables: dict[str, list]
    rows: list[tuple]
    where: str = "true"


def at(seconds: float) -> datetime:
    return datetime(2025, 1, 1) + timedelta(seconds=seconds)


def make_service_response(*values: str | None) -> list[dict]:
    return [{"encoded_value": value} for value in values]


CARD_KEYS = [f"{number:016d}" for number in range(10)]
T = [expected_token(key) for key in CARD_KEYS]
INVALID_CARD = "4111111111111112"
POLICY_COLUMNS = "table_name container key_columns text_columns skip_columns"
JAN = "ledger/pay/2025/01/pay_202501"
DEC = "ledger/pay/2024/12/pay_202501"

DELIVERY_TABLES = {
    "table_policies": [
        POLICY_COLUMNS,
        ("pay", "ledger", ["card", "card"], ["memo", "card"], ["dead", None]),
    ],
    "landing_files": [
        "file_name modified_at file_text",
        ("pay_20250101.csv", at(9), "card,memo,shop\n1,a,b\n"),
        ("pay_2_20250102.csv", at(0), 'memo,card,Shop\n"x,y",2\n\n,3,s,,lost,\n'),
        ("pay_20250103.csv", at(0), "memo,card,Shop\n"),
        ("pay.csv", at(0), "other\n1\n"),
        ("misc_20250101.csv", at(0), f"a,,a\n{VISA} {AMEX},{INVALID_CARD},{VISA}\n"),
        ("c.tmp", at(0), "x"),
        ("unseen.tmp", at(0), "x"),
    ],
    "storage_objects": [
        "object_path md5 size_bytes written_at",
        (f"{JAN}01/a", "AB", 1, at(10)),
        (f"{JAN}01/b", None, 2, at(30)),
        (f"{JAN}01/deep/c", "00", 4, at(40)),
        (f"{DEC}03/a", "cd", 8, at(1)),
        (f"{DEC}03/x", "00", 16, at(1)),
        (f"{JAN}04/a", "00", 32, at(5)),
        (f"{JAN}05/a", "00", 64, at(5)),
        *(
            (f"trigger/pay/pay_2025010{day}.trigger", None, 0, at(s))
            for day, s in {1: 20, 3: 50, 4: 5, 6: 60}.items()
        ),
        *(
            (f"staging/pay_20250101/{name}", "ab", 0, at(0))
            for name in ("a", "b", "gone", "_SUCCESS", ".a.crc")
        ),
        ("staging/pay_20250103/a", "ce", 0, at(0)),
        ("staging/pay_20250104/_SUCCESS", None, 0, at(0)),
    ],
    "watch_events": [
        "event_id file_name event_kind seen_at size_bytes",
        *[(3, "pay_20250101.csv", "moved_to", at(21), None)] * 2,
        (2, "pay_20250101.csv", "close_write", at(19.5), 7),
        (1, "pay_20250101.csv", "create", at(0), 0),
        (4, "pay_20250104.csv", "close_write", at(5), 9),
        (5, "pay_7_20250106.csv", "create", None, 0),
        (6, "pay_20250231.csv", "create", at(0), 0),
        (7, "a.csv.tmp", "create", at(0), 0),
        (8, "a.csv", "moved_to", at(3601), 1),
        (9, "b.filepart", "create", at(0), 0),
        (10, "b.csv", "moved_to", at(3600), 2),
        (11, "c.tmp", "create", at(0.5), 0),
        (12, "c.tmp", "close_write", at(9), 0),
    ],
}

QUEUE_TABLES = {
    "watch_events": DELIVERY_TABLES["watch_events"],
    "queue_events": [
        "event_id file_name event_at status reason",
        (6, "a.csv", at(2004), "processed", None),
        (1, "a.csv", at(0), "pending", None),
        *[(2, "a.csv", at(1.5), "processing", None)] * 2,
        (3, "a.csv", at(1), "failed", "leak"),
        (4, "a.csv", None, "pending", None),
        (5, "a.csv", at(2000), "processing", None),
        (7, "b.csv", at(10), "processing", None),
        (8, "b.csv", at(20), "pending", None),
        (9, "c.csv", at(30), "failed", "empty"),
        (10, "d.csv", at(40), "processing", None),
        (11, "e.csv", None, "pending", None),
    ],
    "landing_files": [
        "file_name modified_at file_text",
        ("a.csv", at(1), "x"),
        ("b.csv", at(3), None),
        ("c.csv", at(2), ""),
        ("e.csv", at(2), "é"),
        ("f.csv", at(4), "x"),
    ],
}

AUTH_COLUMNS = "auth_id file_name auth_time card_no account_no amount merchant_code merchant_name ref_no"
CARD_TABLES = {
    "table_policies": [
        POLICY_COLUMNS,
        (
            "card_auths",
            "c",
            ["card_no", "account_no"],
            None,
            ["ref_no", "wallet_no", "card_no"],
        ),
        ("card_notes", "c", ["card_no"], ["note_1"], None),
        ("card_master", "c", ["card_no", "parent_card_no"], None, ["updated_stamp"]),
    ],
    "token_map": [
        "card_key token",
        *[
            (CARD_KEYS[1], "b"),
            (CARD_KEYS[1], "a"),
            (CARD_KEYS[1], "a"),
            (CARD_KEYS[2], "a"),
            ("3", "c"),
            (None, "d"),
            (VISA, "v"),
            (CARD_KEYS[9], CARD_KEYS[4]),
        ],
    ],
    "map_imports": [
        "delivery_id card_key token",
        *[
            (1, CARD_KEYS[1], "z"),
            (1, CARD_KEYS[1], "a"),
            (1, CARD_KEYS[2], "y"),
            (1, CARD_KEYS[7], "y"),
        ],
        *[(2, CARD_KEYS[8], None), (2, CARD_KEYS[5], CARD_KEYS[5]), (2, None, "q")],
    ],
    "mint_batches": [
        "request_id sent_at batch_input batch_results",
        (
            7,
            at(5),
            [CARD_KEYS[3], CARD_KEYS[1], CARD_KEYS[3]],
            make_service_response("t1", "t2", "t0", None),
        ),
        (2, at(1), [CARD_KEYS[4], CARD_KEYS[5]], make_service_response("t4")),
        (3, at(1), [CARD_KEYS[4], CARD_KEYS[5]], make_service_response(None)),
        (4, at(1), [CARD_KEYS[6]], None),
        (5, at(1), [], []),
        (
            6,
            at(9),
            [CARD_KEYS[3], None, CARD_KEYS[4]],
            make_service_response("t5", "t6", "t7"),
        ),
    ],
    "card_auths": [
        AUTH_COLUMNS,
        *[(1, "f1", "2025-01-01 10:00:00", "1", "3", "100", "m1", None, None)] * 2,
        (2, "f2", "2025-02-03 10:00:00", "3", "N/A", "-30", "m1", VISA, None),
        (
            2,
            "f1",
            "2025-01-02 10:00:00",
            "0-2",
            "1",
            "1.5",
            "m2",
            "4111 1111 1111 1111",
            VISA,
        ),
        (
            3,
            "f1",
            "2025-02-30 10:00:00",
            "4111-1111-1111-1111",
            None,
            "7",
            None,
            None,
            AMEX,
        ),
        (4, "f3", "2025-01-08 09:00:00", "4", None, "x", "m1", None, None),
        (5, "f3", "2025-01-08 10:00:00", " 1", None, "5", "m1", None, None),
    ],
    "card_notes": [
        "note_id file_name logged_stamp card_no note_1",
        (
            1,
            "n1",
            "20250108100000",
            "4",
            f"é{VISA}, 4111-1111-1111-1112 or 4111.1111.1111.1111",
        ),
    ],
    "card_master": [
        "record_id file_name card_no parent_card_no product card_status updated_stamp",
        (1, "w1", "1", None, "basic", "open", "20250101000000"),
        (2, "w1", "1", None, "basic", "open", "20250102000000"),
        (3, "w2", "1", "3", "silver", "lost", "20250105000000"),
        (4, "w1", "2", "6", "gold", "closed", "20250105000000"),
        (5, "w2", "6", "5", "basic", None, None),
        (6, "w2", VISA, VISA, "black", "open", "20250101100000"),
    ],
}

# Authorizations on either side of a card record's update timestamp and of each bound of the note's 7-day lookback.
BOUNDARY_CASE_TABLES = CARD_TABLES | {
    "card_auths": [
        "auth_id file_name card_no auth_time amount",
        (1, "f1", VISA, "2025-01-01 09:59:59", "2"),
        (2, "f1", VISA, "2025-01-01 10:00:00", "1"),
        (3, "f1", VISA, "2025-01-08 09:59:59", "x"),
        (4, "f1", VISA, "2025-01-08 10:00:00", "4"),
        (5, "f1", VISA, "2025-02-01 00:00:00", "8"),
        (6, "f1", VISA, "2024-12-31 23:59:59", "16"),
    ]
}

EXAMPLES = [
    Example(
        landing.header_drift,
        DELIVERY_TABLES,
        [("pay_2_20250102.csv", "pay", "pay_20250101.csv", ["Shop"], ["shop"], True)],
    ),
    Example(
        landing.policy_coverage,
        DELIVERY_TABLES,
        [
            ("pay", "card", "key", True, 4, 3),
            ("pay", "memo", "text", True, 4, 3),
            ("pay", "dead", "skipped", True, 4, 0),
            ("pay", "shop", "scanned", True, 4, 1),
            ("pay", "Shop", "scanned", True, 4, 2),
            ("pay", "other", "scanned", True, 4, 1),
            ("misc", "a", "scanned", False, 1, 1),
            ("misc", "", "scanned", False, 1, 1),
        ],
    ),
    Example(
        landing.ragged_records,
        DELIVERY_TABLES,
        [("pay_2_20250102.csv", 1, 3, 2, 0), ("pay_2_20250102.csv", 2, 3, 6, 1)],
    ),
    Example(
        landing.leak_gate,
        DELIVERY_TABLES,
        [
            *(
                (name, 1, 0, [], False)
                for name in ("pay_20250101.csv", "pay_2_20250102.csv", "pay.csv")
            ),
            ("misc_20250101.csv", 3, 3, ["a"], True),
        ],
    ),
    Example(
        landing.duplicate_deliveries,
        DELIVERY_TABLES,
        [("pay_20250101.csv", 3, True, at(40)), ("pay_20250103.csv", 0, True, at(50))],
    ),
    Example(
        landing.verify_publication,
        DELIVERY_TABLES,
        [
            ("pay_20250101", "a", f"{JAN}01/a", "match"),
            ("pay_20250101", "b", f"{JAN}01/b", "unverified"),
            ("pay_20250101", "gone", None, "missing"),
            ("pay_20250103", "a", f"{DEC}03/a", "differs"),
            ("pay_20250103", "x", f"{DEC}03/x", "extra"),
        ],
    ),
    Example(
        landing.audit_markers,
        DELIVERY_TABLES,
        [
            ("pay", "pay_20250101", 2, 3, at(20), "early_marker"),
            ("pay", "pay_20250103", 2, 24, at(50), "misplaced"),
            ("pay", "pay_20250104", 1, 32, at(5), "complete"),
            ("pay", "pay_20250105", 1, 64, None, "no_marker"),
            ("pay", "pay_20250106", 0, 0, at(60), "no_data"),
        ],
    ),
    Example(
        intake.combine_deliveries,
        {
            "token_map": CARD_TABLES["token_map"],
            "table_policies": [
                POLICY_COLUMNS,
                ("payments", "c", ["card_no"], None, None),
            ],
            "landing_files": [
                "file_name modified_at file_text",
                (
                    "payments_20250101.csv",
                    at(0),
                    "amount,card_no,amount,x\n007,1,8,y\n",
                ),
                ("payments_20250102.csv", at(0), "memo\nno card column\n"),
            ],
        },
        [
            (
                "payments_20250101.csv",
                1,
                "20250101",
                None,
                "a",
                None,
                "007",
                None,
                None,
                None,
            )
        ],
    ),
    Example(
        operations.delivery_latency,
        DELIVERY_TABLES,
        [
            ("pay", "pay_20250101", at(20), at(19.5), 0.5, 1),
            ("pay", "pay_20250103", at(50), None, None, 0),
            ("pay", "pay_20250104", at(5), at(5), 0.0, 0),
            ("pay", "pay_20250106", at(60), None, None, 0),
        ],
    ),
    Example(
        operations.missing_deliveries,
        DELIVERY_TABLES,
        [
            ("pay", date(2025, 1, 2), date(2025, 1, 3), 2),
            ("pay", date(2025, 1, 5), date(2025, 1, 5), 1),
        ],
    ),
    Example(
        operations.stale_uploads, DELIVERY_TABLES, [("c.tmp", at(0.5), 31 * 86400 - 1)]
    ),
    Example(
        streams.stream_arrivals,
        DELIVERY_TABLES,
        [
            ("pay_20250101.csv", 1, at(0), 3, at(21), None),
            ("pay_20250104.csv", 4, at(5), 1, at(5), 9),
            ("pay_7_20250106.csv", 5, None, 1, None, None),
            ("pay_20250231.csv", 6, at(0), 1, None, None),
            ("a.csv", 8, at(3601), 1, at(3601), 1),
            ("b.csv", 10, at(3600), 1, at(3600), 2),
        ],
    ),
    Example(
        streams.stream_upload_timeouts,
        DELIVERY_TABLES,
        [("a.csv.tmp", "a.csv", at(0), at(3601)), ("c.tmp", "c.csv", at(0.5), None)],
    ),
    Example(
        streams.stream_queue_metrics,
        QUEUE_TABLES,
        [
            ("a", 1, 0, 0),
            ("b", 0, 0, 1),
            ("c", 0, 1, 0),
            ("d", 0, 0, 1),
            ("e", 0, 0, 1),
        ],
    ),
    Example(
        operations.current_file_status,
        QUEUE_TABLES,
        [
            ("a.csv", 6, at(2004), "processed", None, 2, None),
            ("b.csv", 8, at(20), "pending", None, 1, "pending"),
            ("c.csv", 9, at(30), "failed", "empty", 0, "failed"),
            ("d.csv", 10, at(40), "processing", None, 1, "pending"),
            ("e.csv", 11, None, "pending", None, 0, "pending"),
        ],
    ),
    Example(
        operations.reconcile_queue,
        QUEUE_TABLES,
        [
            ("a.csv", "new", "processed", at(1), True),
            ("b.csv", "known", "pending", at(3), True),
            ("c.csv", "known", "failed", at(2), False),
            ("d.csv", "vanished", "processing", None, False),
            ("e.csv", "known", "pending", at(2), False),
            ("f.csv", "new", None, at(4), False),
        ],
    ),
    Example(
        operations.unresolved_failures,
        QUEUE_TABLES,
        [("c.csv", at(30), "empty", 1, 31 * 24 - 1)],
    ),
    Example(
        operations.oldest_pending,
        QUEUE_TABLES,
        [("e.csv", at(2), 1, 2, 0), ("b.csv", at(3), 2, 0, 2)],
    ),
    Example(
        operations.processing_attempts,
        QUEUE_TABLES,
        [
            ("a.csv", 1, at(1.5), "failed", "leak", 1.5, None),
            ("a.csv", 2, at(2000), "processed", None, None, 4.0),
            ("b.csv", 1, at(10), "interrupted", None, None, None),
            ("d.csv", 1, at(40), "open", None, None, None),
        ],
    ),
    Example(
        operations.ingest_metrics,
        QUEUE_TABLES,
        [(at(-600), 0, 1, 3), (at(1400), 1, 1, 2)],
    ),
    Example(
        tokens.compact_token_map,
        CARD_TABLES,
        [
            (CARD_KEYS[1], "a", 3, 2),
            (CARD_KEYS[2], "a", 1, 1),
            ("3", "c", 1, 1),
            (VISA, "v", 1, 1),
            (CARD_KEYS[9], CARD_KEYS[4], 1, 1),
        ],
    ),
    Example(
        tokens.grow_token_map,
        CARD_TABLES,
        [(CARD_KEYS[n], T[n]) for n in (0, 3, 4, 5, 6)],
    ),
    Example(
        tokens.mint_via_service, CARD_TABLES, [(CARD_KEYS[n], T[n]) for n in (0, 3, 4)]
    ),
    Example(tokens.new_seed_rows, CARD_TABLES, [(CARD_KEYS[7], "y", 1)]),
    Example(
        tokens.mint_demand,
        CARD_TABLES,
        [("f1", 2, 0, 1, 1, 6), ("f2", 0, 1, 1, 1, 7), ("f3", 1, 0, 1, 1, 8)],
    ),
    Example(
        tokens.mint_completeness,
        CARD_TABLES,
        [
            (7, 3, 4, 0, "complete"),
            (2, 2, 1, 0, "short_reply"),
            (3, 2, 1, 1, "missing_value"),
            (4, 1, None, 0, "no_reply"),
            (5, 0, 0, 0, "complete"),
            (6, 3, 3, 0, "complete"),
        ],
    ),
    Example(
        tokens.append_minted_pairs,
        CARD_TABLES,
        [(CARD_KEYS[3], "t1", 7), (CARD_KEYS[4], "t7", 6)],
    ),
    Example(
        tokens.preview_map_imports,
        CARD_TABLES,
        [(1, 4, 0, False, 1, 1, 1, 1), (2, 3, 1, True, 1, 0, 0, 0)],
    ),
    Example(
        tokens.token_map_integrity,
        CARD_TABLES,
        [
            ("token_map", 8, 1, 0, 1, 7, 1, 1, 1, 0, True),
            ("map_imports", 7, 1, 1, 0, 5, 0, 1, 1, 1, False),
        ],
    ),
    Example(tokens.token_collisions, CARD_TABLES, [("a", 2, 2, 4)]),
    Example(
        tokens.token_conflict_groups,
        CARD_TABLES,
        [(CARD_KEYS[n], CARD_KEYS[1], 3, 4) for n in (1, 2, 7)],
    ),
    Example(
        tokens.resolve_token_chains,
        {
            "token_map": [
                "card_key token",
                ("a", "b"),
                ("a", "x"),
                ("b", "c"),
                ("c", "end"),
                ("x", "x"),
                ("y", "x"),
            ]
        },
        [
            ("a", "end", 3, False),
            ("b", "end", 2, False),
            ("x", None, None, True),
            ("y", None, None, True),
        ],
    ),
    Example(
        tokens.map_coverage,
        CARD_TABLES,
        [
            ("card_auths", "card_no", 6, 4, 4, 2, 4 / 6),
            ("card_auths", "account_no", 4, 1, 3, 1, 0.25),
            ("card_notes", "card_no", 1, 0, 1, 0, 0.0),
            ("card_master", "card_no", 6, 5, 4, 3, 5 / 6),
            ("card_master", "parent_card_no", 4, 1, 4, 1, 0.25),
        ],
    ),
    Example(
        tokens.unused_map_entries,
        CARD_TABLES,
        [("3", "c", False), (CARD_KEYS[9], CARD_KEYS[4], True)],
    ),
    Example(
        audits.key_column_quality,
        {
            "card_notes": [
                "card_no",
                *zip(
                    [
                        None,
                        f"{VISA} ",
                        "",
                        "N/A",
                        "1",
                        "1",
                        INVALID_CARD,
                        f" {AMEX}",
                        AMEX,
                    ]
                ),
            ]
        },
        [
            ("card_notes", "card_no", *counts)
            for counts in [
                ("missing", 1, 0),
                ("overlength", 1, 1),
                ("no_digits", 2, 2),
                ("too_short", 2, 1),
            ]
            + [("luhn_failed", 1, 1), ("decorated", 1, 1), ("clean", 1, 1)]
        ],
    ),
    Example(
        audits.discover_card_columns,
        {
            "card_notes": [
                "note_1",
                (VISA,),
                (f"{VISA} ",),
                (f"{INVALID_CARD} x",),
                ("x",),
                (None,),
            ]
        },
        [
            ("card_notes", "note_1", 4, 3, 2, 1, 2 / 3),
            ("card_master", "product", 0, 0, 0, 0, None),
        ],
        where="column_name in ('note_1', 'product', 'file_name', 'note_id')",
    ),
    Example(
        audits.merged_spellings, CARD_TABLES, [("a", 2, 7, False), ("a", 2, 2, False)]
    ),
    Example(
        audits.overlength_report, CARD_TABLES, [("card_auths", "f1", "card_no", 1, 19)]
    ),
    Example(
        audits.reconcile_row_counts,
        CARD_TABLES,
        [
            ("card_auths", "f1", 4, 4, 3, 3, 2, 1, False),
            ("card_auths", "f2", 1, 1, 1, 1, 1, 1, True),
            ("card_auths", "f3", 2, 2, 2, 2, 2, 2, True),
            ("card_notes", "n1", 1, 1, 1, 1, 1, 1, True),
            ("card_master", "w1", 3, 3, 3, 3, 2, 1, False),
            ("card_master", "w2", 3, 3, 3, 3, 3, 3, True),
        ],
    ),
    Example(
        audits.audit_skip_lists,
        CARD_TABLES,
        [
            ("card_auths", "ref_no", 2, 2, 1, "exposed"),
            ("card_auths", "wallet_no", 0, 0, 0, "quiet"),
        ],
        where="table_name = 'card_auths'",
    ),
    Example(
        audits.already_tokenized_files,
        CARD_TABLES,
        [
            ("card_auths", "f1", 2, 2, 0, 0, False),
            ("card_auths", "f2", 1, 0, 0, 0, False),
            ("card_auths", "f3", 2, 1, 1, 0, False),
            ("card_notes", "n1", 1, 0, 1, 0, True),
            ("card_master", "w1", 2, 2, 0, 0, False),
            ("card_master", "w2", 3, 2, 0, 1, False),
        ],
    ),
    Example(
        text.extract_candidates,
        CARD_TABLES,
        [
            (1, "note_1", 1, 2, VISA, True, VISA),
            (1, "note_1", 2, 20, "4111-1111-1111-1112", False, None),
        ],
    ),
    Example(
        text.segment_text,
        CARD_TABLES,
        [
            (1, "note_1", 1, "é", VISA, "v"),
            (1, "note_1", 2, ", ", "4111-1111-1111-1112", None),
            (1, "note_1", 3, " or 4111.1111.1111.1111", "", None),
        ],
    ),
    Example(text.scan_blind_spots, CARD_TABLES, [(1, "note_1", "v", 1)]),
    Example(text.mistyped_cards, CARD_TABLES, [(1, "note_1", 2, 1, "v", 16)]),
    Example(
        analytics.check_join_preservation,
        CARD_TABLES,
        [
            ("auths_master", 10, 16, False),
            ("auths_notes", 1, 1, True),
            ("accounts_parents", 2, 2, True),
        ],
    ),
    Example(
        analytics.tokens_without_master,
        CARD_TABLES,
        [(T[3], 1, 0, True), (T[4], 1, 1, False)],
    ),
    Example(
        analytics.spend_per_token,
        CARD_TABLES,
        [("a", 4, 205, 2), (None, 1, 7, 0), (T[3], 1, -30, 1), (T[4], 1, None, 1)],
    ),
    Example(
        analytics.spend_by_product,
        CARD_TABLES,
        [("2025-01", "basic", 3, 1, 200), ("2025-01", "gold", 1, 1, 5)]
        + [("2025-01", None, 1, 1, None), ("2025-02", None, 1, 1, -30)],
    ),
    Example(
        analytics.spend_by_product,
        BOUNDARY_CASE_TABLES,
        [("2024-12", None, 1, 1, 16), ("2025-01", None, 1, 1, 2)]
        + [("2025-01", "black", 3, 1, 5), ("2025-02", "black", 1, 1, 8)],
    ),
    Example(analytics.auths_before_mentions, BOUNDARY_CASE_TABLES, [(1, "v", 2, 1)]),
    Example(
        analytics.upsert_auths,
        CARD_TABLES,
        [
            (1, "f1", 1, datetime(2025, 1, 1, 10), "a", T[3], 100),
            (2, "f2", 2, datetime(2025, 2, 3, 10), T[3], T[0], -30),
            (3, "f1", 1, None, None, None, 7),
            (4, "f3", 1, datetime(2025, 1, 8, 9), T[4], None, None),
            (5, "f3", 1, datetime(2025, 1, 8, 10), "a", None, 5),
        ],
    ),
    Example(
        streams.stream_daily_spend,
        CARD_TABLES,
        [("a", date(2025, 1, 1), 1, 100), ("a", date(2025, 1, 8), 1, 5)]
        + [(T[3], date(2025, 2, 3), 1, -30), (T[4], date(2025, 1, 8), 1, 0)],
    ),
    Example(
        streams.stream_leak_alerts,
        {
            "card_auths": [
                "auth_id file_name category",
                *[(9, "f", f"{VISA} {AMEX}")] * 2,
                (4, "f", f"0{AMEX}"),
            ]
        },
        [("f", "category", 5, 3, 2, 4)],
    ),
    Example(
        analytics.upsert_card_master,
        CARD_TABLES,
        [
            ("a", 4, T[6], "gold", "closed", "20250105000000"),
            (T[6], 5, T[5], "basic", None, None),
            ("v", 6, "v", "black", "open", "20250101100000"),
        ],
    ),
    Example(
        analytics.card_status_history,
        CARD_TABLES,
        [
            ("a", "20250101000000", "20250105000000", "open", 2),
            ("a", "20250105000000", None, "closed", 1),
            ("v", "20250101100000", None, "open", 1),
        ],
    ),
    Example(
        analytics.card_family_roots,
        CARD_TABLES,
        [("a", T[5], 2, 2, False), (T[6], T[5], 1, 2, False), ("v", "v", 0, 1, False)],
    ),
    Example(analytics.leak_exposure, CARD_TABLES, [("v", 2, 2, "open")]),
]
