"""Generate a small warehouse of edge-case data: skewed keys, duplicates, nulls, cycles and unusual text.

All numbers, names and text are synthetic, including the deliberately corrupted values.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import expected_token, append_check_digit

NOTE_COLUMNS = [f"note_{number}" for number in range(1, 8)]
TO_FULL_WIDTH_DIGITS = str.maketrans("0123456789", "０１２３４５６７８９")

# Boundary dates: DST transitions, the model training cutoff and the directory listing date.
BUSY_DAYS = [
    datetime(2024, 11, 3),
    datetime(2024, 12, 31),
    datetime(2025, 1, 31, 20),
    datetime(2024, 3, 10),
]

POLICIES = [
    (
        "card_auths",
        "risk",
        ["card_no", "account_no", "card_no", None, "absent"],
        ["country"],
        ["ref_no"],
        ",",
    ),
    (
        "card_notes",
        "a/b",
        ["card_no"],
        [*NOTE_COLUMNS, "card_no"],
        ["logged_stamp", "device_no", "note_id"],
        None,
    ),
    (
        "card_master",
        "ledger",
        ["card_no", "parent_card_no"],
        None,
        ["updated_stamp", "attr_050", "ATTR_001"],
        ",",
    ),
    (
        "payments",
        "ledger",
        ["card_no"],
        ["memo", "card_no", None],
        ["posted_stamp", "posted_stamp"],
        "",
    ),
    ("calls", "risk", None, ["memo", "remark"], None, "\t"),
    ("codes_v2", "ledger", [], [], [""], "|"),
    ("orphans", "", ["card_no"], [], [], ","),
    ("unused", None, ["card_no"], [], ["x"], ","),
]
SEPARATORS = {"calls": "\t", "codes_v2": "|"}


class TableGenerator:
    """Generates reproducible random rows for each table from a seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        payloads = (
            str(self.random.randrange(10**14, 10**15))[: self.one(13, 14, 15, 15, 15)]
            for _ in range(120)
        )
        self.cards = [append_check_digit(payload) for payload in payloads]
        self.names = list(dict.fromkeys(self.file_name() for _ in range(110)))

    def one(self, *options):
        return self.random.choice(options)

    def mostly(self, default, *alternatives, share: float = 0.1):
        return self.one(*alternatives) if self.random.random() < share else default

    def skewed(self, options: list):
        return self.mostly(self.one(*options), options[0], share=0.35)

    def card_value(self, overlong_rate: float = 0.0) -> str | None:
        card = self.skewed(self.cards)
        edge_cases = (
            None,
            "",
            "N/A",
            " ",
            "0",
            "12-34",
            card.zfill(16),
            f" {card}"[:16],
            card.translate(TO_FULL_WIDTH_DIGITS),
        )
        value = self.mostly(
            card,
            *edge_cases,
            expected_token(card),
            card[:15] + "\n",
            "😀" * 16,
            "+" + card[:15],
            share=0.2,
        )
        return self.mostly(
            value, f"{card}   ", f"{card.zfill(16)}\n", share=overlong_rate
        )

    def written_number(self) -> str:
        card = self.skewed(self.cards)
        index = self.random.randrange(len(card))
        card = self.mostly(
            card,
            card[:index] + self.one(*"0123456789") + card[index + 1 :],
            "0" * 15,
            share=0.25,
        )
        separator = self.one(
            "-", " ", " ", "\t", "\x0b", ".", " - ", "    ", "\xa0", chr(0x3000), "/"
        )
        grouped = separator.join(card[start : start + 4] for start in range(0, 16, 4))
        edge_cases = (
            f"00{card}",
            f"0{grouped}",
            f"000{card}",
            f"1234 {grouped}",
            f"{card}7",
            card.translate(TO_FULL_WIDTH_DIGITS),
        )
        return self.one(card, card, grouped, grouped, " ".join(card), *edge_cases)

    def text(self, breaks: bool = True) -> str | None:
        words = [
            "paid",
            "é😀",
            '"',
            "\\",
            ",",
            "|",
            "$1",
            "12",
            "x",
            " ",
            "-",
            chr(0x2028),
            *["\n", "\r\n"] * breaks,
        ]
        fragments = (
            self.one(self.written_number(), *self.random.sample(words, 2))
            for _ in range(self.one(1, 3, 9))
        )
        return self.mostly(self.one("", " ", " ").join(fragments), None, "", share=0.3)

    def harmless(self, leak_rate: float) -> str | None:
        card = self.skewed(self.cards)
        safe_value = self.one(
            "shop",
            "a, b",
            None,
            "",
            " ",
            "0" + card.zfill(16),
            "1234567890123456",
            'say "hi"',
            "\\",
        )
        return self.mostly(
            safe_value,
            card,
            f"1234567890123456 {card}x{card}",
            self.written_number(),
            share=leak_rate,
        )

    def time(self) -> datetime:
        start = self.one(*BUSY_DAYS)
        return start + timedelta(
            minutes=30 * self.random.randrange(10),
            microseconds=self.mostly(0, 1, -1, 250_000),
        )

    def written_time(self, time_format: str) -> str | None:
        text = (self.time() + timedelta(days=self.one(0, 0, 1, 7))).strftime(
            time_format
        )
        invalid_date = datetime(2024, 2, 28).strftime(time_format).replace("28", "30")
        return self.mostly(
            text,
            None,
            "",
            f"{text}\n",
            f" {text}",
            text[:-1],
            text[:-2] + "60",
            invalid_date,
        )

    def delivery(self, table: str) -> tuple[str, float]:
        """Return a file name and the rate at which that file's values fail validation."""
        dated_names = [f"{table}_2025010{day}.csv" for day in range(1, 8)]
        name = self.skewed(
            [
                *dated_names,
                f"{table}.csv",
                f"{table}_20250101",
                "_a b%é*=_202413990.csv",
                ".csv",
            ]
        )
        return name, 0.08 if name in dated_names[4:] else 0.0

    def file_name(self) -> str:
        table = self.skewed(
            [
                "payments",
                "calls",
                "calls",
                "codes_v2",
                "orphans",
                "Payments",
                "x é",
                "p_20240101",
            ]
        )
        date = self.mostly(
            f"_202501{self.random.randrange(1, 29):02}",
            "",
            "_20241399",
            "_20250105_fix",
        )
        suffix = self.mostly(
            ".csv",
            ".CSV",
            ".csv.tmp",
            ".tmp",
            ".csv.filepart",
            ".filepart",
            ".csv\n",
            share=0.25,
        )
        return f"{table}{self.one('', '_7', '_12345678')}{date}{suffix}"

    def file_text(self, name: str, num_records: int, error_rate: float) -> str | None:
        separator = SEPARATORS.get(
            name.split("_2")[0].removesuffix("_7").removesuffix("_12345678"), ","
        )
        header = ["rec_no", "card_no", "memo", "posted_stamp", "remark"]
        header += self.mostly(
            [],
            ["channel"],
            ["memo"],
            ["card_no", "Card_No"],
            ["", ""],
            ["a,b"],
            share=0.4,
        )
        header = self.mostly(header, self.random.sample(header, len(header)), share=0.3)
        header = self.mostly(
            header,
            [column for column in header if column != "memo"],
            share=5 * error_rate,
        )

        def format_field(value: str | None) -> str:
            value = (value or "").replace("\n", "")
            quoted = '"' + value.replace('"', '""') + '"'
            return (
                quoted
                if set(value) & set(f'"{separator}')
                else self.mostly(value, quoted)
            )

        def generate_record() -> str:
            generators = {
                "card_no": lambda: self.card_value(error_rate),
                "memo": lambda: self.text(breaks=False),
            }
            fields = [
                format_field(
                    generators.get(column, lambda: self.harmless(error_rate))()
                )
                for column in header
            ]
            return separator.join(
                self.mostly(
                    fields, fields[:2], [*fields, ""], [*fields, "lost", '""', "too"]
                )
            )

        if name.endswith("_fix.csv"):
            separator = ","
        lines = [
            separator.join(map(format_field, header)),
            *(self.mostly(generate_record(), "", "  ") for _ in range(num_records)),
        ]
        return (
            self.mostly("", "\n", " \r\n")
            + self.one("\n", "\r\n").join(lines)
            + self.mostly("\n", "", share=0.3)
        )

    def card_auths(self) -> list[dict]:
        auths_by_key = {}
        for _ in range(420):
            name, error_rate = self.delivery("card_auths")
            auth_id = self.mostly(self.random.randrange(250), -5, 2**62)
            auths_by_key[auth_id, name] = {
                "auth_id": auth_id,
                "file_name": name,
                "auth_time": self.written_time("%Y-%m-%d %H:%M:%S"),
                "card_no": self.card_value(error_rate / 4),
                "account_no": self.card_value(),
                "amount": self.mostly(
                    str(self.random.randrange(-99, 999)),
                    None,
                    "1.5",
                    "+1",
                    "7\n",
                    "-0",
                    "9" * 13,
                ),
                "merchant_code": self.one("M1", "M2", "", None),
                "merchant_name": self.harmless(error_rate),
                "country": self.text(),
                "ref_no": self.harmless(0.3),
                "wallet_no": self.harmless(error_rate),
                "chargeback": self.one("Y", "N", "N", "y", None),
            }
        auths = list(auths_by_key.values())
        return auths + [self.skewed(auths) for _ in range(180)]

    def card_notes(self) -> list[dict]:
        deliveries = [self.delivery("card_notes") for _ in range(160)]
        notes = [
            {
                "note_id": note_id,
                "file_name": name,
                "logged_stamp": self.written_time("%Y%m%d%H%M%S"),
                "card_no": self.card_value(error_rate / 2),
                "subject": self.harmless(error_rate),
                "device_no": self.one(None, "490154203237518"),
            }
            | {
                column: self.text()
                for column in self.random.sample(NOTE_COLUMNS, self.one(0, 2, 7))
            }
            for note_id, (name, error_rate) in enumerate(deliveries)
        ]
        notes[0]["note_3"] = " and ".join(self.written_number() for _ in range(700))
        return notes

    def card_master(self) -> list[dict]:
        deliveries = [self.delivery("card_master") for _ in range(200)]
        records = [
            {
                "file_name": name,
                "card_no": self.card_value(error_rate / 2),
                "parent_card_no": self.one(None, self.card_value(), self.card_value()),
                "product": self.one("gold", "Gold", "", None),
                "card_status": self.one("open", "open", "closed", None),
                "updated_stamp": self.written_time("%Y%m%d%H%M%S"),
                "attr_001": self.harmless(error_rate),
                "attr_100": self.harmless(error_rate),
            }
            for name, error_rate in deliveries
        ]
        edges = [(n, n + 1) for n in range(100, 170)] + [
            (1, 2),
            (2, 3),
            (3, 1),
            (4, 1),
            (5, 5),
            (6, 5),
        ]
        records += [
            {"file_name": "m_20250101.csv", "card_no": str(a), "parent_card_no": str(b)}
            for a, b in edges
        ]
        return [
            record | {"record_id": record_id}
            for record_id, record in enumerate(records)
        ]

    def pair(self) -> dict:
        card = self.one(*self.cards[:70])
        mistyped = card.zfill(16)[:-3] + self.one(*"0123456789") + card[-2:]
        token = self.mostly(
            expected_token(card[::-1]),
            "7" * 16,
            self.one(*self.cards).zfill(16),
            "x1",
            share=0.3,
        )
        return {
            "card_key": self.mostly(
                card.zfill(16), card, None, "0" * 16, mistyped, "", share=0.3
            ),
            "token": token,
        }

    def token_map(self) -> list[dict]:
        edges = [(n, n + 1) for n in range(500, 540)] + [
            (601, 602),
            (602, 601),
            (603, 602),
            (604, 604),
        ]
        return [self.pair() for _ in range(160)] + [
            {"card_key": f"{a:016}", "token": f"{b:016}"} for a, b in edges
        ]

    def map_imports(self) -> list[dict]:
        keys = self.random.sample(range(1000), 40)
        conflict_chain = [
            {"card_key": f"k{keys[(i + 1) // 2]}", "token": f"t{i // 2}"}
            for i in range(78)
        ]
        pairs = [
            pair | {"delivery_id": self.skewed([3, -1, 7, 9])}
            for pair in conflict_chain + self.token_map()[:90]
        ]
        return [*pairs, {"delivery_id": 7}, {"delivery_id": 8, "card_key": "1"}]

    def mint_batches(self) -> list[dict]:
        requests = []
        for request_id in range(50):
            keys = [
                self.mostly(self.skewed(self.cards[::-1]), None)
                for _ in range(self.one(0, 1, 3, 6))
            ]
            items = [
                self.mostly(
                    {"encoded_value": str(self.random.random())}, None, {}, share=0.05
                )
                for _ in keys
            ]
            response = self.mostly(
                items,
                None,
                items[:-1],
                [*items, None],
                [*items, {"encoded_value": "9"}],
                share=0.4,
            )
            requests.append(
                {
                    "request_id": request_id,
                    "sent_at": self.time(),
                    "batch_input": keys,
                    "batch_results": response,
                }
            )
        return requests

    def table_policies(self) -> list[dict]:
        fields = (
            "table_name",
            "container",
            "key_columns",
            "text_columns",
            "skip_columns",
            "field_sep",
        )
        return [dict(zip(fields, policy)) for policy in POLICIES]

    def landing_files(self) -> list[dict]:
        texts = {
            name: self.file_text(name, self.one(0, 1, 3, 8), 0.02)
            for name in self.names[:90]
        }
        edge_cases = (None, "", "\n\n\n", "card_no,memo\n\n", " ")
        texts |= {
            f"{table}_{n}_20250201.csv": text
            for n, text in enumerate(edge_cases)
            for table in ("payments", "codes_v2")
        }
        texts["payments_20250202.csv"] = self.file_text("payments", 600, 0.0)
        pairs = [
            f"{expected_token(card[1:])},{self.mostly(card.zfill(16), card, '')}"
            for card in self.cards[60:100] * 2
        ]
        texts["token_map.csv"] = "\n".join(["token,card_key", *pairs, ""])
        return [
            {"file_name": name, "modified_at": self.time(), "file_text": text}
            for name, text in texts.items()
        ]

    def with_copies(self, events: list[dict]) -> list[dict]:
        events = [
            event | {"event_id": index * 10**9 - 7}
            for index, event in enumerate(events)
        ]
        return self.random.sample(events, len(events)) + [
            self.skewed(events) for _ in range(80)
        ]

    def watch_events(self) -> list[dict]:
        def generate_file_name() -> str:
            final_name = self.skewed(["calls_20250101.csv", *self.names])
            return self.mostly(
                final_name,
                f"{final_name}.tmp",
                final_name.replace(".csv", ".filepart"),
                share=0.3,
            )

        return self.with_copies(
            [
                {
                    "file_name": generate_file_name(),
                    "event_kind": self.one(
                        "create", "close_write", "moved_to", "moved_to", "other"
                    ),
                    "seen_at": self.mostly(self.time(), None),
                    "size_bytes": self.mostly(
                        self.random.randrange(10**8), None, 0, -1
                    ),
                }
                for _ in range(500)
            ]
        )

    def queue_events(self) -> list[dict]:
        # A complete processing run in January for a file with no watcher events.
        late_run = [
            {
                "event_id": 10**9 + n,
                "file_name": "unseen.csv",
                "event_at": datetime(2025, 1, 9, n),
                "status": status,
            }
            for n, status in enumerate(["processing", "processed"])
        ]
        return late_run + self.with_copies(
            [
                {
                    "file_name": self.skewed(["token_map.csv", *self.names]),
                    "event_at": self.mostly(self.time(), None, share=0.25),
                    "status": self.mostly(
                        self.one("pending", "processing", "processed", "failed"),
                        "pending",
                        "other",
                    ),
                    "reason": self.one(None, "leak", "timeout"),
                }
                for _ in range(450)
            ]
        )

    def storage_objects(self) -> list[dict]:
        paths = [
            "trigger/card_auths/card_auths_20250102.trigger",
            "a/b/card_notes/2025/01/card_notes_20250103/x/y",
        ]
        paths += [
            "trigger/t/.trigger",
            "trigger/a/b/c/d/e",
            "staging/a/b/c/d/e",
            "//////",
            "/////",
            "x",
            "",
        ]
        paths += [
            "trigger/calls/calls_20250101.trigger",
            "trigger/other/calls_20250101.trigger",
        ]
        for _ in range(150):
            stem = self.skewed(self.names[::4]).removesuffix(".csv")
            table = stem.split("_")[0]
            name = self.one("p0", "p1", "p2", "_SUCCESS", "p0.crc", "", "deep/p0")
            folder = f"{self.one('ledger', 'risk')}/{table}/2025/{self.mostly('01', '02', '1')}/{stem}"
            paths.append(
                self.one(
                    f"staging/{stem}/{name}",
                    f"{folder}/{name}",
                    f"trigger/{table}/{stem}.trigger",
                )
            )
        return [
            {
                "object_path": path,
                "size_bytes": len(path),
                "md5": self.one("ab", "AB", "c", None),
                "written_at": written_at,
            }
            for path, written_at in {path: self.time() for path in paths}.items()
        ]

    def finding_reviews(self) -> list[dict]:
        return [
            {
                "review_id": review_id,
                "found_at": self.time(),
                "column_name": self.one("memo", "MEMO"),
                "text_before": self.one("paid with", "PAID With", "", None, "端末 #"),
                "digit_count": 16,
                "last_four": "1111",
                "text_after": self.one("", None),
                "is_card": self.one(0, 1, None, 7),
            }
            for review_id in range(80)
        ]

    def documents(self) -> list[dict]:
        return [
            {
                "doc_id": doc_id,
                "text": self.mostly(self.text(), self.cards[0], share=0.35),
            }
            for doc_id in range(90)
        ]

    def pages(self) -> list[dict]:
        return [
            {"page_id": page_id, "url": self.text(), "html": self.text()}
            for page_id in range(60)
        ]


def write(output_dir: Path, like: Path, seed: int = 0) -> None:
    """Write every table the queries read, using the schemas from the reference warehouse at ``like``."""
    generator = TableGenerator(seed)
    for reference_path in sorted(like.glob("*.parquet")):
        if make_rows := getattr(generator, reference_path.stem, None):
            pq.write_table(
                pa.Table.from_pylist(make_rows(), pq.read_schema(reference_path)),
                output_dir / reference_path.name,
            )
