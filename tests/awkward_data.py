"""Edge-case source tables, sampled from small pools of hand-picked values so that edge cases occur in combination.

All data is synthetic, including the malformed dates, IDs and CSV lines.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from cardlake import schemas
from tests.support import create_arrow_table

SCHEMAS = {
    "customers": schemas.CUSTOMERS_SCHEMA,
    "cards": schemas.CARDS_SCHEMA,
    "card_transactions": schemas.LEDGER_SCHEMA,
    "cards_processor_a": schemas.card_feed("A"),
    "cards_processor_b": schemas.schema(
        schemas.card_feed("B"), issue_date=schemas.DATE
    ),
    "processor_card_updates": schemas.CARD_NOTICES_SCHEMA,
    "transactions_anomalies": schemas.DELIVERED_FEED_SCHEMA,
    "feed_lines": schemas.FEED_LINES_SCHEMA,
    "equivalence_table_extended": schemas.build_equivalences_schema(("A", "B")),
    "financial_rules": schemas.TARIFFS_SCHEMA,
    "benefit_terms": schemas.BENEFIT_TERMS_SCHEMA,
    "product_rules": schemas.PRODUCT_RULES_SCHEMA,
}

SKEWED_CUSTOMER_ID = 5
NAMES = [
    None,
    "",
    "Ana",
    "ana",
    "Ana ",
    "José",
    "José",
    'Nilo, "Sur" y Cía',
    "two\nlines",
]
SEGMENTS = [
    None,
    "",
    "Gold",
    "Gold",
    "Gold",
    "gold",
    "Gold ",
    "Silver",
    "Bronze",
    "\U0001f48e",
]
NETWORKS = [None, "Norte", "NORTE", "Ñandú", " a,\\b "]
STATUSES = [
    None,
    "Active",
    "Active",
    "Active",
    "Active ",
    "Blocked",
    "Blocked",
    "blocked",
    "Expired",
]
AMOUNTS = [
    None,
    0.0,
    -0.0,
    0.005,
    0.125,
    -0.125,
    1.0,
    1.0,
    1.0,
    1.0,
    1.0,
    -1.0,
    10.0,
    10.01,
    -10.0,
    19.99,
    4e9,
]
LEDGER_DATES = [
    None,
    *map(
        date.fromisoformat,
        [
            "2025-06-16",
            "2025-06-17",
            "2026-02-28",
            "2026-03-01",
            "2026-03-19",
            "2026-03-20",
        ],
    ),
    *map(
        date.fromisoformat,
        [
            "2026-03-31",
            "2026-04-01",
            "2026-05-31",
            "2026-06-01",
            "2026-06-17",
            "2026-06-18",
        ],
    ),
]

KNOWN_CARD_IDS = [
    "A1",
    "A12",
    "A21",
    "A112",
    "B12",
    "B2",
    "",
    "NA",
    " B9 ",
    'q",\\',
    "\U0001f4b3Z",
]
UNKNOWN_CARD_IDS = [
    "a12",
    " A12",
    "A12 ",
    "\tA12",
    "A122",
    "A2",
    "1A2",
    "A",
    "Z\U0001f4b3",
    "N1",
    "X" * 300,
]
PROCESSOR_CARD_TYPES = [
    None,
    "GOLD_A",
    "gold_a",
    "BRONZE_A",
    "FLEET_A",
    "PILOT_A",
    "GOLD_B",
    "SILVER_B",
    "BRONZE_B",
    "YOUTH_B",
]
PROCESSOR_STATUSES = [
    None,
    "OPEN_A",
    "OPEN_A",
    "BLOCKED_A",
    "LOST_A",
    "LIVE_B",
    "LIVE_B",
    "FROZEN_B",
    " LIVE_B",
]
ISSUE_DATES = [None, date(2017, 12, 31), date(2019, 12, 31), date(2020, 1, 1)]
VALID_DATES = ["2026-05-19", "2026-05-20", "2026-06-15", "2026-06-16", "2026-06-17"]
INVALID_DATES = [
    *[
        None,
        "",
        "2026-06-18",
        "2026-02-29",
        "2026-6-1",
        "2026-06-01 ",
        "2026-06-01\n",
        "٢٠٢٦-06-01",
        "soon",
    ],
    *[
        "2026",
        "20260601",
        "20260618",
        "2026/06-01",
        "01/06/2026",
        "2026-06-01T09:41:00",
    ],
]

HEADERS = [
    "tx_id,card_id,amount,tx_date,extra_column",
    '"tx_date","amount","card_id","tx_id"',
    'tx_id,CARD_ID,amount ,tx_date,"note, ""x""",NA',
    "amount",
]
FIELD_VALUES = {
    "tx_id": [
        "",
        "NA",
        '"7"',
        "007",
        "-7",
        "+7",
        " 7",
        "7.0",
        "9223372036854775807",
        "9223372036854775808",
    ],
    "amount": [
        "",
        '""',
        '"NaN"',
        "nan",
        "-0",
        "1.",
        ".5",
        "1e3",
        '"4,10"',
        "$4",
        "-2.50",
        "9" * 30,
    ],
    "tx_date": ["null", "2026-02-30", '"2026-06-18"', "17/06/2026"],
    "text": [
        "N/A",
        '"a,b"',
        '"say ""hi"""',
        '""""',
        "back\\",
        '"\\"',
        'mid"dle',
        '"open',
        '"a"b',
        ' "a"',
        " A1",
    ],
}

EQUIVALENCES = [
    ("card_type", "GOLD_A", "GOLD_B", "GOLD"),
    ("card_type", "BRONZE_A", "BRONZE_B", "BRONZE"),
    ("card_type", None, "SILVER_B", "SILVER"),
    ("card_type", "FLEET_A", "YOUTH_B", "FLEET"),
    ("card_type", "FLEET_A", "YOUTH_B", "FLEET"),
    ("card_type", "GOLD_A", "YOUTH_B", None),
    ("card_type", "PILOT_A", None, "PILOT"),
    ("status", "ENDED_A", None, "CLOSED"),
    ("status", "OPEN_A", "LIVE_B", "ACTIVE"),
    ("status", "BLOCKED_A", "FROZEN_B", "BLOCKED"),
    ("status", "LOST_A", "FROZEN_B", "BLOCKED"),
    ("status", None, "FROZEN_B", "CLOSED"),
    ("Status", "OPEN_A", None, "BLOCKED"),
    (None, "GOLD_A", "GOLD_B", "NONE"),
]
TARIFFS = [
    ("A", "GOLD_A", 0.03, 12.0, 5.0),
    ("A", "BRONZE_A", 0.04, 8.0, 3.0),
    ("A", "FLEET_A", 0.02, 18.0, 7.0),
    ("A", "FLEET_A", 0.021, 19.0, 7.0),
    ("A", "PILOT_A", 0.033, 4.0, 2.0),
    ("B", "GOLD_B", 0.03, 12.004, 5.0),
    ("B", "BRONZE_B", 0.05, 5.0, 2.0),
    ("B", "BRONZE_B", 0.01, 5.0, None),
    ("B", "YOUTH_B", 0.028, 1.0, 1.0),
    ("b", "SILVER_B", 0.035, 8.0, 3.0),
    (None, None, 0.01, 1.0, 1.0),
    ("B", None, 0.001, 0.5, 0.5),
]
BENEFIT_TERMS = [
    ("A", "BRONZE_A", None, 3.0, None, "high_usage"),
    ("A", "BRONZE_A", 0.9, 5.0, 1.0, "high_usage"),
    ("B", "BRONZE_B", None, None, None, "high_usage"),
    ("B", "BRONZE_B", 0.0, 0.0, 0.0, "High_Usage"),
    ("A", "GOLD_A", 0.02, None, 0.0, "premium"),
    ("B", "SILVER_B", 0.02, 1.0, 1.0, "premium"),
    ("B", None, 0.0, 0.0, 0.0, "premium"),
]
PRODUCT_RULES = [
    (40, "B", None, "FROZEN_B", date(2020, 1, 1), "VINTAGE"),
    (10, "A", "GOLD_A", "BLOCKED_A", None, "GOLD_PLUS"),
    (20, None, "SILVER_B", None, date(2019, 12, 31), "EARLY"),
    (30, "A", "FLEET_A", None, date(2030, 1, 1), "NEVER"),
    (50, None, None, "OPEN_A", None, "OTHER"),
]


def tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows of every source table, keyed by table name."""
    rng = random.Random(seed)
    pick = rng.choice
    customer_ids = [None, 99, *[SKEWED_CUSTOMER_ID] * 10, *range(-2, 25)]
    card_ids = [*KNOWN_CARD_IDS, *(f"C{i}" for i in range(30))]

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = (
            rows + rng.choices(rows, k=len(rows) // 8) + [rows[0]] * (len(rows) // 10)
        )
        return rng.sample(rows, len(rows))

    def make_timestamp() -> datetime | None:
        offset = pick(
            [
                None,
                timedelta(0),
                timedelta(0),
                timedelta(microseconds=-1),
                timedelta(hours=pick(range(9))),
            ]
        )
        return (
            None
            if offset is None
            else datetime.fromisoformat(pick(VALID_DATES)) + offset
        )

    def make_tx_date(tx_id: int) -> date | None:
        return pick(LEDGER_DATES[: 2 + max(tx_id, 0) // 55])

    def make_feed_row() -> tuple:
        card_id = pick(
            [
                "A1",
                pick(KNOWN_CARD_IDS),
                pick(card_ids),
                pick([None, *UNKNOWN_CARD_IDS]),
            ]
        )
        amount = pick([2.5, 2.5, pick([float("nan"), *AMOUNTS])])
        tx_date = pick([pick(VALID_DATES)] * 3 + [pick(INVALID_DATES)])
        return (
            pick([*[None] * 40, *range(600)]),
            card_id,
            amount,
            tx_date,
            pick([None, None, "", "pos", 'a,"b"\nc']),
        )

    def make_card_state() -> tuple:
        return pick(customer_ids), pick(PROCESSOR_CARD_TYPES), pick(PROCESSOR_STATUSES)

    def make_card_update(update_id: int) -> tuple:
        card_id = pick(["A1", pick([*card_ids, "N1"])])
        replaced_id = pick([None] * 5 + [pick([*card_ids, "GONE"])])
        return (
            update_id,
            pick("AAB"),
            card_id,
            *pick([make_card_state(), (5, None, "LOST_A")]),
            replaced_id,
            rng.random() < 0.15,
        )

    tx_card_ids = [None, 777, *[3] * 20, *range(50)]
    return {
        "customers": [
            (
                key,
                pick(NAMES),
                "Gold" if key == SKEWED_CUSTOMER_ID else pick(SEGMENTS),
                pick(LEDGER_DATES),
            )
            for key in range(-2, 28)
        ],
        "cards": [
            (key, pick(customer_ids), pick(NETWORKS), pick(STATUSES))
            for key in range(60)
        ],
        "card_transactions": add_duplicates(
            [
                (
                    key,
                    pick(tx_card_ids[: 80 - key // 20]),
                    pick(AMOUNTS),
                    make_tx_date(key),
                )
                for key in range(-5, 700)
            ]
        ),
        "cards_processor_a": add_duplicates(
            [
                ("A1", 5, "BRONZE_A", None),
                *((pick([None, *card_ids]), *make_card_state()) for _ in range(35)),
            ]
        ),
        "cards_processor_b": add_duplicates(
            [
                (key, *make_card_state(), pick(ISSUE_DATES))
                for key in [None, *card_ids[:25]]
            ]
        ),
        "processor_card_updates": add_duplicates(
            [(*make_card_update(key), make_timestamp()) for key in range(240)]
        ),
        "transactions_anomalies": add_duplicates([make_feed_row() for _ in range(700)]),
        "feed_lines": _deliveries(rng),
        "equivalence_table_extended": EQUIVALENCES,
        "financial_rules": TARIFFS,
        "benefit_terms": BENEFIT_TERMS,
        "product_rules": PRODUCT_RULES,
    }


def write_tables(output_dir: Path, rows: dict[str, list[tuple]]) -> str:
    """Write each source table to ``output_dir`` as three Parquet files, or one empty file if it has no rows."""
    for name, schema in SCHEMAS.items():
        table_dir = output_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True)
        for part in range(3 if rows.get(name) else 1):
            pq.write_table(
                create_arrow_table(schema, rows.get(name, [])[part::3]),
                table_dir / f"part-{part}.parquet",
            )
    return str(output_dir)


def _deliveries(rng: random.Random) -> list[tuple]:
    def make_field(field_type: str, error_rate: float) -> str:
        valid_values = {
            "tx_id": str(rng.randrange(60)),
            "amount": "4.10",
            "tx_date": "2026-06-17",
            "text": "A1",
        }
        return (
            rng.choice(FIELD_VALUES[field_type])
            if rng.random() < error_rate
            else valid_values[field_type]
        )

    def make_record(field_types: list[str], error_rate: float) -> str:
        fields = [make_field(field_type, error_rate) for field_type in field_types]
        return ",".join(
            rng.choice([[], fields[:-1], [*fields, ""]])
            if rng.random() < error_rate / 3
            else fields
        )

    default_types = ["tx_id", "text", "amount", "tx_date", "text"]
    mostly_valid_file = [
        HEADERS[0],
        *(make_record(default_types, 0) for _ in range(9)),
        "",
        "1,A1,0,2026-06-17,",
    ]
    files = [
        [
            HEADERS[0],
            *(make_record(default_types, 0.3) for _ in range(200)),
            '1,A1,1,,"' + 'x,""' * 5000 + '"',
        ],
        [
            HEADERS[1],
            *(
                make_record(["tx_date", "amount", "text", "tx_id"], 0.1)
                for _ in range(40)
            ),
        ],
        [HEADERS[2], *(make_record([*default_types, "text"], 0.1) for _ in range(20))],
        [HEADERS[3], "1", '""', "", "99999999999999999999"],
        [HEADERS[0]],
        mostly_valid_file,
        mostly_valid_file,
        [HEADERS[0], *mostly_valid_file[2:]],
    ]
    return [
        (10 * i, line_no, line)
        for i, lines in enumerate(files)
        for line_no, line in enumerate(lines, 1)
    ]
