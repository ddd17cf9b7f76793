"""Generate a small shop dataset made up of edge cases.

All names, texts, corrupt messages and timings are synthetic. One hot key accounts for a third of
each log, rows are duplicated and out of order, and nulls are injected into every nullable column.
"""

from datetime import UTC, date, datetime
from decimal import Decimal
from random import Random

from rowlore import shop
from rowlore.shop import ShopTable
from tests.builders import (
    SCHEMA_REGISTRY,
    DataFolder,
    build_avro_schema,
    call,
    change,
    make_message_row,
    make_writer_schema_row,
)

IDS = [-3, 0, 1, 2, 3, 5, 8, 13, 65_535, 65_536, 2**40 + 7, 2**41]
TEXTS = [
    "",
    " padded ",
    "O'Neil",
    'say "hi"',
    "back\\slash",
    "line\nbreak\ttab",
    "{id} ${x} 100%",
    "Zoë",
    "Zoë",
    "ΟΔΥΣΣΕΥΣ",
    "İpek",
    "日本語 ½ 😀",
    "\x01control\x1f",
    "None",
    "who? me?",
    "again " * 300,
]
VALUES_BY_TYPE = {
    "bigint": [*IDS, 1, 1, 1, 1, 1, 404],
    "int": [-1, 0, 1, 33, 50, 100, 101, 2**31 - 1],
    "string": TEXTS,
    "boolean": [True, False],
    "date": [date(1957, 9, 24), date(1970, 1, 1), date(2004, 2, 29)],
    "timestamp": [
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
        datetime(2024, 10, 27, 1, 30, tzinfo=UTC),
    ],
    "decimal(19,2)": [
        Decimal(text)
        for text in ("0.00", "0.01", "-1.28", "3.90", "99.99", "10000000.00")
    ],
    "decimal(4,1)": [Decimal("19.0"), Decimal("0.0")],
}
RANGES = [
    "[3,6)",
    "[47,)",
    "(,3)",
    "(,)",
    "[-2,0)",
    "empty",
    "[5,5)",
    "[3, 6)",
    "(3,6)",
    "[1,2)\n",
    "[1234567890,)",
]
VALUES_BY_COLUMN = {
    "firstname": ["Ann", "Ann", "ann", "İpek", "", "who? me"],
    "lastname": ["Lee", "Lee", "O'Neil", "ΟΔΥΣΣΕΥΣ", "x" * 51],
    "gender": ["male", "male", "female", "female", "unisex", "Male", " male", ""],
    "category": [*shop.CATEGORIES[:3], "Watches & Jewelry", "apparel", ""],
    "size_us": RANGES,
    "size_uk": RANGES,
    "size_eu": RANGES,
}
QUESTIONS = [
    "What is the email of customer Ann Lee?",
    "What is the email of customer Ann Lee?",
    "  WHERE IS THE HOME OF CUSTOMER ANN O'NEIL?\t",
    "Is the birthday of customer İpek ΟΔΥΣΣΕΥΣ? Or that of customer who? me Lee?",
    "What is the email of customer  Lee?",
    "Who is the friend of customer Nobody Known?",
    "How many {context} products ${x} 100%?",
    "order " * 500,
    "?!",
    "",
    None,
    "Which article has size 3?",
]
TIMING_LINES = [
    "records,time_in_sec\r",
    "",
    "10,0.5\r",
    "10,0.5",
    "10,0.01",
    "15,600.24",
    "15,600.25",
    ' "15" , "007" \r',
    '" 15",1',
    '"15,1',
    "15;1",
    "15,1,2",
    "15,1.234",
    "15,.5",
    "1234567890,1",
    "١٥,1",
    "15,1\r\r",
    "999999999,999999999.99",
]
TIMING_FILES = [
    "runs/1/filling_up_db/alder-384.csv",
    "runs/1/query_db/birch-query-time-768.csv",
    "cedar-384.csv",
    "runs/2/query-384.csv",
    "runs/2/alder-384.csv.bak",
    "runs/2/Alder-384.csv",
    "runs/2/alder-512.csv",
]

_REORDERED_ARTICLES = {
    **dict(reversed(shop.ARTICLES.columns.items())),
    "weight": "double",
}
_CUSTOMERS_WITHOUT_EMAIL = {
    name: dtype for name, dtype in shop.CUSTOMER.columns.items() if name != "email"
}
ALTERNATE_SCHEMA_VERSIONS = {
    shop.ARTICLES: make_writer_schema_row(
        shop.ARTICLES,
        3_000_000_000,
        2,
        build_avro_schema(_REORDERED_ARTICLES, null_first=False),
    ),
    shop.CUSTOMER: make_writer_schema_row(
        shop.CUSTOMER, 20, 0, build_avro_schema(_CUSTOMERS_WITHOUT_EMAIL)
    ),
}


def write_edge_case_shop(data: DataFolder) -> None:
    random = Random(7)
    tables = {
        table.export_name: [_generate_row(random, table, row_id) for row_id in IDS]
        for table in shop.EXPORTED_TABLES
    }
    tables |= {
        "change_log": _add_duplicates(random, _generate_change_log(random)),
        "topic_messages": _add_duplicates(random, _generate_messages(random)),
        "writer_schemas": [
            *SCHEMA_REGISTRY.values(),
            *ALTERNATE_SCHEMA_VERSIONS.values(),
        ],
        "store_calls": _add_duplicates(random, _generate_calls(random)),
        "shop_questions": [
            dict(
                question_id=question_id,
                question=text,
                **_generate_vector_request(random),
            )
            for question_id, text in enumerate(2 * QUESTIONS)
        ],
        "timing_lines": [
            dict(file_path=path, line_no=line_no, line_text=text)
            for path in TIMING_FILES
            for line_no, text in enumerate(random.sample(TIMING_LINES, 15), 1)
        ],
    }
    for name, rows in tables.items():
        random.shuffle(rows)
        data.add(name, rows[::2]).add(name, rows[1::2])


def _add_duplicates(random: Random, rows: list[dict]) -> list[dict]:
    return rows + random.choices(rows, k=len(rows) // 5)


def _generate_row(random: Random, table: ShopTable, row_id: int) -> dict:
    def generate_value(column: str, dtype: str):
        return (
            None
            if random.random() < 0.1
            else random.choice(VALUES_BY_COLUMN.get(column, VALUES_BY_TYPE[dtype]))
        )

    return {
        column: generate_value(column, dtype) for column, dtype in table.columns.items()
    } | {"id": row_id}


def _generate_changed_row(random: Random) -> tuple[ShopTable, dict]:
    if random.random() < 1 / 3:
        return shop.STOCK, _generate_row(random, shop.STOCK, 1)
    table = random.choice(
        [*shop.TABLES, shop.CUSTOMER, shop.ORDER, shop.ORDER_POSITIONS]
    )
    return table, _generate_row(random, table, random.choice([*IDS, 21, 22]))


def _generate_change_log(random: Random) -> list[dict]:
    snapshot_events = [
        (table, "r", _generate_row(random, table, i))
        for table in shop.TABLES
        if not table.exported
        for i in [*IDS, 2]
    ]
    change_events = [
        (table, random.choice("ccuud"), row)
        for table, row in (_generate_changed_row(random) for _ in range(180))
    ]
    invalid_events = [
        (shop.ORDER, "t", None),
        (shop.ORDER, "c", None),
        (shop.ORDER, "c", {"id": None}),
        (shop.STOCK, "d", None),
    ]
    log = [
        change(1 + i**5, *event)
        for i, event in enumerate([*snapshot_events, *change_events, *invalid_events])
    ]
    similar_names = ["Webshop.colors", "webshop.color"]
    unknown_table_events = [
        log[0] | {"lsn": 3 + i, "source_table": name}
        for i, name in enumerate(similar_names)
    ]
    return log + unknown_table_events


def _generate_messages(random: Random) -> list[dict]:
    messages = []
    for i in range(270):
        table, row = _generate_changed_row(random)
        schema = ALTERNATE_SCHEMA_VERSIONS.get(table) if random.random() < 0.3 else None
        sent_at = datetime(2025, 3, 1 + i // 12 + random.randrange(4), tzinfo=UTC)
        kafka_position = dict(offset=(i // 3) ** 3, partition=i % 3)
        messages.append(
            make_message_row(
                table,
                row=row,
                deleted=random.random() < 0.2,
                sent=sent_at,
                schema=schema,
                **kafka_position,
            )
        )
    corruptions = [
        lambda value: None,
        lambda value: b"",
        lambda value: value[:4],
        lambda value: value[:5],
        lambda value: value[:-1],
        lambda value: b"\x01" + value[1:],
        lambda value: b"\0\xff\xff\xff\xff" + value[5:],
        lambda value: value[:-1] + b"\xff",
        lambda value: value + b"padding",
    ]
    for corrupt, message in zip(
        2 * corruptions, random.sample(messages, 2 * len(corruptions))
    ):
        message["msg_value"] = corrupt(message["msg_value"])
    topics = [
        "",
        "kafka_postgres_.heartbeat",
        "kafka_postgres_.webshop.Stock",
        "odd/name=ü",
        "long" * 80,
    ]
    return messages + [messages[-1] | {"topic": topic} for topic in topics]


def _generate_vector_request(random: Random) -> dict:
    name, dim = random.choices(
        [("shop_384", 384), ("shop_768", 768), ("SHOP_384", 384), ("", 3)],
        [12, 8, 1, 1],
    )[0]
    vector = [random.choice([0.0, 0.25, -1.5, 3.0]) for _ in range(4)] + [
        random.choice([0.0, 0.1])
    ] * (dim - 4)
    invalid_vectors = [
        None,
        [],
        vector[1:],
        [0.0] * dim,
        *(
            [invalid_value, *vector[1:]]
            for invalid_value in (None, float("nan"), float("-inf"))
        ),
    ]
    return dict(
        collection_name=name,
        embedding=random.choice(invalid_vectors) if random.random() < 0.2 else vector,
    )


def _generate_calls(random: Random) -> list[dict]:
    record_ids = [
        None,
        "",
        " a",
        "A",
        "￿",
        "😀",
        *(f"record {i}" for i in range(40)),
        *["a"] * 23,
    ]
    return [
        call(
            10 * i,
            random.choice(["add", "add", "upsert", "upsert", "delete", "query", "Add"]),
            random.choice(record_ids),
            called_at=datetime(2025, 3, random.randint(1, 31), tzinfo=UTC),
            entity=random.choice([None, "None", "order", "Order", 'qu"ote']),
            sentence=random.choice([None, *TEXTS]),
            top_k=random.choice([None, 0, 1, 3, 200]),
            **_generate_vector_request(random),
        )
        for i in range(240)
    ]
