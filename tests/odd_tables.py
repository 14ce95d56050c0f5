"""Small raw tables sampled from edge-case values, so nulls, duplicates, ties and boundary values often coincide.

All names, addresses and malformed lines are synthetic test data.
"""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from martwright.sources.raw import SCHEMAS
from tests.support import make_arrow_table

CUSTOMERS = [
    *["house", "a", "A", "a ", "", "\u00e9", "e\u0301", "\uff5e", "\U0001f600", "a-b"],
    *(f"c{n}" for n in range(12)),
]
ORDER_CUSTOMER_IDS = [*["house"] * 12, *CUSTOMERS[:-3], "stranger", None, None]
NAMES = ["Ann", " Bo ", "\tCy", "Di\u00a0", "", "Žofie", None]
EMAILS = [
    "none@example.test",
    " None@Example.test ",
    "",
    " ",
    None,
    *(f"{n}@example.test" for n in range(90)),
]
DAYS = [
    *[
        "1969-12-31",
        "2024-12-31",
        "2025-01-01",
        "2025-01-31",
        "2025-02-01",
        "2025-03-09",
        "2025-03-31",
        None,
    ],
    *(f"2025-04-{day:02}" for day in (1, 6, 9, 10, 16, 17, 20, 24, 25, 30)),
]
CENTS = [
    0,
    1,
    -1,
    99,
    100,
    -2500,
    2500,
    7499,
    7500,
    20000,
    20001,
    30001,
    2**31 - 1,
    -(2**31),
    None,
]
ORDER_STATUSES = [
    *["completed"] * 5,
    " Completed ",
    "completed\t",
    "returned",
    "RETURNED",
    "pending",
    "lost",
    "",
    None,
]
PAYMENT_STATUSES = [
    *["completed"] * 4,
    "refunded",
    " Refunded",
    "failed",
    "FAILED ",
    "pending",
    "void",
    "",
    None,
]
SKUS = ["p1", "p2", "p3", "p4", "p5", "P1", "p1 "]

# 02:30 on 9 March 2025 does not exist in time zones that start daylight saving time that night.
TIMES = [
    *[
        "1969-12-31 23:59:59.999999",
        "2025-03-01 00:00:00",
        "2025-03-08 14:30:00",
        "2025-03-09 02:30:00",
    ],
    *[
        "2025-03-10 02:30:00",
        "2025-03-11 02:30:00.000001",
        "2025-03-11 14:30:00.000002",
        "2025-03-13 02:00:00",
    ],
    *[
        "2025-03-31 23:59:59.999999",
        "2025-04-01 00:00:00",
        "2025-04-11 00:00:00",
        "2025-04-20 23:59:59.999999",
    ],
    *["2025-04-21 00:00:00", "2025-04-21 00:59:00", "2025-04-30 12:00:00"],
]
EXTRACT_TIMES = [
    "2025-03-01 02:00:00",
    "2025-03-09 02:30:00",
    "2025-04-11 00:00:00",
    "2025-04-30 02:00:00.5",
]

HEADER = "id,customer_id,order_date,status,amount_cents,payment_method"
HEADERS = [
    *[
        HEADER,
        HEADER + "\r",
        HEADER.upper(),
        ",".join(f'"{name}"' for name in HEADER.split(",")),
    ],
    *[
        HEADER.replace("customer_id", "user_id"),
        HEADER + ",coupon_code",
        HEADER + ",ID,user_id",
        HEADER + " ",
    ],
    *["amount_cents,id,unknown", HEADER + ",", "", '"id,customer_id', None],
]
TEXT_FIELDS = [
    "x",
    " padded ",
    "",
    '""',
    '"a,b"',
    '"say ""hi"""',
    '""""',
    "ünï",
    "back\\slash",
    "true",
    "7",
    "1.5",
]
FIELDS = {
    "order_date": [
        *["2025-01-02", '"2024-02-29"', ""] * 4,
        "2025-02-30",
        "2025-1-2",
        " 2025-01-02",
        "0000-01-01",
    ],
    "amount_cents": [
        *["12", "-0", '"007"', "", "-2147483648"] * 4,
        "2147483648",
        "+1",
        "1.0",
        " 1",
        "١٢",
    ],
}
MALFORMED_LINES = [
    "",
    "\r",
    "\r\r",
    " ",
    '"open,1,2,3,4,5',
    'a"b,c,,d,1,e',
    '"a"b,c,,d,1,e',
    ",,,,,",
    "a,b",
    HEADER,
]
STORE_LINES = [
    "ID,NAME,OPENED_AT,TAX_RATE\r",
    's1,"Quay, Upper ",2021-10-24T23:59:59.9999,0.055\r',
    "s1,Twin,2020-01-01,.5",
    ",,,",
    "s2,Yard,yesterday,NaN",
    "s3,Too,many,fields,here",
    's4,"Open,2020-01-01T00:00:00,0.1',
    "",
]
TYPED_LINES = [
    "flag,small,large,number,huge,day,time,late,blank",
    "TRUE,1,1,1,99999999999999999999,2024-02-29,2024-02-29,2024-02-29 23:00:00,",
    "false,-2147483648,2147483648,-0.25,1,2025-01-01,2025-03-09T02:30:00.1234567,2024-02-29 24:00:00,",
]


def generate_raw_tables(seed):
    """Generate rows for every raw table, enforcing only the constraints that the real feeds guarantee."""
    rng = random.Random(seed)

    def sample_values(*choices):
        return tuple(map(rng.choice, choices))

    def add_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 6) + rows[:1] * 20

    def cents_to_dollars(cents):
        return None if cents is None else f"{cents / 100:.2f}"

    def generate_order_version(order_number, loaded_at):
        lag = timedelta(days=rng.choice([0, 0, 1, 3, 4, 12, 40]))
        order_date = rng.choice(
            [(datetime.fromisoformat(loaded_at) - lag).date()] * 9 + [None]
        )
        customer, status, cents, updated_at = sample_values(
            ORDER_CUSTOMER_IDS, ORDER_STATUSES, CENTS, [loaded_at] * 30 + TIMES
        )
        return (
            f"v{order_number}",
            customer,
            order_date,
            status,
            cents_to_dollars(cents),
            updated_at,
            loaded_at,
        )

    shop_order_ids = [*CUSTOMERS, *(f"o{n}" for n in range(100))]
    product_types = ["food", "beverage", "Food", "food", None, " beverage", "beverage"]
    payments = [
        (
            f"t{n}",
            *sample_values(
                ORDER_CUSTOMER_IDS,
                DAYS,
                CENTS,
                ["USD", "usd", "USD", "EUR", None],
                NAMES,
                PAYMENT_STATUSES,
            ),
            updated_at,
        )
        for n in range(200)
        for updated_at in rng.sample(TIMES, rng.randint(1, 2))
    ]
    ledger_rows = [
        (
            day,
            customer,
            cents_to_dollars(
                rng.choice([cents, -abs(cents), 0, cents + 1, cents + 2, None])
            ),
            *sample_values([1, 2, None]),
        )
        for _, customer, day, cents, *_ in rng.sample(payments, 200)
        if cents is not None
    ]
    segments = ["premium", "standard", "trial", "Premium", "", None]
    months = [
        "2024-12",
        "2025-01",
        "2025-04",
        "2025-13",
        "2025-1",
        " 2025-01",
        "2025-01\n",
        "2025-01-01",
        None,
    ]
    return {
        "raw_customers": [
            (
                customer_id,
                *sample_values(
                    NAMES,
                    NAMES,
                    NAMES,
                    EMAILS[:8],
                    DAYS,
                    ["us", " US ", "méxico", "", None],
                ),
            )
            for customer_id in CUSTOMERS
        ],
        "raw_products": [
            (sku, rng.choice(NAMES), product_type, rng.choice(CENTS), 'two,\n"lines" ')
            for sku, product_type in zip(SKUS, product_types)
        ],
        "raw_supplies": add_duplicates(
            [
                sample_values(
                    ["s", "s-p1"],
                    NAMES,
                    CENTS,
                    [True, False, None],
                    [*SKUS[1:], "gone", "p1-p2"],
                )
                for _ in range(14)
            ]
        ),
        "raw_shop_orders": [
            (
                order_id,
                *sample_values(
                    ORDER_CUSTOMER_IDS,
                    [*TIMES, None],
                    ["s1", "s2", None],
                    CENTS,
                    [0, 1, None],
                    [*CENTS, 2**40],
                ),
            )
            for order_id in shop_order_ids
        ],
        "raw_shop_items": add_duplicates(
            [
                (
                    f"i{n}",
                    *sample_values(
                        [*shop_order_ids, *["lost", None] * 5], [*SKUS, "gone", None]
                    ),
                )
                for n in range(200)
            ]
        ),
        "raw_sales_orders": add_duplicates(
            [
                sample_values(
                    [f"w{n}"] * 12 + ["w0", None],
                    ORDER_CUSTOMER_IDS,
                    DAYS,
                    ORDER_STATUSES,
                    CENTS,
                    [" Credit_Card", "cash", None],
                )
                for n in range(200)
            ]
        )
        + [
            ("sound", "c1", "2025-05-02", "completed", 500, None),
            ("minus", "c1", "2025-05-03", "completed", -1, None),
        ],
        "raw_order_versions": add_duplicates(
            [
                generate_order_version(n, loaded_at)
                for n in range(150)
                for loaded_at in rng.sample(TIMES, rng.randint(1, 3))
            ]
        ),
        "raw_customer_extracts": add_duplicates(
            [
                (
                    customer_id,
                    *sample_values(
                        ["Ann"] * 5 + [None],
                        [email] * 300 + EMAILS,
                        ["active"] * 3 + ["Active", None],
                    ),
                )
                + (rng.choice([*TIMES, None, None, None]), extracted_at)
                for customer_id, email in zip(
                    [*CUSTOMERS, *map(str, range(40))], EMAILS
                )
                for extracted_at in EXTRACT_TIMES
                if rng.random() < 0.75
            ]
        ),
        "raw_transactions": add_duplicates(payments),
        "raw_legacy_revenue": add_duplicates(ledger_rows),
        "raw_segments": add_duplicates(
            [
                sample_values(
                    ORDER_CUSTOMER_IDS[10:], segments, ["ads", " ads", None], months
                )
                for _ in range(24)
            ]
        ),
        "raw_csv_lines": _generate_csv_lines(rng),
    }


def _generate_csv_lines(rng):
    def generate_record(header):
        column_names = (header or HEADER).lower().replace('"', "").strip().split(",")
        return ",".join(
            rng.choice(FIELDS.get(name, TEXT_FIELDS)) for name in column_names
        ) + rng.choice(["", "\r"])

    lines_by_file = {
        "stores/stores.csv": STORE_LINES,
        "other/types.csv": TYPED_LINES,
        "orders/header only.csv": [HEADER],
        "orders/sound.csv": [
            HEADER,
            "o1,c1,2025-01-01,completed,2147483647,cash",
            "",
            f'o2,,,,1,"{"x,x" * 9000}"',
        ],
    }
    for number, header in enumerate(HEADERS):
        lines_by_file[f"orders/{number}.csv"] = [
            header,
            *(generate_record(header) for _ in range(12)),
            *rng.sample(MALFORMED_LINES, 5),
        ]
    numbered_lines = [
        (name, line_no, line)
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return [
        row
        for row in rng.sample(numbered_lines, len(numbered_lines))
        if row[2] is not None
    ]


def write(folder, tables):
    """Write one Parquet file per raw table and return the folder. Tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)
