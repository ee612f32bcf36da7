"""Small handmade tables. All names, addresses and faulty values here are made up for the tests."""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starload.schema import (
    CSV_LINES,
    FACT_KEY,
    PENDING_FACTS,
    STAGED_SALES,
    STAGING,
    STAR_TABLES,
    TableSpec,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
}
_FILES_PER_TABLE = 3


def _arrow_type(data_type: str) -> pa.DataType:
    return _ARROW_TYPES.get(data_type) or pa.decimal128(
        *map(int, data_type[len("decimal(") : -1].split(","))
    )


def arrow_table(spec: TableSpec, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the spec's schema. Columns missing from a row are null."""
    return pa.Table.from_pylist(
        rows, pa.schema([(c.name, _arrow_type(c.data_type)) for c in spec.columns])
    )


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write each feed and warehouse table to a folder as a few Parquet files. Omitted tables are written empty."""
    for spec in (STAGED_SALES, CSV_LINES, PENDING_FACTS, *STAR_TABLES):
        rows = rows_by_table.pop(spec.name, [])
        path = folder / f"{spec.name}.parquet"
        path.mkdir(parents=True)
        for part in range(min(_FILES_PER_TABLE, len(rows)) or 1):
            pq.write_table(
                arrow_table(spec, rows[part::_FILES_PER_TABLE]),
                path / f"part-{part}.parquet",
            )
    assert not rows_by_table, f"Unknown tables: {list(rows_by_table)}"
    return str(folder)


def make_sale(line_id: int = 1, **overrides) -> dict:
    """Return a valid staged sales row with optional column overrides."""
    return {
        "line_id": line_id,
        "load_date": date(2026, 3, 3),
        "first_name": "Ana",
        "last_name": "Voss",
        "email": "ana@shop.example",
        "product_name": "Kettle",
        "category": "Kitchen",
        "price": "$10.05",
        "purchase_date": date(2026, 3, 2),
        "store_name": "Web Shop",
        "payment_type": "cash",
        "promotion_name": "Spring",
        "discount_percentage": "10",
        "is_active_promotion": 1,
        "quantity_sold": "1 units",
    } | overrides


def make_date_dim(start_date: date, num_days: int) -> list[dict]:
    """Return date dimension rows for consecutive days, with ids starting at 0."""
    return [
        {"time_id": offset, "full_date": start_date + timedelta(offset)}
        for offset in range(num_days)
    ]


def assign_fact_ids(facts: list[dict]) -> list[dict]:
    """Assign each fact a sequential sales_id, starting at 1."""
    return [
        {"sales_id": sales_id, **fact} for sales_id, fact in enumerate(facts, start=1)
    ]


def csv_line(row: dict) -> str:
    """Serialize a staged row as a line of a source CSV file."""
    fields = ("" if row.get(name) is None else str(row[name]) for name in STAGING.names)
    return ",".join(
        '"' + f.replace('"', '\\"') + '"' if "," in f or '"' in f else f for f in fields
    )


_DAYS = [
    date(2025, 6, 27) + timedelta(offset)
    for offset in (0, 1, 7, 14, 15, 35, 187, 188, 365, 372, 440, 500)
]

# Candidate values per staged column. For natural keys, only the first half are preloaded into the dimension.
_CHOICES = {
    "first_name": ["Ana", "Zoë", "", "n" * 99],
    "last_name": ["Voss", "サトウ"],
    "email": [
        "guest@x.example",
        "a@x.example",
        " A@X.example",
        " ",
        "é@x.example",
        "b@x.example",
    ]
    + ["É@x.example", "c@x.example", "d@x.example", "", "🛒" * 100, "e" * 101],
    "phone_number": ["+1-555-0100", "1 (555) 0100", "555.0199", "none", "000-000"],
    "address": ["1 Elm Row", "2 Oak Way, Flat 3", "a" * 256],
    "city": ["Alton", "Brill", "alton"],
    "state": ["North", "South"],
    "country": ["Utopia"],
    "zip_code": ["00100", "9" * 20, "9" * 21],
    "previous_city": ["Alton", "Brill"],
    "product_name": ["Kettle", "kettle ", "Kéttle", 'Pan 12" size', "Kettel", "Kettles"]
    + ["Lamp", "LAMP", "Mug, large", "", "ettle", "p" * 101],
    "category": ["Kitchen", "kitchen", "Toys", "c" * 51],
    "price": [
        "$10.05",
        " $3.2 ",
        "$3.20",
        "$1.005",
        "-$8.5",
        "$1,450.00",
        "1e2",
        "$99999999.99",
        "N/A",
        "$３",
    ],
    "previous_price": ["$9", "($8.5)", "$100000000"],
    "purchase_date": [
        *_DAYS,
        date(1900, 1, 1),
        date(2021, 12, 31),
        date(2026, 1, 1),
        date(2062, 5, 5),
    ],
    "store_name": ["Web Shop", "Corner", "Depot", "web shop", "Kiosk", "s" * 51],
    "store_location": ["High Street", " Quay "],
    "store_type": ["Online", "Outlet"],
    "opening_date": [date(2020, 2, 29), date(2025, 7, 5)],
    "manager_name": ["Lee", "m" * 50, "m" * 51],
    "payment_type": ["cash", "credit", "Cash", "voucher"],
    "provider": ["Alpha", "beta", "A" * 51],
    "promotion_name": ["Spring", "Summer", "Autumn", "spring", "Winter", "o" * 101],
    "discount_percentage": ["10", " 12.5 ", "33.335", "15%", "2500", "0"],
    "promotion_type": ["Coupon", "Flash"],
    "is_active_promotion": [0, 1, 2],
    "quantity_sold": [
        "1 units",
        "3",
        "-2.5 units",
        "0 pcs",
        "none",
        "３ units",
        "99999999999",
    ],
    "total_sales": ["$10.05", "$1,450.00", "$30.15", "USD 3"],
    "discount_amount": ["$1.005", "$"],
    "net_sales": ["$9.05", "$250,000,000.00"],
}
_AMOUNTS = [
    Decimal(text) for text in ("0", "10.05", "10.05", "-8.50", "3.20", "99999999.99")
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate random low-cardinality tables where keys collide, values tie and a third of the rows are duplicates."""
    rng = random.Random(seed)

    def choose_or_null(values: list) -> object:
        return None if rng.random() < 0.12 else rng.choice(values)

    def make_dimension(
        id_column: str, natural_key: str, *attributes: str, **typed_choices: list
    ) -> list[dict]:
        key_values = _CHOICES[natural_key][: len(_CHOICES[natural_key]) // 2]
        return [
            {id_column: 3 * row_id + 1, natural_key: value}
            | {name: choose_or_null(_CHOICES[name][:2]) for name in attributes}
            | {name: choose_or_null(values) for name, values in typed_choices.items()}
            for row_id, value in enumerate(rng.sample(key_values, len(key_values)))
        ]

    contact_columns = (
        "phone_number",
        "address",
        "city",
        "state",
        "country",
        "zip_code",
        "previous_city",
    )
    percentages = [Decimal(0), Decimal(10), Decimal("33.33")]
    dimensions = {
        "customer_dim": [
            {"customer_name": "", **row}
            for row in make_dimension("customer_id", "email", *contact_columns)
        ],
        "product_dim": make_dimension(
            "product_id",
            "product_name",
            "category",
            price=_AMOUNTS,
            previous_price=_AMOUNTS,
        ),
        "date_dim": [
            {
                "time_id": time_id,
                "full_date": day,
                "cal_year": choose_or_null([day.year]),
                "is_holiday": choose_or_null([True, False]),
            }
            for time_id, day in enumerate(rng.sample(_DAYS, len(_DAYS)))
        ],
        "store_dim": make_dimension(
            "store_id", "store_name", "store_type", "opening_date"
        ),
        "payment_method_dim": make_dimension(
            "payment_method_id", "payment_type", "provider"
        ),
        "promotion_dim": make_dimension(
            "promotion_id",
            "promotion_name",
            "promotion_type",
            discount_percentage=percentages,
        ),
    }

    dimension_ids = {
        key: [row[key] for row in rows]
        for key, rows in zip(FACT_KEY, dimensions.values())
    }

    def make_fact(orphan_ids: list[int], amounts: list[Decimal]) -> dict:
        foreign_keys = {
            key: choose_or_null(dimension_ids[key] * 4 + orphan_ids) for key in FACT_KEY
        }
        measures = {
            "total_sales": choose_or_null(_AMOUNTS),
            "discount_amount": choose_or_null(amounts),
            "net_sales": choose_or_null(amounts),
        }
        return {
            **foreign_keys,
            "quantity_sold": choose_or_null([0, 1, 2, 5]),
            **measures,
        }

    facts = [make_fact([], _AMOUNTS) for _ in range(600)]
    unrounded_amounts = [
        *_AMOUNTS,
        Decimal("1.005"),
        Decimal("-1.005"),
        Decimal("99999999.995"),
    ]
    pending_facts = [make_fact([404], unrounded_amounts) for _ in range(120)]

    sales = [
        {name: choose_or_null(values) for name, values in _CHOICES.items()}
        for _ in range(150)
    ]
    sales += rng.sample(sales, 20) + [
        row | {"quantity_sold": "1"} for row in rng.sample(sales, 40)
    ]
    rng.shuffle(sales)
    staged_rows = [
        {
            "line_id": 10 * index,
            "load_date": date(2025, 7, 1) + timedelta(index // 42 * 100),
            **row,
        }
        for index, row in enumerate(sales)
    ]
    malformed_lines = [
        "",
        "END OF EXPORT",
        "," * 40,
        csv_line(make_sale(purchase_date="2026-13-45", is_active_promotion="yes")),
    ]
    lines_by_file = {
        "day 1+é%.csv": [
            "FirstName,LastName",
            *map(csv_line, sales[:80]),
            *malformed_lines,
        ],
        "_second.csv": ["", *map(csv_line, sales[60:])],
        "only_header.csv": ["first_name"],
    }
    return {
        **dimensions,
        "sales_fact": assign_fact_ids(facts + facts[:1] * 300),
        "pending_facts": pending_facts + pending_facts[:1] * 60 + facts[:15],
        "staged_sales": staged_rows + staged_rows[100:101] * 100 + staged_rows[:10],
        "csv_lines": [
            {"file_name": name, "line_no": line_no, "line_text": text}
            for name, lines in lines_by_file.items()
            for line_no, text in enumerate(lines, start=1)
        ],
    }
