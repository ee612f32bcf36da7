"""Schema definitions for all tables: the source feeds, the six dimensions and the sales fact.

Parquet does not enforce constraints, so lengths, required columns, defaults and keys are defined once here and
used for table creation, reads and validation.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class ColumnSpec:
    """A column definition. ``max_length`` is in code points; ``default`` applies when the column is omitted."""

    name: str
    data_type: str = "string"
    max_length: int | None = None
    required: bool = False
    default: bool | int | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table definition.

    Attributes:
        parents: The tables this one references. Each foreign key has the same name as the parent's id column.
        cluster_by: An integer column by which each write is sorted to enable data skipping on reads.
    """

    name: str
    columns: tuple[ColumnSpec, ...]
    id_column: str | None = None
    natural_key: str | None = None
    parents: tuple[TableSpec, ...] = ()
    cluster_by: str | None = None

    @classmethod
    def of(cls, name: str, /, **column_types: str) -> TableSpec:
        """Create a table spec from column types, with no keys or constraints."""
        return cls(
            name,
            tuple(
                ColumnSpec(column, data_type)
                for column, data_type in column_types.items()
            ),
        )

    @property
    def names(self) -> list[str]:
        """All column names, in table order."""
        return [column.name for column in self.columns]

    @property
    def value_columns(self) -> list[ColumnSpec]:
        """The columns that a writer supplies: all except the surrogate key."""
        return [column for column in self.columns if column.name != self.id_column]

    @property
    def value_names(self) -> list[str]:
        """The names of ``value_columns``."""
        return [column.name for column in self.value_columns]

    @property
    def attributes(self) -> list[str]:
        """The descriptive columns: all except the surrogate and natural keys."""
        return [name for name in self.value_names if name != self.natural_key]

    @property
    def storage_order(self) -> list[str]:
        """The columns used to sort new rows and assign ids. Together they uniquely identify each distinct row."""
        sort_prefix = [
            name for name in (LOAD_DATE.name, self.cluster_by) if name in self.names
        ]
        return list(
            dict.fromkeys(
                sort_prefix
                + ([self.natural_key] if self.natural_key else self.value_names)
            )
        )

    @property
    def file_order(self) -> list[str]:
        """The columns used to sort existing rows when they are copied or rewritten."""
        return [name for name in (self.cluster_by, self.id_column) if name]

    @property
    def ddl(self) -> str:
        """The column list in Spark's DDL syntax."""
        return ", ".join(
            f"`{column.name}` {column.data_type}" for column in self.columns
        )

    def with_column(self, column: ColumnSpec) -> TableSpec:
        """Return a copy of this spec with ``column`` appended."""
        return replace(self, columns=(*self.columns, column))


MONEY = "decimal(10,2)"
MONEY_SUM = "decimal(20,2)"
WIDE_MONEY_SUM = "decimal(31,2)"
PERCENTAGE = "decimal(5,2)"

LOAD_DATE = ColumnSpec("load_date", "date")

CUSTOMER_DIM = TableSpec(
    "customer_dim",
    (
        ColumnSpec("customer_id", "bigint", required=True),
        ColumnSpec("customer_name", max_length=100, required=True),
        ColumnSpec("email", max_length=100, required=True),
        ColumnSpec("phone_number", max_length=100),
        ColumnSpec("address", max_length=255),
        ColumnSpec("city", max_length=100),
        ColumnSpec("state", max_length=100),
        ColumnSpec("country", max_length=100),
        ColumnSpec("zip_code", max_length=20),
        ColumnSpec("previous_city", max_length=100),
    ),
    id_column="customer_id",
    natural_key="email",
)

CONTACT_DETAILS = (
    "phone_number",
    "address",
    "city",
    "state",
    "country",
    "zip_code",
    "previous_city",
)

PRODUCT_DIM = TableSpec(
    "product_dim",
    (
        ColumnSpec("product_id", "bigint", required=True),
        ColumnSpec("product_name", max_length=100, required=True),
        ColumnSpec("category", max_length=50),
        ColumnSpec("price", MONEY),
        ColumnSpec("previous_price", MONEY),
    ),
    id_column="product_id",
    natural_key="product_name",
)

DATE_DIM = TableSpec(
    "date_dim",
    (
        ColumnSpec("time_id", "bigint", required=True),
        ColumnSpec("full_date", "date", required=True),
        ColumnSpec("day_of_week", max_length=15),
        ColumnSpec("month_name", max_length=9),
        ColumnSpec("cal_quarter", max_length=2),
        ColumnSpec("cal_year", "int"),
        ColumnSpec("is_holiday", "boolean", default=False),
    ),
    id_column="time_id",
    natural_key="full_date",
)

STORE_DIM = TableSpec(
    "store_dim",
    (
        ColumnSpec("store_id", "bigint", required=True),
        ColumnSpec("store_name", max_length=50, required=True),
        ColumnSpec("store_location", max_length=100),
        ColumnSpec("store_type", max_length=50),
        ColumnSpec("opening_date", "date"),
        ColumnSpec("manager_name", max_length=50),
    ),
    id_column="store_id",
    natural_key="store_name",
)

PAYMENT_METHOD_DIM = TableSpec(
    "payment_method_dim",
    (
        ColumnSpec("payment_method_id", "bigint", required=True),
        ColumnSpec("payment_type", max_length=50, required=True),
        ColumnSpec("provider", max_length=50),
    ),
    id_column="payment_method_id",
    natural_key="payment_type",
)

PROMOTION_DIM = TableSpec(
    "promotion_dim",
    (
        ColumnSpec("promotion_id", "bigint", required=True),
        ColumnSpec("promotion_name", max_length=100, required=True),
        ColumnSpec("discount_percentage", PERCENTAGE),
        ColumnSpec("promotion_type", max_length=50),
        ColumnSpec("is_active_promotion", "boolean", default=True),
    ),
    id_column="promotion_id",
    natural_key="promotion_name",
)

DIMENSIONS = (
    CUSTOMER_DIM,
    PRODUCT_DIM,
    DATE_DIM,
    STORE_DIM,
    PAYMENT_METHOD_DIM,
    PROMOTION_DIM,
)

# Dimensions with a string natural key that has the same column name in the source feeds.
TEXT_DIMENSIONS = (
    CUSTOMER_DIM,
    PRODUCT_DIM,
    STORE_DIM,
    PAYMENT_METHOD_DIM,
    PROMOTION_DIM,
)

# Composite keys that identify a sale during loads: six natural keys in a feed, six surrogate keys in the warehouse.
SALE_KEY = (
    "email",
    "product_name",
    "purchase_date",
    "store_name",
    "payment_type",
    "promotion_name",
)
FACT_KEY = tuple(dimension.id_column for dimension in DIMENSIONS)

MEASURES = ("total_sales", "discount_amount", "net_sales")

SALES_FACT = TableSpec(
    "sales_fact",
    (
        ColumnSpec("sales_id", "bigint", required=True),
        *(ColumnSpec(name, "bigint") for name in FACT_KEY),
        ColumnSpec("quantity_sold", "int"),
        *(ColumnSpec(name, MONEY) for name in MEASURES),
    ),
    id_column="sales_id",
    parents=DIMENSIONS,
    cluster_by="time_id",
)

STAR_TABLES = (*DIMENSIONS, SALES_FACT)

# The 30 source columns, in the order they appear in the source files.
STAGING = TableSpec.of(
    "staging",
    first_name="string",
    last_name="string",
    email="string",
    phone_number="string",
    address="string",
    city="string",
    state="string",
    country="string",
    zip_code="string",
    previous_city="string",
    product_name="string",
    category="string",
    price="string",
    previous_price="string",
    purchase_date="date",
    store_name="string",
    store_location="string",
    store_type="string",
    opening_date="date",
    manager_name="string",
    payment_type="string",
    provider="string",
    promotion_name="string",
    discount_percentage="string",
    promotion_type="string",
    is_active_promotion="int",
    quantity_sold="string",
    total_sales="string",
    discount_amount="string",
    net_sales="string",
)

# A backlog of daily deliveries. line_id increases in arrival order; rows that share a line_id are duplicates.
STAGED_SALES = TableSpec(
    "staged_sales", (ColumnSpec("line_id", "bigint"), LOAD_DATE, *STAGING.columns)
)

# Archive of the source CSV files, one row per line.
CSV_LINES = TableSpec.of(
    "csv_lines", file_name="string", line_no="bigint", line_text="string"
)

# Fact rows as passed to the table writer: not yet validated, with full-precision measures.
PENDING_FACTS = TableSpec.of(
    "pending_facts",
    **dict.fromkeys(FACT_KEY, "bigint"),
    quantity_sold="int",
    total_sales="decimal(21,2)",
    discount_amount="decimal(20,8)",
    net_sales="decimal(28,8)",
)

# Deliveries registered in a warehouse that tracks load dates, each with the run that first registered it.
DELIVERIES = TableSpec.of("deliveries", load_date="date", run_no="int")


def build_rejects_spec(table: TableSpec) -> TableSpec:
    """Build the spec of the rejects table for ``table``: the rejection reason, the input row as JSON and its batch.

    A batch is identified by its ``load_date`` or, if it has none, by ``batch_id``, a hash of its content.
    """
    return TableSpec.of(
        f"{table.name}_rejects",
        load_date="date",
        reason="string",
        record="string",
        batch_id="string",
    )
