"""Declared schemas and rules of the warehouse tables.

Every table is described once by a :class:`TableSpec`: its Spark schema, which
columns may be null, its declared key, text length limits, references to parent
tables, row-level check rules and column defaults.  Readers, data-quality
checks and loaders are all driven from these specs, so a rule is stated in one
place only.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

KEY = T.LongType()
MONEY = T.DecimalType(10, 2)
COORD = T.DecimalType(9, 6)
DATE = T.DateType()
TEXT = T.StringType()
INT = T.IntegerType()

# The order statuses a sales order may declare.
ORDER_STATUSES = ("Pendente", "Processada", "Cancelada")
# The default status of an order when a batch leaves the column out.
DEFAULT_ORDER_STATUS = "Pendente"


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    nullable: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class Reference:
    """A declared foreign key: child columns point at the parent's key columns."""

    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]

    @property
    def name(self) -> str:
        return "|".join(self.columns) + "->" + self.parent


@dataclass(frozen=True)
class RowRule:
    """A row-level check; ``condition`` is Spark SQL that must not be false."""

    name: str
    condition: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...]
    references: tuple[Reference, ...] = ()
    rules: tuple[RowRule, ...] = ()
    unique: tuple[str, ...] = ()
    defaults: dict = field(default_factory=dict)
    # Columns that arrive as text and are stored in another type.
    typed_columns: dict = field(default_factory=dict)
    # The landing file's name where it is not the table's.
    feed: str | None = None

    @property
    def schema(self) -> T.StructType:
        """Schema of the raw landing rows."""
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def typed_schema(self) -> T.StructType:
        """Schema of the typed table the rows are loaded into."""
        return T.StructType(
            [
                T.StructField(c.name, self.typed_columns.get(c.name, c.dtype), c.nullable)
                for c in self.columns
            ]
        )

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def not_null(self) -> list[str]:
        return [c.name for c in self.columns if not c.nullable]

    @property
    def lengths(self) -> list[tuple[str, int]]:
        return [(c.name, c.max_length) for c in self.columns if c.max_length]


def _ref(child: str, parent: str, parent_key: str | None = None) -> Reference:
    return Reference((child,), parent, (parent_key or child,))


SPECS: dict[str, TableSpec] = {}


def _add(spec: TableSpec) -> None:
    SPECS[spec.name] = spec


_add(
    TableSpec(
        "geo_zone",
        (Column("id_geo_zone", KEY), Column("designation", TEXT, max_length=100)),
        key=("id_geo_zone",),
    )
)
_add(
    TableSpec(
        "carrier",
        (
            Column("carrier_id", KEY),
            Column("name", TEXT, max_length=100),
            Column("nif", TEXT, max_length=20),
            Column("phone", TEXT, nullable=True, max_length=20),
            Column("cost_per_hour", MONEY),
        ),
        key=("carrier_id",),
        rules=(RowRule("check:cost_per_hour", "cost_per_hour >= 0"),),
        unique=("name", "nif"),
    )
)
_add(
    TableSpec(
        "warehouse",
        (
            Column("warehouse_id", KEY),
            Column("name", TEXT, max_length=100),
            Column("address", TEXT, max_length=255),
            Column("latitude", COORD, nullable=True),
            Column("longitude", COORD, nullable=True),
            Column("id_geo_zone", KEY),
        ),
        key=("warehouse_id",),
        references=(_ref("id_geo_zone", "geo_zone"),),
    )
)
_add(
    TableSpec(
        "physical_zone",
        (
            Column("physical_zone_id", KEY),
            Column("warehouse_id", KEY),
            Column("designation", TEXT, max_length=50),
            Column("capacity_volume", MONEY),
        ),
        key=("physical_zone_id",),
        references=(_ref("warehouse_id", "warehouse"),),
        rules=(RowRule("check:capacity_volume", "capacity_volume > 0"),),
    )
)
_add(
    TableSpec(
        "employee",
        (
            Column("employee_id", KEY),
            Column("citizen_card", TEXT, max_length=20),
            Column("name", TEXT, max_length=100),
            Column("address", TEXT, nullable=True, max_length=255),
            Column("tax_id", TEXT, max_length=20),
            Column("monthly_salary", MONEY, nullable=True),
            Column("category", TEXT, max_length=50),
            Column("birth_date", DATE),
            Column("warehouse_id", KEY),
            Column("supervisor_id", KEY, nullable=True),
            Column("id_geo_zone", KEY),
        ),
        key=("employee_id",),
        references=(
            _ref("warehouse_id", "warehouse"),
            _ref("supervisor_id", "employee", "employee_id"),
            _ref("id_geo_zone", "geo_zone"),
        ),
        rules=(RowRule("check:monthly_salary", "monthly_salary > 0"),),
        unique=("citizen_card",),
    )
)
_add(
    TableSpec(
        "customer",
        (
            Column("customer_id", KEY),
            Column("name", TEXT, max_length=100),
            Column("address", TEXT, nullable=True, max_length=255),
            Column("zip_code", TEXT, nullable=True, max_length=20),
            Column("mobile", TEXT, nullable=True, max_length=20),
            Column("tax_id", TEXT, nullable=True, max_length=20),
            Column("type_class", TEXT, nullable=True, max_length=50),
            Column("id_geo_zone", KEY),
        ),
        key=("customer_id",),
        references=(_ref("id_geo_zone", "geo_zone"),),
        feed="client",
    )
)
_add(
    TableSpec(
        "product",
        (
            Column("product_ref", KEY),
            Column("name", TEXT, max_length=100),
            Column("description", TEXT, nullable=True, max_length=255),
            Column("purchase_price", MONEY, nullable=True),
            Column("current_sell_price", MONEY, nullable=True),
            Column("unit_type", TEXT, nullable=True, max_length=20),
        ),
        key=("product_ref",),
    )
)
_add(
    TableSpec(
        "price_history",
        (
            Column("history_id", KEY),
            Column("product_ref", KEY),
            Column("sell_price", MONEY),
            Column("start_date", DATE),
            Column("end_date", DATE, nullable=True),
        ),
        key=("history_id",),
        references=(_ref("product_ref", "product"),),
        rules=(RowRule("check:end_date", "end_date IS NULL OR end_date >= start_date"),),
    )
)
_add(
    TableSpec(
        "stock_minimum",
        (Column("warehouse_id", KEY), Column("product_ref", KEY), Column("min_stock", INT)),
        key=("warehouse_id", "product_ref"),
        references=(_ref("warehouse_id", "warehouse"), _ref("product_ref", "product")),
        rules=(RowRule("check:min_stock", "min_stock >= 0"),),
    )
)
_add(
    TableSpec(
        "zone_stock",
        (Column("physical_zone_id", KEY), Column("product_ref", KEY), Column("quantity", INT)),
        key=("physical_zone_id", "product_ref"),
        references=(_ref("physical_zone_id", "physical_zone"), _ref("product_ref", "product")),
        rules=(RowRule("check:quantity", "quantity >= 0"),),
    )
)
_add(
    TableSpec(
        "sales_order",
        (
            Column("order_id", KEY),
            Column("registration_date", DATE),
            Column("customer_id", KEY),
            Column("salesperson_id", KEY),
            Column("status", TEXT, nullable=True, max_length=20),
            Column("loaded_at", T.TimestampNTZType()),
        ),
        key=("order_id",),
        references=(
            _ref("customer_id", "customer"),
            _ref("salesperson_id", "employee", "employee_id"),
        ),
        rules=(
            RowRule(
                "check:status",
                "status IN (" + ", ".join(f"'{s}'" for s in ORDER_STATUSES) + ")",
            ),
        ),
        defaults={"status": DEFAULT_ORDER_STATUS},
    )
)
_add(
    TableSpec(
        "order_line",
        (Column("order_id", KEY), Column("product_ref", KEY), Column("quantity", INT)),
        key=("order_id", "product_ref"),
        references=(_ref("order_id", "sales_order"), _ref("product_ref", "product")),
        rules=(RowRule("check:quantity", "quantity > 0"),),
    )
)
_add(
    TableSpec(
        "dispatch_note",
        (
            Column("dispatch_id", KEY),
            Column("creation_date", DATE, nullable=True),
            Column("creation_time", TEXT, nullable=True),
            Column("resp_employee_id", KEY),
            Column("order_id", KEY),
        ),
        key=("dispatch_id",),
        references=(
            _ref("resp_employee_id", "employee", "employee_id"),
            _ref("order_id", "sales_order"),
        ),
        defaults={"creation_date": "current_date"},
        typed_columns={"creation_time": INT},
    )
)
_add(
    TableSpec(
        "dispatch_line",
        (
            Column("dispatch_id", KEY),
            Column("product_ref", KEY),
            Column("physical_zone_id", KEY),
            Column("quantity", INT),
        ),
        key=("dispatch_id", "product_ref", "physical_zone_id"),
        references=(
            _ref("dispatch_id", "dispatch_note"),
            Reference(
                ("physical_zone_id", "product_ref"),
                "zone_stock",
                ("physical_zone_id", "product_ref"),
            ),
        ),
        rules=(RowRule("check:quantity", "quantity > 0"),),
    )
)

_add(
    TableSpec(
        "transport",
        (
            Column("transport_id", KEY),
            Column("carrier_id", KEY),
            Column("dispatch_id", KEY),
            Column("transport_datetime", TEXT),
            Column("hours_used", T.DecimalType(5, 2), nullable=True),
        ),
        key=("transport_id",),
        references=(_ref("carrier_id", "carrier"), _ref("dispatch_id", "dispatch_note")),
        typed_columns={"transport_datetime": T.TimestampNTZType()},
    )
)

# Every declared table, parents before children: a valid creation order, and
# the reverse is a valid drop order.
ALL_TABLES: tuple[str, ...] = tuple(SPECS)

# The tables of the order and stock feeds, parents before children.  A
# reference is checked only when its parent is among the tables checked
# together, so orders are not checked against customers here.
LOAD_ORDER: tuple[str, ...] = (
    "geo_zone",
    "warehouse",
    "physical_zone",
    "employee",
    "product",
    "price_history",
    "stock_minimum",
    "zone_stock",
    "sales_order",
    "order_line",
    "dispatch_note",
    "dispatch_line",
)


# The tables of the transport feeds, loaded apart from the others.
TRANSPORT_TABLES: tuple[str, ...] = ("carrier", "customer", "transport")


def references_within(spec: TableSpec, tables) -> tuple[Reference, ...]:
    """The spec's references whose parent table is among ``tables``."""
    return tuple(r for r in spec.references if r.parent in tables)
