"""The nine-table marketplace model: schemas, keys and declared constraints.

One declaration drives loading (column binding and type conformance),
constraint checks, audits and reports.  Stored table names follow the
Parquet files (``shop_orders``); reports use the source schema's names
(``orders``), which :func:`source_name` maps.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

STRING = T.StringType()
INT = T.IntegerType()
SHORT = T.ShortType()
LONG = T.LongType()
DOUBLE = T.DoubleType()
MONEY = T.DecimalType(12, 2)
TIMESTAMP = T.TimestampNTZType()


@dataclass(frozen=True)
class ForeignKey:
    name: str
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class Table:
    name: str
    source: str
    columns: tuple[tuple[str, T.DataType], ...]
    primary_key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    score_check: str | None = None
    generated_key: str | None = None
    multiline_text: bool = False
    file_name: str | None = None
    declared_not_null: tuple[str, ...] = ()

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def loaded_columns(self) -> list[tuple[str, T.DataType]]:
        """Columns that come from the source file (generated keys excluded)."""
        return [(n, t) for n, t in self.columns if n != self.generated_key]

    # ``declared_not_null`` lists the columns the source schema marks NOT NULL
    # explicitly; ``not_null`` adds the primary key parts, which are implied.

    @property
    def not_null(self) -> tuple[str, ...]:
        """Primary key parts plus other required columns, in declaration order."""
        wanted = set(self.primary_key) | set(self.required)
        return tuple(n for n, _ in self.columns if n in wanted)

    @property
    def csv_name(self) -> str:
        return self.file_name or f"{self.source}.csv"

    def timestamp_columns(self) -> list[str]:
        return [n for n, t in self.loaded_columns if isinstance(t, T.TimestampNTZType)]


CUSTOMERS = Table(
    "customers", "customers",
    (("customer_id", STRING), ("customer_unique_id", STRING),
     ("customer_zip_code_prefix", INT), ("customer_city", STRING),
     ("customer_state", STRING)),
    primary_key=("customer_id",), required=("customer_unique_id",),
    declared_not_null=("customer_unique_id",),
)

GEOLOCATION = Table(
    "geolocation", "geolocation",
    (("geolocation_zip_code_prefix", INT), ("geolocation_lat", DOUBLE),
     ("geolocation_lng", DOUBLE), ("geolocation_city", STRING),
     ("geolocation_state", STRING)),
)

PRODUCTS = Table(
    "products", "products",
    (("product_id", STRING), ("product_category_name", STRING),
     ("product_name_lenght", INT), ("product_description_lenght", INT),
     ("product_photos_qty", INT), ("product_weight_g", INT),
     ("product_length_cm", INT), ("product_height_cm", INT),
     ("product_width_cm", INT)),
    primary_key=("product_id",),
)

SELLERS = Table(
    "sellers", "sellers",
    (("seller_id", STRING), ("seller_zip_code_prefix", INT),
     ("seller_city", STRING), ("seller_state", STRING)),
    primary_key=("seller_id",),
)

CATEGORY_TRANSLATION = Table(
    "category_translation", "category_translation",
    (("product_category_name", STRING), ("product_category_name_english", STRING)),
    primary_key=("product_category_name",),
)

ORDERS = Table(
    "shop_orders", "orders",
    (("order_id", STRING), ("customer_id", STRING), ("order_status", STRING),
     ("order_purchase_timestamp", TIMESTAMP), ("order_approved_at", TIMESTAMP),
     ("order_delivered_carrier_date", TIMESTAMP),
     ("order_delivered_customer_date", TIMESTAMP),
     ("order_estimated_delivery_date", TIMESTAMP)),
    primary_key=("order_id",), required=("customer_id",),
    foreign_keys=(ForeignKey("fk_orders_customer", "customer_id", "customers", "customer_id"),),
    declared_not_null=("customer_id",),
)

ORDER_ITEMS = Table(
    "order_items", "order_items",
    (("order_id", STRING), ("order_item_id", INT), ("product_id", STRING),
     ("seller_id", STRING), ("shipping_limit_date", TIMESTAMP),
     ("price", MONEY), ("freight_value", MONEY)),
    primary_key=("order_id", "order_item_id"), required=("product_id", "seller_id"),
    foreign_keys=(
        ForeignKey("fk_items_order", "order_id", "shop_orders", "order_id"),
        ForeignKey("fk_items_product", "product_id", "products", "product_id"),
        ForeignKey("fk_items_seller", "seller_id", "sellers", "seller_id"),
    ),
    declared_not_null=("order_id", "order_item_id", "product_id", "seller_id"),
)

ORDER_PAYMENTS = Table(
    "order_payments", "order_payments",
    (("order_id", STRING), ("payment_sequential", INT), ("payment_type", STRING),
     ("payment_installments", INT), ("payment_value", MONEY)),
    primary_key=("order_id", "payment_sequential"),
    foreign_keys=(ForeignKey("fk_payments_order", "order_id", "shop_orders", "order_id"),),
    declared_not_null=("order_id", "payment_sequential"),
)

ORDER_REVIEWS = Table(
    "order_reviews", "order_reviews",
    (("review_row_id", LONG), ("review_id", STRING), ("order_id", STRING),
     ("review_score", SHORT), ("review_comment_title", STRING),
     ("review_comment_message", STRING), ("review_creation_date", TIMESTAMP),
     ("review_answer_timestamp", TIMESTAMP)),
    primary_key=("review_row_id",), required=("order_id",),
    foreign_keys=(ForeignKey("fk_reviews_order", "order_id", "shop_orders", "order_id"),),
    score_check="review_score",
    generated_key="review_row_id",
    multiline_text=True,
    declared_not_null=("order_id",),
)

# Parents before children: every foreign key points at a table loaded earlier.
LOAD_ORDER: tuple[Table, ...] = (
    CUSTOMERS, GEOLOCATION, PRODUCTS, SELLERS, CATEGORY_TRANSLATION,
    ORDERS, ORDER_ITEMS, ORDER_PAYMENTS, ORDER_REVIEWS,
)

TABLES: dict[str, Table] = {t.name: t for t in LOAD_ORDER}

# Key checks run by the constraint audit, as (constraint, table, key columns).
AUDITED_PRIMARY_KEYS: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("customers_pkey", "customers", ("customer_id",)),
    ("orders_pkey", "shop_orders", ("order_id",)),
    ("products_pkey", "products", ("product_id",)),
    ("sellers_pkey", "sellers", ("seller_id",)),
    ("order_items_pkey", "order_items", ("order_id", "order_item_id")),
    ("order_payments_pkey", "order_payments", ("order_id", "payment_sequential")),
)

FOREIGN_KEYS: tuple[tuple[str, ForeignKey], ...] = tuple(
    (t.name, fk) for t in LOAD_ORDER for fk in t.foreign_keys
)

# Relationships checked by validation: a null child key counts as an orphan there.
RELATIONSHIPS: tuple[tuple[str, str, str, str], ...] = (
    ("orders -> customers", "shop_orders", "customer_id", "customers"),
    ("items -> orders", "order_items", "order_id", "shop_orders"),
    ("items -> products", "order_items", "product_id", "products"),
    ("items -> sellers", "order_items", "seller_id", "sellers"),
    ("payments -> orders", "order_payments", "order_id", "shop_orders"),
    ("reviews -> orders", "order_reviews", "order_id", "shop_orders"),
)

PARENT_KEYS: dict[str, str] = {
    "customers": "customer_id", "shop_orders": "order_id",
    "products": "product_id", "sellers": "seller_id",
}

_SOURCE_BY_NAME = {t.name: t.source for t in LOAD_ORDER}


def source_name(table_name: str) -> str:
    """The source schema's name of a stored table (``shop_orders`` -> ``orders``)."""
    return _SOURCE_BY_NAME.get(table_name, table_name)


def stored_schema(table: Table) -> T.StructType:
    """Schema of the stored Parquet table; generated keys are assigned at load."""
    return T.StructType([T.StructField(n, t, True) for n, t in table.loaded_columns])


def dependency_levels(tables: tuple[Table, ...]) -> list[list[Table]]:
    """Group tables so that every parent sits in an earlier level than its children."""
    names = {t.name for t in tables}
    level: dict[str, int] = {}
    for t in tables:
        parents = [fk.parent for fk in t.foreign_keys if fk.parent in names]
        level[t.name] = 1 + max((level[p] for p in parents), default=-1)
    out: list[list[Table]] = [[] for _ in range(max(level.values(), default=-1) + 1)]
    for t in tables:
        out[level[t.name]].append(t)
    return out
