"""Input schemas and column validation helpers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

FEEDS = ("central", "west", "east", "south")

# Join key between returns and order lines. It is not unique on either side.
LINE_KEY = ["order_id", "product_id"]

ORDER_DATE_PARTS = ["order_year", "order_month", "order_day"]
SHIP_DATE_PARTS = ["ship_year", "ship_month", "ship_day"]


def _build_schema(base: Iterable[StructField] = (), **types: DataType) -> StructType:
    return StructType(
        [*base, *(StructField(name, dtype) for name, dtype in types.items())]
    )


ORDER_LINE = _build_schema(
    order_id=StringType(),
    product_id=StringType(),
    product_name=StringType(),
    region=StringType(),
    state=StringType(),
    order_date=DateType(),
    ship_date=DateType(),
    sales=DoubleType(),
    quantity=IntegerType(),
    profit=DoubleType(),
    discount=DoubleType(),
)

RAW_CENTRAL_LINE = _build_schema(
    order_id=StringType(),
    product_id=StringType(),
    **dict.fromkeys(ORDER_DATE_PARTS + SHIP_DATE_PARTS, IntegerType()),
    product=StringType(),
    state=StringType(),
    sales=StringType(),
    quantity=IntegerType(),
    profit=DoubleType(),
    discounts=DoubleType(),
    region=StringType(),
)

RETURN = _build_schema(
    order_id=StringType(),
    product_id=StringType(),
    return_reason=StringType(),
    notes=StringType(),
)

LANDED_FILE = _build_schema(
    path=StringType(),
    feed=StringType(),
    arrived_at=TimestampNTZType(),
    content=BinaryType(),
)

# The loaders add an arrival timestamp to every stored row.
LOADED_ORDER_LINE = _build_schema(ORDER_LINE, loaded_at=TimestampNTZType())
LOADED_CENTRAL_LINE = _build_schema(RAW_CENTRAL_LINE, loaded_at=TimestampNTZType())
RECEIVED_RETURN = _build_schema(RETURN, received_at=TimestampNTZType())


class SchemaError(ValueError):
    """Raised when an input's schema is incompatible with a processing step."""


def require_columns(df: DataFrame, names: Iterable[str], label: str) -> None:
    """Raise SchemaError if `df` is missing any of `names`. `label` identifies it in the error."""
    existing = {name.lower() for name in df.columns}
    if missing := [name for name in names if name.lower() not in existing]:
        raise SchemaError(f"missing from {label}: {', '.join(missing)}")


def forbid_columns(df: DataFrame, names: Iterable[str], label: str) -> None:
    """Raise SchemaError if adding `names` to `df` would duplicate or overwrite a column."""
    existing = {name.lower() for name in df.columns}
    if conflicts := [name for name in names if name.lower() in existing]:
        raise SchemaError(
            f"column names clash with those of {label}: {', '.join(conflicts)}"
        )
