"""Input table schemas. The first column of each entity table is its primary key."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_INT = IntegerType()
_TEXT = StringType()
_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "category": _build_schema(category_id=_ID, name=_TEXT),
    "film": _build_schema(
        film_id=_ID, title=_TEXT, description=_TEXT, rental_duration=_INT
    ),
    "film_category": _build_schema(film_id=_ID, category_id=_ID),
    "actor": _build_schema(actor_id=_ID, first_name=_TEXT, last_name=_TEXT),
    "film_actor": _build_schema(actor_id=_ID, film_id=_ID),
    "inventory": _build_schema(inventory_id=_ID, film_id=_ID),
    "rental": _build_schema(
        rental_id=_ID,
        inventory_id=_ID,
        customer_id=_ID,
        rental_date=_TIME,
        return_date=_TIME,
    ),
    "payment": _build_schema(
        payment_id=_ID, rental_id=_ID, amount=DecimalType(12, 2), payment_date=_TIME
    ),
    "rental_customer": _build_schema(customer_id=_ID, address_id=_ID, active=_INT),
    "address": _build_schema(address_id=_ID, city_id=_ID),
    "city": _build_schema(city_id=_ID, city=_TEXT),
    "rental_change": _build_schema(
        change_id=_ID,
        op=_TEXT,
        changed_at=_TIME,
        rental_id=_ID,
        inventory_id=_ID,
        customer_id=_ID,
        rental_date=_TIME,
        return_date=_TIME,
    ),
}

# Tables in the source snapshot; ``rental_change`` is the CDC log of subsequent changes.
SNAPSHOT_TABLES = tuple(name for name in SCHEMAS if name != "rental_change")


def get_table_ddl(table: str) -> str:
    """Return the declared schema of ``table`` as a DDL column list."""
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in SCHEMAS[table]
    )
