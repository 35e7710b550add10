"""Schemas for source records, landing tables and bronze tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def struct(**fields: DataType) -> StructType:
    """Build a struct type with the given nullable fields, in order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Source fields of each bronze table, with the names and order used by the source systems.
CART_FIELDS = struct(
    id=LONG,
    userId=LONG,
    total=DOUBLE,
    discountedTotal=DOUBLE,
    totalProducts=LONG,
    totalQuantity=LONG,
)
CART_PRODUCT_FIELDS = struct(
    cart_id=LONG,
    product_id=LONG,
    title=TEXT,
    price=DOUBLE,
    quantity=LONG,
    total=DOUBLE,
    discountPercentage=DOUBLE,
    discountedTotal=DOUBLE,
)
USER_FIELDS = struct(
    id=LONG,
    firstName=TEXT,
    lastName=TEXT,
    maidenName=TEXT,
    age=LONG,
    gender=TEXT,
    email=TEXT,
    phone=TEXT,
    username=TEXT,
    birthDate=TEXT,
    image=TEXT,
    bloodGroup=TEXT,
    height=DOUBLE,
    weight=DOUBLE,
    eyeColor=TEXT,
)
USER_ADDRESS_FIELDS = struct(
    user_id=LONG,
    address=TEXT,
    city=TEXT,
    state=TEXT,
    stateCode=TEXT,
    postalCode=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    country=TEXT,
)
RETAIL_FIELDS = struct(
    InvoiceNo=TEXT,
    StockCode=TEXT,
    Description=TEXT,
    Quantity=LONG,
    InvoiceDate=TIMESTAMP_NTZ,
    UnitPrice=DOUBLE,
    CustomerID=LONG,
    Country=TEXT,
)

# Nested JSON records. Every key must be present; only leaf values may be null.
PRODUCT_RECORD = struct(
    id=LONG,
    title=TEXT,
    price=DOUBLE,
    quantity=LONG,
    total=DOUBLE,
    discountPercentage=DOUBLE,
    discountedTotal=DOUBLE,
)
ADDRESS_RECORD = struct(
    address=TEXT,
    city=TEXT,
    state=TEXT,
    stateCode=TEXT,
    postalCode=TEXT,
    coordinates=struct(lat=DOUBLE, lng=DOUBLE),
    country=TEXT,
)
CART_RECORD = StructType(
    [*CART_FIELDS, StructField("products", ArrayType(PRODUCT_RECORD))]
)
USER_RECORD = StructType([*USER_FIELDS, StructField("address", ADDRESS_RECORD)])


def bronze_column_names(fields: StructType) -> list[str]:
    """Return the bronze column names, which are the source field names in lowercase."""
    return [name.lower() for name in fields.names]


CART_COLUMNS = bronze_column_names(CART_FIELDS)
CART_PRODUCT_COLUMNS = bronze_column_names(CART_PRODUCT_FIELDS)
USER_COLUMNS = bronze_column_names(USER_FIELDS)
USER_ADDRESS_COLUMNS = bronze_column_names(USER_ADDRESS_FIELDS)
RETAIL_COLUMNS = bronze_column_names(RETAIL_FIELDS)


def _build_bronze_schema(fields: StructType) -> StructType:
    column_types = {field.name.lower(): field.dataType for field in fields}
    return struct(**column_types, batch_id=LONG, loaded_at=TIMESTAMP_NTZ)


TABLES = {
    "cart_responses": struct(
        response_id=LONG,
        run_id=LONG,
        received_at=TIMESTAMP_NTZ,
        url=TEXT,
        http_status=IntegerType(),
        body=TEXT,
    ),
    "user_documents": struct(
        document_id=LONG,
        run_id=LONG,
        received_at=TIMESTAMP_NTZ,
        file_name=TEXT,
        body=TEXT,
    ),
    "retail_files": struct(
        file_id=LONG,
        run_id=LONG,
        received_at=TIMESTAMP_NTZ,
        file_name=TEXT,
        body=BinaryType(),
    ),
    "corrected_cart_responses": struct(
        correction_id=LONG,
        response_id=LONG,
        received_at=TIMESTAMP_NTZ,
        http_status=IntegerType(),
        body=TEXT,
    ),
    "corrected_user_documents": struct(
        correction_id=LONG, document_id=LONG, received_at=TIMESTAMP_NTZ, body=TEXT
    ),
    "corrected_retail_files": struct(
        correction_id=LONG, file_id=LONG, received_at=TIMESTAMP_NTZ, body=BinaryType()
    ),
    "bronze_carts": _build_bronze_schema(CART_FIELDS),
    "bronze_cart_products": _build_bronze_schema(CART_PRODUCT_FIELDS),
    "bronze_users": _build_bronze_schema(USER_FIELDS),
    "bronze_user_address": _build_bronze_schema(USER_ADDRESS_FIELDS),
    "bronze_online_retail": _build_bronze_schema(RETAIL_FIELDS),
}
