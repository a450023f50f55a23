"""Fuel types and table schemas shared across jobs."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
DAY = DateType()
INSTANT = TimestampType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
PENCE = DecimalType(10, 3)
POUNDS = DecimalType(10, 2)
MEAN_PENCE = DecimalType(14, 7)

FUELS = ("E10", "B7", "E5", "SDV")
PRICE_COLUMNS = {fuel: f"price_{fuel.lower()}" for fuel in FUELS}
PENCE_COLUMNS = {fuel: f"{column}_pence" for fuel, column in PRICE_COLUMNS.items()}
PRICES = tuple(PRICE_COLUMNS.values())
PENCE_PRICES = tuple(PENCE_COLUMNS.values())
STATION_ATTRIBUTES = (
    "retailer_brand",
    "station_name",
    "address",
    "postcode",
    "latitude",
    "longitude",
)

# String columns of the raw table and their maximum lengths, in characters, in a relational database.
RAW_TEXT_LIMITS = {
    "brand": 50,
    "site_id": 100,
    "station_name": 255,
    "address": 255,
    "postcode": 20,
    "latitude": 255,
    "longitude": 255,
    "price_b7": 255,
    "price_e10": 255,
    "price_e5": 255,
    "price_sdv": 255,
    "extracted_date": 255,
}


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for base in base_schemas for field in base.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


RETAILERS = schema(retailer=TEXT, feed_url=TEXT, is_active=BOOLEAN)
FEED_RESPONSES = schema(
    response_id=BIGINT,
    retailer=TEXT,
    target_date=DAY,
    fetched_at=INSTANT,
    http_status=INT,
    body=TEXT,
)
FEED_FILES = schema(file_path=TEXT, landed_at=INSTANT, body=TEXT)
FEED_PUSHES = schema(push_id=BIGINT, retailer=TEXT, received_at=INSTANT, body=TEXT)
RAW = schema(**dict.fromkeys(RAW_TEXT_LIMITS, TEXT), processed_at=INSTANT)

STATIONS = schema(
    site_id=TEXT,
    retailer_brand=TEXT,
    station_name=TEXT,
    address=TEXT,
    postcode=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    last_updated_at=INSTANT,
)
PERIODS = schema(
    site_id=TEXT,
    **{
        f"{price}_{unit}": data_type
        for price in PRICES
        for unit, data_type in (("pence", PENCE), ("gbp", POUNDS))
    },
    valid_from=DAY,
    valid_to=DAY,
)
DAILY_AVERAGES = schema(
    extraction_date=DAY,
    retailer_brand=TEXT,
    avg_price_e10_pence=MEAN_PENCE,
    avg_price_e10_gbp=POUNDS,
    avg_price_b7_pence=MEAN_PENCE,
    avg_price_b7_gbp=POUNDS,
    station_count=BIGINT,
)
PRICE_UPDATES = schema(
    push_id=BIGINT,
    site_id=TEXT,
    fuel=TEXT,
    retailer=TEXT,
    price=PENCE,
    changed_at=INSTANT,
    received_at=INSTANT,
)

FAILED_FETCHES = schema(
    retailer=TEXT, target_date=DAY, attempts=BIGINT, last_status=INT, reason=TEXT
)
REJECTED_FEEDS = schema(
    file_path=TEXT, retailer=TEXT, feed_date=DAY, reason=TEXT, body=TEXT
)
REJECTED_PUSHES = schema(FEED_PUSHES, reason=TEXT)
CHECK_RESULTS = schema(
    run_id=TEXT,
    check_name=TEXT,
    table_name=TEXT,
    severity=TEXT,
    rows_checked=BIGINT,
    failures=BIGINT,
    passed=BOOLEAN,
    gate_open=BOOLEAN,
)
