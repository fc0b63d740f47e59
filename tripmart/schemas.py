"""Schema definitions and the key columns for routes, rides and months."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIME = TimestampNTZType()

# Pickup and dropoff timestamp columns, as named in the source meter data.
PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

MONTH = ("year", "month")
ROUTE = ("pulocationid", "dolocationid")
# Records have no ride ID; a charge, its refund and their corrections share this natural key.
RIDE_KEY = ("vendorid", PICKUP, DROPOFF, *ROUTE)


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``, all nullable."""
    fields = [(field.name, field.dataType) for base in base_schemas for field in base]
    return StructType(
        [StructField(name, dtype) for name, dtype in [*fields, *columns.items()]]
    )


MONTH_FIELDS = schema(year=INT, month=INT)
ROUTE_FIELDS = schema(pulocationid=BIGINT, dolocationid=BIGINT)

RIDE_FIELDS = schema(
    vendorid=BIGINT,
    tpep_pickup_datetime=TIME,
    tpep_dropoff_datetime=TIME,
    passenger_count=INT,
    trip_distance=DOUBLE,
    rate_code=INT,
    store_and_fwd_flag=STRING,
    pulocationid=BIGINT,
    dolocationid=BIGINT,
    payment_type=INT,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    total_amount=DOUBLE,
)

# Columns provided by every fleet and required by the monthly reports.
CORE_COLUMNS = (
    "vendorid",
    PICKUP,
    DROPOFF,
    "passenger_count",
    "trip_distance",
    *ROUTE,
    "payment_type",
    "fare_amount",
    "total_amount",
)
CORE_FIELDS = StructType([RIDE_FIELDS[name] for name in CORE_COLUMNS])

TRIPS = schema(schema(source_file=STRING), RIDE_FIELDS)
TRIP_RESENDS = schema(schema(source_file=STRING, delivered_at=TIME), RIDE_FIELDS)
TRIP_LINES = schema(line_id=BIGINT, source_file=STRING, line_text=STRING)
ZONES = schema(locationid=BIGINT, borough=STRING, zone=STRING, service_zone=STRING)
ZONE_LINES = schema(line_id=BIGINT, line_text=STRING)
RUN_REQUESTS = schema(run_id=BIGINT, run_date=DATE)

ROUTE_TOTALS = schema(
    MONTH_FIELDS,
    ROUTE_FIELDS,
    trip_count=BIGINT,
    avg_distance=DOUBLE,
    total_revenue=DOUBLE,
)
