"""Record contracts of the ride pipeline.

TRIP is the 17-field ride record of the input topic and the landed table.  TRIP_CSV is
the same fields as they sit, by position, in headerless CSV files.  TRIP_REQUIRED is the
strict contract (no nulls, 32-bit trip seconds) and TRIP_STAGING its all-string staging
form.  RIDE is the compact nine-field ride with epoch-millisecond times, and ENRICHED the
output record of the enrichment job.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 ride fields in record order.
TRIP_FIELDS = [
    "medallion", "licenseId", "pickUpTime", "dropOffTime", "trip_time_in_secs",
    "trip_distance", "pickUpLon", "pickUpLat", "dropOffLon", "dropOffLat",
    "payment_type", "fare_amount", "surcharge", "mta_tax", "tip_amount",
    "tolls_amount", "total",
]

# Fields carried as text; the rest are numbers.
TEXT_FIELDS = ["medallion", "licenseId", "pickUpTime", "dropOffTime", "payment_type"]
FLOAT_FIELDS = [f for f in TRIP_FIELDS if f not in TEXT_FIELDS and f != "trip_time_in_secs"]
MONEY_FIELDS = ["fare_amount", "surcharge", "mta_tax", "tip_amount", "tolls_amount"]

# The nine fields of the compact ride record, in record order.
RIDE_FIELDS = [
    "medallion", "licenseId", "pickUpTime", "dropOffTime",
    "pickUpLon", "pickUpLat", "dropOffLon", "dropOffLat", "total",
]

# Columns a landed ride row carries beside the 17 ride fields.
LANDING_FIELDS = ["src_partition", "src_offset", "arrival_time"]

# Time text format of pickUpTime and dropOffTime.
RIDE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _trip(seconds_type: T.DataType, nullable: bool = True) -> T.StructType:
    fields = []
    for name in TRIP_FIELDS:
        if name in TEXT_FIELDS:
            dtype: T.DataType = T.StringType()
        elif name == "trip_time_in_secs":
            dtype = seconds_type
        else:
            dtype = T.FloatType()
        fields.append(T.StructField(name, dtype, nullable))
    return T.StructType(fields)


TRIP = _trip(T.LongType())
TRIP_CSV = _trip(T.IntegerType())
TRIP_REQUIRED = _trip(T.IntegerType(), nullable=False)
TRIP_STAGING = T.StructType([T.StructField(n, T.StringType(), True) for n in TRIP_FIELDS])

RIDE = T.StructType([
    T.StructField("medallion", T.StringType()),
    T.StructField("licenseId", T.StringType()),
    T.StructField("pickUpTime", T.LongType()),
    T.StructField("dropOffTime", T.LongType()),
    T.StructField("pickUpLon", T.FloatType()),
    T.StructField("pickUpLat", T.FloatType()),
    T.StructField("dropOffLon", T.FloatType()),
    T.StructField("dropOffLat", T.FloatType()),
    T.StructField("total", T.FloatType()),
])

ENRICHED = T.StructType([
    T.StructField("medallion", T.StringType()),
    T.StructField("TimeStamp", T.TimestampType()),
    T.StructField("Area", T.IntegerType()),
])

# A topic as stored or read: Kafka's value column plus its position.
TOPIC = T.StructType([
    T.StructField("partition", T.IntegerType(), False),
    T.StructField("offset", T.LongType(), False),
    T.StructField("ingest_time", T.TimestampType(), True),
    T.StructField("value", T.BinaryType(), True),
])

LANDED_TRIPS = T.StructType(list(TRIP.fields) + [
    T.StructField("src_partition", T.IntegerType()),
    T.StructField("src_offset", T.LongType()),
    T.StructField("arrival_time", T.TimestampType()),
])

CSV_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])
