"""Fixed schemas of the tables the jobs read and write.

Schemas are always applied on read: nothing is inferred, so a file with a
missing, renamed or extra field still yields these columns.  Spark file
readers make every field nullable, and every operator expects nulls.
"""

from pyspark.sql import types as T

#: The three measures every reading carries, in report order.
MEASURES = ("CO2_level", "humidity", "temperature")

#: Columns that identify one reading; equal values mean a retransmission.
READING_KEY = ("device", "timestamp") + MEASURES

#: Columns added by delivery, not by the sensor; they never take part in
#: deduplication.
DELIVERY_COLUMNS = ("received", "source_file")

DEVICES = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("area", T.StringType()),
        T.StructField("customer", T.StringType()),
    ]
)

READINGS = T.StructType(
    [
        T.StructField("device", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("CO2_level", T.FloatType()),
        T.StructField("humidity", T.FloatType()),
        T.StructField("temperature", T.FloatType()),
    ]
)

#: Readings as found in the landing zone: the folder name adds ``received``.
READINGS_LANDED = T.StructType(READINGS.fields + [T.StructField("received", T.DateType())])

SILVER = T.StructType(
    [
        T.StructField("area", T.StringType()),
        T.StructField("CO2_level", T.FloatType()),
        T.StructField("humidity", T.FloatType()),
        T.StructField("temperature", T.FloatType()),
        T.StructField("month", T.IntegerType()),
    ]
)

GOLD = T.StructType(
    [
        T.StructField("area", T.StringType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("avg_CO2_level", T.StringType()),
        T.StructField("avg_humidity", T.StringType()),
        T.StructField("avg_temperature", T.StringType()),
    ]
)

#: Mergeable per-group totals: gold's means are ``sum_X / n_X``.
TOTALS_MEASURES = tuple(
    f for m in MEASURES for f in (T.StructField(f"n_{m}", T.LongType()), T.StructField(f"sum_{m}", T.DoubleType()))
)
