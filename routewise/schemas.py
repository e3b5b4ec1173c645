"""Record shapes shared by every job."""

from pyspark.sql import types as T

#: Fields of the customer record, in message order.
CUSTOMER_FIELDS = ("id", "first_name", "last_name", "age", "email", "location")

#: Fields of the clean output record: ``location`` is renamed ``country``.
CLEAN_FIELDS = ("id", "first_name", "last_name", "age", "email", "country")

#: Fields of one dictionary line, in file order.
DICTIONARY_FIELDS = ("city", "state_short", "state_full", "county", "city_alias")

#: The customer record: six nullable strings, never cast.
CUSTOMER_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in CUSTOMER_FIELDS])

#: Columns of a landed topic record, as a Kafka source delivers them.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestamp_type", T.IntegerType(), True),
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)

#: The key that names one message on a topic.
MESSAGE_KEY = ("topic", "partition", "offset")

#: Table names of the two routed outputs.
VALID_TABLE = "customers_usa"
ALERT_TABLE = "customers_alerts"
