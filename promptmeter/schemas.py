"""Explicit schemas for every input and the parsed message."""

from pyspark.sql import types as T

S = T.StringType()

LOG_EVENT = T.StructType([
    T.StructField("id", S),
    T.StructField("timestamp", T.LongType()),
    T.StructField("message", S),
])

# One delivered log batch, as the log subscription writes it.
LOG_BATCH = T.StructType([
    T.StructField("messageType", S),
    T.StructField("owner", S),
    T.StructField("logGroup", S),
    T.StructField("logStream", S),
    T.StructField("subscriptionFilters", T.ArrayType(S)),
    T.StructField("logEvents", T.ArrayType(LOG_EVENT)),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
])

# A batch that a machine's offline relay delivered, with the time when it was received.
RELAY_BATCH = T.StructType([*LOG_BATCH.fields, T.StructField("arrivedAt", T.LongType())])

LOG_BATCH_DDL = (
    "messageType string, owner string, logGroup string, logStream string, "
    "subscriptionFilters array<string>, "
    "logEvents array<struct<id:string,timestamp:bigint,message:string>>, "
    "year int, month int, day int"
)

CORRUPT_FIELD = "_corrupt_message"

# The JSON message inside a log event. Every attribute and resource value is
# read as text, so unquoted numbers and booleans keep their literal spelling.
MESSAGE = T.StructType([
    T.StructField("body", S),
    T.StructField("attributes", T.MapType(S, S)),
    T.StructField("scope", T.StructType([T.StructField("name", S), T.StructField("version", S)])),
    T.StructField("resource", T.MapType(S, S)),
    T.StructField(CORRUPT_FIELD, S),
])

EMPLOYEE_COLUMNS = ("email", "full_name", "practice", "level", "location")
EMPLOYEE = T.StructType([T.StructField(c, S) for c in EMPLOYEE_COLUMNS])

TOOL_GROUP = T.StructType([T.StructField("tool_name", S), T.StructField("tool_group", S)])

LOG_EVENT_COLUMNS = ("log_id", "log_ts", "message")

FLAT_COLUMNS = (
    "log_id", "log_ts", "body", "event_name", "event_ts", "event_date", "session_id", "user_id",
    "user_email", "organization_id", "terminal_type", "user_account_uuid", "scope_name",
    "scope_version", "attributes", "resource",
)

EVENT_COLUMNS = ("log_id", "session_id", "user_id", "event_ts", "event_name", "scope_version", "event_date")

USER_COLUMNS = ("user_id", "user_email", "user_full_name", "user_practice", "user_level", "user_location")

SESSION_COLUMNS = ("session_id", "terminal_type", "user_id", "organization_id", "scope_version",
                   "resource_user_serial")

EVENTS_DDL = ("log_id string, session_id string, user_id string, event_ts timestamp, event_name string, "
              "scope_version string, event_date date")
