"""Table layouts shared by every job."""

from pyspark.sql import types as T

# Column names of a delivered file's header line, in field order.
FILE_HEADER = (
    "country_or_area;year;comm_code;commodity;flow;trade_usd;weight_kg;"
    "quantity_name;quantity;category"
)

# First field of a header line.
HEADER_FIRST_FIELD = "country_or_area"

# The ten trade fields in file order, with their column names in the typed table.
TRADE_FIELDS = (
    ("country", T.StringType()),
    ("year", T.IntegerType()),
    ("comm_code", T.StringType()),
    ("commodity", T.StringType()),
    ("flow", T.StringType()),
    ("trade_usd", T.DoubleType()),
    ("weight_kg", T.DoubleType()),
    ("unit", T.StringType()),
    ("quantity", T.DoubleType()),
    ("category", T.StringType()),
)
TRADE_COLUMNS = tuple(name for name, _ in TRADE_FIELDS)
NUMBER_COLUMNS = ("year", "trade_usd", "weight_kg", "quantity")

# Loaded records: the ten trade fields plus load bookkeeping.
RECORD_SCHEMA = T.StructType(
    [T.StructField("record_id", T.LongType())]
    + [T.StructField(n, t) for n, t in TRADE_FIELDS]
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)
RECORD_COLUMNS = tuple(f.name for f in RECORD_SCHEMA.fields)

# Delivered lines: one row per text line of a delivered file.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
    ]
)

# Typed rows parsed from delivered lines.
PARSED_COLUMNS = ("file_name", "line_no") + TRADE_COLUMNS

# The four flows the statistics distinguish, spelled canonically.
FLOWS = ("Export", "Import", "Re-Export", "Re-Import")

# Commodity code of the all-commodities total rows.
TOTAL_CODE = "TOTAL"

# Unit of rows that carry no quantity.
NO_QUANTITY_UNIT = "No Quantity"
