"""The four CRM tables: raw export columns, clean schemas and declared keys."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw exports as the CRM writes them: every export column is text. `line_no`
# (file order) and `exported_at` (batch time) are added when a file lands.
EXPORT_COLUMNS = {
    "rep_export": ("rep_id", "rep_name", "region", "quarterly_quota"),
    "hcp_export": ("hcp_id", "specialty", "region", "potential_score", "assigned_rep_id"),
    "call_export": ("call_id", "rep_id", "hcp_id", "call_date", "channel"),
    "rx_export": ("rx_id", "hcp_id", "product", "month", "trx", "nrx"),
}

EXPORT_OF_TABLE = {"reps": "rep_export", "hcps": "hcp_export", "calls": "call_export", "rx": "rx_export"}

REPS = T.StructType(
    [
        T.StructField("rep_id", T.LongType()),
        T.StructField("rep_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("quarterly_quota", T.LongType()),
    ]
)
HCPS = T.StructType(
    [
        T.StructField("hcp_id", T.LongType()),
        T.StructField("specialty", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("potential_score", T.LongType()),
        T.StructField("assigned_rep_id", T.LongType()),
    ]
)
CALLS = T.StructType(
    [
        T.StructField("call_id", T.LongType()),
        T.StructField("rep_id", T.LongType()),
        T.StructField("hcp_id", T.LongType()),
        T.StructField("call_date", T.DateType()),
        T.StructField("channel", T.StringType()),
    ]
)
RX = T.StructType(
    [
        T.StructField("rx_id", T.LongType()),
        T.StructField("hcp_id", T.LongType()),
        T.StructField("product", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("trx", T.LongType()),
        T.StructField("nrx", T.LongType()),
    ]
)

SCHEMAS = {"reps": REPS, "hcps": HCPS, "calls": CALLS, "rx": RX}

# Declared primary keys and references. Storage does not enforce them; the key
# integrity report counts rows that break them.
PRIMARY_KEYS = {"reps": "rep_id", "hcps": "hcp_id", "calls": "call_id", "rx": "rx_id"}
REFERENCES = (
    ("hcps", "assigned_rep_id", "reps", "rep_id"),
    ("calls", "rep_id", "reps", "rep_id"),
    ("calls", "hcp_id", "hcps", "hcp_id"),
    ("rx", "hcp_id", "hcps", "hcp_id"),
)


def export_schema(name: str) -> T.StructType:
    """Schema of a landed export: `line_no`, `exported_at` where batched, then text."""
    fields = [T.StructField("line_no", T.LongType())]
    if name in ("call_export", "rx_export"):
        fields.append(T.StructField("exported_at", T.TimestampType()))
    fields += [T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS[name]]
    return T.StructType(fields)
