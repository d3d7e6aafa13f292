"""Column -> Column expressions shared by the operators.

All of them are built from Spark's JVM functions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from skytrace.functions.display import (
    fixed,
    ground_status,
    knots,
    label,
    or_dash,
    whole,
)
from skytrace.functions.numeric import round_exact, safe_long, valid_double
from skytrace.functions.records import encode_record, message_key
from skytrace.functions.text import clean_callsign, flag_or_false, text_or_empty
from skytrace.functions.times import ingest_time, iso_utc

__all__ = [
    "clean_callsign",
    "encode_record",
    "fixed",
    "flag_or_false",
    "ground_status",
    "ingest_time",
    "iso_utc",
    "knots",
    "label",
    "message_key",
    "or_dash",
    "round_exact",
    "safe_long",
    "text_or_empty",
    "valid_double",
    "whole",
]
