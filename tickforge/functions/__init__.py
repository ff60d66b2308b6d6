"""Column functions: JSON payloads, epochs and wall clocks, keys."""

from tickforge.functions.keys import SURROGATE_NULL, concat_key, surrogate_key
from tickforge.functions.payload import (
    PARSED_DDL,
    TICK_FIELDS,
    TICK_STRUCT_DDL,
    encode_json,
    is_json_object_text,
)
from tickforge.functions.timefn import (
    MAX_EPOCH_SECONDS,
    MIN_EPOCH_SECONDS,
    audit_time,
    from_epoch,
    instant_to_local,
    iso_utc_text,
    timestamp_literal,
    to_local,
    trade_date,
    utc_wall_clock,
)

__all__ = [
    "SURROGATE_NULL", "concat_key", "surrogate_key", "PARSED_DDL", "TICK_FIELDS", "TICK_STRUCT_DDL",
    "encode_json", "is_json_object_text", "MAX_EPOCH_SECONDS",
    "MIN_EPOCH_SECONDS", "audit_time", "from_epoch", "instant_to_local", "iso_utc_text",
    "timestamp_literal", "to_local", "trade_date", "utc_wall_clock",
]
