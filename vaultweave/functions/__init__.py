"""Column expressions shared by every loader and report."""

from vaultweave.functions.casts import int32_id, iso_wall_clock, iso_zone_offset, is_iso_timestamp
from vaultweave.functions.hashing import hash_diff, hash_key
from vaultweave.functions.json import (
    field_text,
    has_key,
    is_clean_object,
    json_object_map,
    top_level_keys,
)

__all__ = [
    "field_text",
    "has_key",
    "hash_diff",
    "hash_key",
    "int32_id",
    "is_clean_object",
    "is_iso_timestamp",
    "iso_wall_clock",
    "iso_zone_offset",
    "json_object_map",
    "top_level_keys",
]
