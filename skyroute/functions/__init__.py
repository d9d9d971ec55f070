"""Column expressions shared by the operators; all run inside the JVM."""

from skyroute.functions.columns import (
    SANITIZED,
    as_integer,
    equipment_tokens,
    haversine_km,
    present,
    sanitize_name,
    sanitize_text,
)

__all__ = [
    "SANITIZED",
    "as_integer",
    "equipment_tokens",
    "haversine_km",
    "present",
    "sanitize_name",
    "sanitize_text",
]
