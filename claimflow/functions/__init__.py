"""Column functions: JVM-side expressions used by every feed."""

from claimflow.functions.scalars import (
    cell_coerce,
    mail_time_parse,
    serial_to_timestamp,
    serial_is_valid,
    shortest_decimal_text,
    strip_whitespace,
)

__all__ = [
    "cell_coerce",
    "mail_time_parse",
    "serial_to_timestamp",
    "serial_is_valid",
    "shortest_decimal_text",
    "strip_whitespace",
]
