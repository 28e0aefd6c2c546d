"""Column-level building blocks: name normalization and canonical text."""

from tablerecon.functions.canonical import canonical_column, canonical_select
from tablerecon.functions.names import normalize_name, normalize_names, parse_key_text

__all__ = [
    "canonical_column",
    "canonical_select",
    "normalize_name",
    "normalize_names",
    "parse_key_text",
]
