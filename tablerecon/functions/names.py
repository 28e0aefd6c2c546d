"""Column-name normalization.

Two tables rarely spell their columns alike ("Txn ID", "txn_id", "TXN-ID").
Columns pair by a normalized form: lower-cased, every run of characters that
are not Unicode letters or digits collapsed to one underscore, outer
underscores removed. These helpers work on schema names (driver-side
metadata, never table rows) and are also used as a small per-file helper when
delimited headers are parsed.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from itertools import chain, count

# Anything that is not a letter or digit (``\W``), plus the underscore itself.
_SEPARATOR_RUN = re.compile(r"[\W_]+")


def normalize_name(name: object) -> str:
    """Normalize one column name; may return '' for names without letters or digits."""
    if name is None:
        return ""
    lowered = str(name).lower()
    return _SEPARATOR_RUN.sub("_", lowered).strip("_")


def normalize_names(names: Sequence[object]) -> list[str]:
    """Normalize a table's column names, keeping them unique in column order.

    An empty result becomes ``unnamed_<position>``. A name that an earlier
    column has gets the next number from 2 that makes it new.
    """
    numbers = defaultdict(lambda: count(2))  # for each name, those not tried yet
    columns: dict[str, int] = {}
    for position, raw in enumerate(names):
        base = normalize_name(raw) or f"unnamed_{position}"
        spellings = chain([base], (f"{base}_{n}" for n in numbers[base]))
        columns[next(s for s in spellings if s not in columns)] = position
    return list(columns)


def parse_key_text(key_text: str | None) -> list[str]:
    """Split comma-separated key names as a user typed them and normalize each.

    Blank parts are dropped; ``None`` or blank text means no key.
    """
    if key_text is None:
        return []
    parts = [part for part in str(key_text).split(",") if part.strip()]
    return [normalize_name(part) for part in parts]


# -- the same rules as Spark expressions over an array of names -----------------
#
# Delimited headers are data, one array per file, so their names are
# normalized inside Spark with higher-order functions rather than on the
# driver. The rules are those of normalize_names above
# (Unicode letters and digits are \p{L} and \p{N}).


def _spark_functions():
    from pyspark.sql import functions as F

    return F


def normalize_name_expr(name):
    """Spark expression: one name normalized (may be '')."""
    F = _spark_functions()
    collapsed = F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}]+", "_")
    return F.regexp_replace(collapsed, r"^_+|_+$", "")


def normalize_names_expr(names):
    """Spark expression: an array of names normalized and made unique in order."""
    F = _spark_functions()
    bases = F.transform(
        names,
        lambda n, i: F.when(
            F.length(normalize_name_expr(n)) > 0, normalize_name_expr(n)
        ).otherwise(F.concat(F.lit("unnamed_"), i.cast("string"))),
    )

    def take(acc, base):
        candidates = F.transform(
            F.sequence(F.lit(2), F.size(acc) + 2), lambda k: F.concat(base, F.lit("_"), k.cast("string"))
        )
        free = F.element_at(F.filter(candidates, lambda c: ~F.array_contains(acc, c)), 1)
        chosen = F.when(~F.array_contains(acc, base), base).otherwise(free)
        return F.concat(acc, F.array(chosen))

    return F.aggregate(bases, F.array().cast("array<string>"), take)


def dedupe_header_expr(names):
    """Spark expression: blank header names become ``Unnamed: p``, and a later copy
    of a name gets the first of ``.1``, ``.2``, ... that the header doesn't hold yet."""
    F = _spark_functions()
    filled = F.transform(
        names,
        lambda n, i: F.when(F.coalesce(n, F.lit("")) == "", F.concat(F.lit("Unnamed: "), i.cast("string"))).otherwise(n),
    )

    def add(done, name):
        numbered = F.transform(F.sequence(F.lit(1), 2 * F.size(filled)), lambda k: F.concat(name, F.lit("."), k.cast("string")))
        new = F.get(F.array_except(numbered, F.concat(filled, done)), F.lit(0))
        return F.concat(done, F.array(F.when(F.array_contains(done, name), new).otherwise(name)))

    return F.aggregate(filled, F.array().cast("array<string>"), add)
