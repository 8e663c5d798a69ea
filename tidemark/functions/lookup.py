"""Small-dimension lookups with a checked size bound.

Lexicons, concept indexes and tracked-term lists are dimension tables that do not grow with
the posts. When one is at most ``limit`` rows it is inlined into the plan, so that the lookup
runs inside the scan's stage with no shuffle, in batches and streams alike. Above the bound,
callers take a join path instead that Spark is free to plan as a shuffle join.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows a dimension may have to be inlined: more words than a dictionary has, in about 5 MB.
DEFAULT_SMALL_ROWS = 200_000


def bounded_rows(df: DataFrame, limit: int = DEFAULT_SMALL_ROWS) -> list | None:
    """The rows of ``df`` when there are at most ``limit`` of them, else None.

    Only ``limit + 1`` rows ever reach the driver, so the check is safe on any input.
    """
    rows = df.limit(limit + 1).collect()
    return rows if len(rows) <= limit else None


def inline_lookup(pairs: list[tuple], value_type: str = "int") -> Callable[[Column], Column]:
    """A function from a string key to its value, or null, over (key, value) pairs held in the plan.

    The pairs are dealt to small maps by a checksum of the key, so one look-up scans a handful of
    entries however many there are. They enter the plan as one JSON literal, which the
    optimizer parses once; a literal per entry would take seconds to build for a large table.
    """
    buckets: list[dict] = [{} for _ in range(max(1, len(pairs) // 4))]
    for key, value in pairs:
        buckets[zlib.crc32(key.encode("utf-8", "surrogatepass")) % len(buckets)][key] = value
    table = F.from_json(F.lit(json.dumps(buckets)), f"array<map<string,{value_type}>>")
    return lambda key: F.try_element_at(F.get(table, (F.crc32(key) % len(buckets)).cast("int")), key)
