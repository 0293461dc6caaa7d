"""Name normalisation and string helpers."""

from collections.abc import Iterable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name, strip its accents, and collapse and trim whitespace."""

    # Spark has no Unicode normalisation. A nested function is serialized by value, so executors
    # don't need this package installed.
    @F.arrow_udf("string")
    def normalize_nfd(names: pa.Array) -> pa.Array:
        return pc.utf8_normalize(names, form="NFD")

    normalized = F.lower(F.regexp_replace(normalize_nfd(name), r"\p{M}", ""))
    return F.trim(F.regexp_replace(normalized, r"[ \t\r\n]+", " "))


def word_array_literal(words: Iterable[str]) -> Column:
    """Build a constant array of comma-free words. `F.lit` would make one JVM call per word."""
    return F.split(F.lit(",".join(words)), ",")
