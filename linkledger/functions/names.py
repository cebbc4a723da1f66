"""SQL literals and filters for names. Building a long filter as a SQL string is much faster than one JVM call per name."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_literal(name: str) -> str:
    """Return a SQL string literal for ``name``, hex-encoded so that it needs no escaping."""
    return f"CAST(X'{name.encode().hex()}' AS STRING)"


def tenant_in(names: Iterable[str | None]) -> Column:
    """Check whether ``tenant`` is in ``names``, using a predicate that can be pushed down to the scan."""
    in_list = ", ".join(map(name_literal, sorted(set(names) - {None})))
    return F.expr(f"tenant IN ({in_list})") if in_list else F.lit(False)
