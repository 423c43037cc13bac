"""Helpers shared by the expression modules.

Every rule is written once, as a builder of Spark SQL text over input
expressions; the public Column functions wrap that text with ``F.expr``.
Building wide projections from text (``selectExpr``) costs one call into the
JVM per projection instead of one per expression node, which keeps planning
time of the 51-column report flat.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def ref(c: str) -> str:
    """SQL text for a column name (quoted) or an SQL expression (as given)."""
    if isinstance(c, Column):
        raise TypeError("pass a column name or SQL expression text, not a Column")
    return f"`{c}`" if _IDENT.match(c) else c


def name_ref(name: str) -> str:
    """SQL text for a column name, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def lit(s: str) -> str:
    """A Spark SQL string literal."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def as_expr(sql: str) -> Column:
    return F.expr(sql)


def alias(sql: str, name: str) -> str:
    return f"{sql} AS {name_ref(name)}"
