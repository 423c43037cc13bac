"""The custom-field catalog.

The catalog is configuration: a few dozen rows naming each custom field, its
kind (``text``, ``date`` or ``money``) and the report column it feeds. A field
id may be listed twice; the entry with the greater ``entry_no`` wins. The
resolved catalog is small and bounded, so it is brought to the driver once
to generate one column expression per field.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A catalog is hand-maintained configuration; more rows than this means the
# wrong table was passed in.
MAX_CATALOG_ROWS = 10_000


@dataclass(frozen=True)
class CatalogField:
    field_id: int
    label: str
    kind: str
    out_column: str | None

    @property
    def column_name(self) -> str:
        return f"{self.field_id}_{self.label}"


def effective_field_catalog(catalog: DataFrame) -> DataFrame:
    """One row per field id, from its entry with the greatest ``entry_no``."""
    picked = catalog.groupBy("field_id").agg(
        F.max_by(F.struct("label", "kind", "out_column"), F.col("entry_no")).alias("e"))
    return picked.select(
        "field_id",
        F.col("e.label").alias("label"),
        F.col("e.kind").alias("kind"),
        F.col("e.out_column").alias("out_column"),
        F.concat(F.col("field_id").cast("string"), F.lit("_"), F.col("e.label")).alias("column_name"),
    )


def collect_catalog(catalog: DataFrame) -> list[CatalogField]:
    """The resolved catalog as a list, ordered by field id; size-checked."""
    rows = (effective_field_catalog(catalog).orderBy("field_id")
            .limit(MAX_CATALOG_ROWS + 1).collect())
    if len(rows) > MAX_CATALOG_ROWS:
        raise ValueError(f"field catalog has more than {MAX_CATALOG_ROWS} fields")
    return [CatalogField(int(r.field_id), r.label, r.kind, r.out_column) for r in rows]


def report_mapping(fields: list[CatalogField]) -> dict[str, CatalogField]:
    """Report column -> the field feeding it (on a clash, the greater field id)."""
    mapping: dict[str, CatalogField] = {}
    for f in fields:
        if f.out_column:
            mapping[f.out_column] = f
    return mapping
