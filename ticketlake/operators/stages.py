"""Staged projections.

Cleaning chains such as strip -> blank -> ungroup -> parse read their input
more than once per step. Nesting the steps as one expression copies the
input into every reader, so the expression tree (and the generated Java
code) grows multiplicatively with the chain. Applying each step as its own
projection keeps every step a reference to the previous column; Catalyst's
CollapseProject only merges projections where that does not duplicate work.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ticketlake.functions.common import alias, name_ref

SqlStep = Callable[[str], str]


def apply_steps(df: DataFrame, chains: dict[str, tuple[str, Sequence[SqlStep]]]) -> DataFrame:
    """For each ``name -> (input column, steps)`` add (or replace) column ``name``.

    Steps are SQL-text builders; step ``k`` of every chain runs in projection
    ``k``. Other columns of ``df`` are kept.
    """
    current = {name: src for name, (src, _) in chains.items()}
    depth = max((len(steps) for _, steps in chains.values()), default=0)
    base = [name_ref(c) for c in df.columns if c not in chains]
    out = df
    for k in range(max(depth, 1)):
        exprs = []
        for name, (_, steps) in chains.items():
            col = name_ref(current[name])
            exprs.append(alias(steps[k](col) if k < len(steps) else col, name))
            current[name] = name
        out = out.selectExpr(*base, *exprs)
    return out
