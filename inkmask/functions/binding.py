"""Let-bindings for intermediate values within a single column expression.

Spark evaluates every expression in a lambda body once per array element, and the optimizer may inline
a column's definition into a lambda. A value bound to a lambda variable is evaluated once per row
regardless of optimization. Calling ``aggregate`` on an empty array is the cheapest way to bind one:
unlike ``transform`` on a single-element array, it does not copy its result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def let_sql(*, result: str, **bindings: str) -> str:
    """Build SQL that evaluates ``result`` with the named bindings in scope. A binding can reference earlier ones."""
    for name, value in reversed(bindings.items()):
        result = f"aggregate(array(), {value}, (bound, _) -> bound, {name} -> {result})"
    return result


def apply_sql(body: str, **columns: ColumnLike) -> Column:
    """Evaluate the SQL expression ``body`` with columns bound to the given names."""
    if len(columns) > 1:
        packed = F.named_struct(
            *(part for name, value in columns.items() for part in (F.lit(name), value))
        )
        return apply_sql(
            let_sql(result=body, **{name: f"packed.{name}" for name in columns}),
            packed=packed,
        )
    [(name, value)] = columns.items()
    return F.call_function(
        "aggregate",
        F.array(),
        value,
        F.expr("(bound, _) -> bound"),
        F.expr(f"{name} -> {body}"),
    )


def sql_string_literal(value: str) -> str:
    """Return a SQL literal for any string, hex-encoded to avoid quoting issues and variable substitution."""
    return f"string(X'{value.encode().hex()}')"
