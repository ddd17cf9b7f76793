"""String-building column expressions. They use built-in ``concat`` and ``to_json``, so they run in the JVM."""

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    create_map,
    expr,
    lit,
    nvl,
    to_json,
)

NULL_TEXT = "None"


def extract_placeholders(template: str) -> list[str]:
    """Return a template's distinct placeholder names in order of appearance."""
    return list(
        dict.fromkeys(name for _, name, _, _ in Formatter().parse(template) if name)
    )


def render_template(
    template: str,
    null_text: str | None = None,
    column_map: Mapping[str, str] | None = None,
) -> Column:
    """Replace each ``{name}`` in the template with that column's value, in a single pass without escaping.

    Nulls render as ``null_text``. If it is not set, any null makes the whole result null. ``column_map``
    maps placeholder names to column names where they differ.
    """
    parts, null_replacement = [], lit(null_text)
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if name:
            parts.append(
                nvl(
                    expr(f"CAST({_quote_identifier(name, column_map)} AS string)"),
                    null_replacement,
                )
            )
    return concat(*parts)


def payload_json(entity_col: str = "entity", sentence_col: str = "sentence") -> Column:
    """Build the single-entry JSON payload ``{"entity":"sentence"}`` stored with a vector."""
    return to_json(create_map(coalesce(entity_col, lit(NULL_TEXT)), sentence_col))


def json_value(column: str) -> Column:
    """Serialize a column as a JSON scalar: strings are quoted and escaped, numbers are unquoted."""
    return btrim(to_json(array(column)), lit("[]"))


def row_json(
    field_types: Mapping[str, str], column_map: Mapping[str, str] | None = None
) -> Column:
    """Serialize a row as compact JSON, omitting nulls. Dates become epoch days and timestamps epoch microseconds."""

    def build_field_expr(name: str) -> str:
        column = _quote_identifier(name, column_map)
        epoch_exprs = {
            "date": f"unix_date({column})",
            "timestamp": f"unix_micros({column})",
        }
        return (
            f"{epoch_exprs.get(field_types[name], column)} AS {_quote_identifier(name)}"
        )

    return to_json(
        expr(f"struct({', '.join(map(build_field_expr, field_types))})"),
        {"ignoreNullFields": "true"},
    )


def _quote_identifier(name: str, column_map: Mapping[str, str] | None = None) -> str:
    return "`{}`".format((column_map or {}).get(name, name).replace("`", "``"))
