"""SQL templating helpers for the ``*_sql`` modules.

Those modules define each job's expected result in plain DuckDB SQL over views named after the input
tables. The queries favour clarity over speed and serve as reference implementations in the tests.
"""

from collections.abc import Iterable

from wardlens.clinical import LABELS


def render_each(template: str, names: Iterable = LABELS, separator: str = ", ") -> str:
    """Render the template per name (``{0}``) and zero-based index (``{1}``); join the results."""
    return separator.join(
        template.format(name, index) for index, name in enumerate(names)
    )


def render_union(template: str, names: Iterable = LABELS) -> str:
    """Render one query per name and combine them with ``UNION ALL``."""
    return render_each(template, names, " UNION ALL ")


def is_nan(column: str) -> str:
    """Build a NaN check. DuckDB may optimise ``isnan`` away, as Parquet statistics omit NaN."""
    return f"ends_with({column}::VARCHAR, 'nan')"


def known(column: str) -> str:
    """Build a select expression that replaces NaN with null in the column."""
    return f"if({is_nan(column)}, NULL, {column}) AS {column}"
