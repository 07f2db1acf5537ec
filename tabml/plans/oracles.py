"""Expected-result SQL (DuckDB dialect) stating what each fixed-result query returns.

The SQL files beside this module are independent formulations used to test
the Spark queries: they read the same tables registered as views under their
own names. Shared pieces (the cleaning rule, histogram bins, area sums) live
in their own files and are spliced in where a query names them.
"""

from __future__ import annotations

from functools import cache
from importlib import resources

_PARTS = {
    "__KEPT__": "kept_rows",
    "__CATEGORICAL__": "categorical_long",
    "__NUMERIC_LONG__": "numeric_long",
    "__BINS__": "histogram_bins",
    "__AREAS__": "score_areas",
    "__MODELS__": "resolved_models",
    "__SERVED__": "served_rows",
    "__MARGINS__": "stored_margins",
}


def _read(name: str) -> str:
    return resources.files("tabml.plans").joinpath("sql", f"{name}.sql").read_text()


def _body(name: str) -> str:
    """A shared CTE file without its leading comment lines."""
    return "\n".join(l for l in _read(name).splitlines() if not l.startswith("--"))


@cache
def sql(name: str) -> str:
    """The expected-result SQL of one query, with shared parts spliced in."""
    text = _read(name)
    if "__AREAS2__" in text:
        text = text.replace("__AREAS2__", _body("score_areas").replace("FROM scored", "FROM scored2"))
    for marker, part in _PARTS.items():
        if marker in text:
            text = text.replace(marker, _body(part))
    return text
