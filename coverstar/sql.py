"""Reference SQL implementations of the Spark jobs.

Most jobs have a `.sql` file of the same name next to their code. It targets DuckDB, queries views
named after the input tables, and is independent of the Spark code, so the two can be cross-checked.
"""

from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable


def has_sql(job: Callable) -> bool:
    """Return whether `job` has reference SQL. Estimates, samples and fitted models have no exact result, so have none."""
    return _sql_file(job).is_file()


def equivalent_sql(job: Callable) -> str:
    """Return a SELECT statement that produces the same rows as `job` with its default parameters.

    Where applicable, it assumes a run time of 2026-07-01 06:00 and a valuation date of 2026-06-30.
    """
    return with_shared_views(_sql_file(job).read_text(encoding="utf-8"))


def with_shared_views(query: str) -> str:
    """Prepend the CTEs from `shared_views.sql`, such as valid_rows, to a query."""
    shared_ctes = (
        files("coverstar").joinpath("shared_views.sql").read_text(encoding="utf-8")
    )
    return f"{shared_ctes}SELECT * FROM (\n{query})"


def _sql_file(job: Callable) -> Traversable:
    return files(job.__module__.rpartition(".")[0]).joinpath(f"{job.__name__}.sql")
