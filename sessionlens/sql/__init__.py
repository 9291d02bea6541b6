"""DuckDB statements that state, independently of Spark, what a query returns.

``clean_logs.sql`` restates the cleaning rules with DuckDB's JSON functions
as common table expressions named ``clean_sessions``, ``clean_orders``,
``clean_features`` and ``rejects``. Every other file is the body of one query
over those names; ``statement(name)`` joins the two into one statement that
runs over views named after the landing tables.
"""

from __future__ import annotations

from importlib import resources


def _text(file: str) -> str:
    return resources.files(__package__).joinpath(file).read_text()


def names() -> list[str]:
    """Names of the queries that have a statement."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != "clean_logs.sql"
    )


def with_cleaning(body: str) -> str:
    """A statement made of the cleaning CTEs followed by ``body``."""
    return _text("clean_logs.sql").rstrip().rstrip(",") + ",\n" + body


def statement(name: str) -> str:
    """The full DuckDB statement of query ``name``."""
    return with_cleaning(_text(f"{name}.sql"))
