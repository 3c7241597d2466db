"""Helpers for the reference SQL kept beside the operators.

The reference SQL states what a query returns in plain SQL over the raw tables,
registered as views under their table names.  Tests run it on DuckDB and compare
it with the Spark job.  Shared pieces (the staged tables) are composed as common
table expressions.
"""

from __future__ import annotations


def title_case_sql(expr: str) -> str:
    """SQL for title case: upper-case a letter at the start or after a character that
    is neither letter nor digit, lower-case the rest."""
    return (
        f"CASE WHEN ({expr}) IS NULL THEN NULL ELSE array_to_string(list_transform("
        f"range(1, length({expr}) + 1), lambda i: CASE WHEN i = 1 OR NOT regexp_matches("
        f"substring({expr}, i - 1, 1), '[\\p{{L}}\\p{{N}}]') THEN upper(substring({expr}, i, 1)) "
        f"ELSE lower(substring({expr}, i, 1)) END), '') END"
    )


def with_ctes(ctes: dict[str, str], names: list[str], body: str) -> str:
    """``WITH`` the named pieces (in dependency order) followed by ``body``."""
    parts = [f"{n} AS (\n{ctes[n]}\n)" for n in names]
    return "WITH " + ",\n".join(parts) + "\n" + body
