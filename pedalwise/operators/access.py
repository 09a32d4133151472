"""Role-scoped datasets: column policies, row policies and table grants.

These shape what each role receives; they are not a security boundary by themselves. Storage
permissions on the published outputs must enforce who can read them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def role_columns(df: DataFrame, role: str, policy: Mapping[str, Sequence[str] | None]) -> DataFrame:
    """Project the columns ``role`` may see, in policy order, skipping absent ones.

    A policy entry of ``None`` means every column. An unknown role raises ``ValueError``
    naming the known roles.
    """
    if role not in policy:
        raise ValueError(f"unknown role {role!r}; known roles: {list(policy)}")
    allowed = policy[role]
    if allowed is None:
        return df
    present = set(df.columns)
    return df.select(*[c for c in allowed if c and c in present])


def role_predicate(role: str, table: str, policies: Mapping[tuple[str, str], str]) -> Column:
    """The SQL row predicate of ``role`` on ``table``; no policy means no rows."""
    sql = policies.get((table, role))
    return F.expr(sql) if sql is not None else F.lit(False)


def role_rows(df: DataFrame, role: str, table: str,
              policies: Mapping[tuple[str, str], str]) -> DataFrame:
    """Rows of ``table`` that the role's predicate accepts (a NULL result hides the row)."""
    return df.where(F.coalesce(role_predicate(role, table, policies), F.lit(False)))


def role_tables(tables: Mapping[str, DataFrame], role: str, requested: Iterable[str],
                grants: Mapping[str, Sequence[str]],
                policies: Mapping[tuple[str, str], str]) -> dict[str, DataFrame]:
    """The requested tables filtered by the role's row policy.

    Every request is checked before anything is returned: asking for a table the role is not
    granted raises ``PermissionError`` and publishes nothing.
    """
    requested = list(requested)
    granted = set(grants.get(role, ()))
    refused = [t for t in requested if t not in granted]
    if refused:
        raise PermissionError(f"role {role!r} is not granted {refused}")
    missing = [t for t in requested if t not in tables]
    if missing:
        raise LookupError(f"unknown tables {missing}")
    return {t: role_rows(tables[t], role, t, policies) for t in requested}
