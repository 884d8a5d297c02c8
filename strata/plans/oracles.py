"""Reference SQL (DuckDB dialect) for the jobs that have it, by job name.

Each statement reads the landing tables as views named after them and returns
what the job of the same name returns; tests compare the two.
"""

from strata.plans import history_sql, marts_sql, operations_sql, reports_sql, staging_sql, star_sql, vault_sql

ORACLE_SQL: dict[str, str] = {}
for _module in (staging_sql, vault_sql, history_sql, star_sql, reports_sql, marts_sql, operations_sql):
    ORACLE_SQL.update(_module.SQL)
