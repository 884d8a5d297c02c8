"""The shop warehouse: jobs that load and report on the health-food shop's data.

Each job is a function ``(spark, base_dir) -> DataFrame`` that reads the landing
tables below `base_dir`, runs its loads with the operators of
:mod:`strata.operators` and returns the resulting table or report.
"""
