"""strata: a PySpark engine for loading and reading a historised data warehouse.

The package stages raw landing tables (delta extraction, key cleaning, hashing,
de-duplication, dimension lookups), maintains Data Vault hubs, links and
satellites, keeps type 2 history tables, loads star-schema dimensions and facts,
and answers current, timeline and point-in-time questions over them.

Every operator is a function from DataFrames to a DataFrame built from native
Spark expressions, so one definition can be written to a table, registered as a
view or applied to each micro-batch of a stream.
"""

from strata import spec

__all__ = ["spec"]
