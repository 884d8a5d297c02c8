"""Reading landing tables and storing warehouse tables."""

from strata.sources.io import (
    append_rows,
    conform,
    publish_view,
    read_table,
    replace_rows,
    scan,
    virtual_layer,
)
from strata.sources.landing import LANDING_SCHEMAS, read_landing
from strata.sources.workspace import Workspace

__all__ = [
    "append_rows",
    "conform",
    "publish_view",
    "read_table",
    "replace_rows",
    "scan",
    "virtual_layer",
    "LANDING_SCHEMAS",
    "read_landing",
    "Workspace",
]
