"""Readers for landed files and warehouse tables, and the writers that publish them."""

from cyclelens.sources.landing import LANDING_SCHEMAS, Landing, read_landing
from cyclelens.sources.warehouse import (
    append_with_key_guard,
    dataset_root,
    read_csv,
    read_table,
    replace_table,
    write_csv,
)

__all__ = [
    "LANDING_SCHEMAS",
    "Landing",
    "append_with_key_guard",
    "dataset_root",
    "read_csv",
    "read_landing",
    "read_table",
    "replace_table",
    "write_csv",
]
