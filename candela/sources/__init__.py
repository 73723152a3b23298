"""Inputs, stored layers and the shared folder they live in."""

from candela.sources.tables import (
    content_mark,
    input_mark,
    load_time,
    read_panel,
    read_source,
    replace_table,
    stored_table,
    table_path,
    tasks_for,
    with_load_time,
)
from candela.sources.workspace import new_run_dir, shared_dir, table_dir

__all__ = [
    "content_mark",
    "input_mark",
    "load_time",
    "new_run_dir",
    "read_panel",
    "read_source",
    "replace_table",
    "shared_dir",
    "stored_table",
    "table_dir",
    "table_path",
    "tasks_for",
    "with_load_time",
]
