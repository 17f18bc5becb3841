"""Readers for the input tables and sheet snapshots, and the jobs' sinks."""

from ledgerlake.sources.sheets import sheet_cells
from ledgerlake.sources.tables import read_table, stream_table
from ledgerlake.sources.versions import read_version, write_version

__all__ = [
    "read_table",
    "read_version",
    "sheet_cells",
    "stream_table",
    "write_version",
]
