"""Stored tables and spreadsheet exports."""

from minileague.sinks.csv import append_csv, spreadsheet_frame, write_csv
from minileague.sinks.store import TableStore

__all__ = ["TableStore", "append_csv", "spreadsheet_frame", "write_csv"]
