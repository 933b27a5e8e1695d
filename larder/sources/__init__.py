"""Readers and writers at the edges of the datamart."""

from larder.sources.files import read_table, read_tsv_dump
from larder.sources.sinks import append_rows, replace_table, truncate_reload

__all__ = ["read_table", "read_tsv_dump", "append_rows", "replace_table", "truncate_reload"]
