"""Readers and writers for the shop tables."""

from cartwise.sources.tables import read_table, load_tables
