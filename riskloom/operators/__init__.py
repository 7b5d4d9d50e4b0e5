"""Generic, table-agnostic DataFrame operators and fitted stages."""
