"""Readers for tables, upload folders, zip archives and workbooks."""
