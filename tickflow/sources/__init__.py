"""Readers: landed tables, files, JDBC and streams."""
