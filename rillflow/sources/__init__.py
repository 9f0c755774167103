"""Readers: tables, literal rows, text folders, JDBC databases and message topics."""
