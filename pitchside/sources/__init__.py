"""Readers and writers for tables, feed files, stored pages, reports, the catalog and relational databases."""
