"""Readers and writers: operational tables, order messages, warehouse."""
