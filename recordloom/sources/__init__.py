"""Readers for tables, folders and topics, and writers for job output."""
