"""Readers and writers for tables, uploaded files, JSON documents and scratch data."""
