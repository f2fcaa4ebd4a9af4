"""Readers and writers for input tables and files, the member store, submissions and reports."""
