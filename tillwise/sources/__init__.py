"""Readers and writers: declared-schema scans, full and incremental raw loads, plan files."""
