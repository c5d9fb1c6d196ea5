"""Readers and writers: stored tables, landed raw records and landed response pages."""
