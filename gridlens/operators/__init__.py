"""Reusable building blocks: validation, typing, de-duplication, names, runs, browsing."""
