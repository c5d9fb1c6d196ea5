"""Preparation of training text: quality, licences, duplicates, secrets, pages, languages, mixing."""
