"""Readers for job inputs: tables, directory trees, workbooks, CSV files, lists and JSON documents."""
