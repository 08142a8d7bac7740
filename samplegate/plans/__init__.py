"""Jobs that read inputs, apply operators and persist the output.

Each job takes its paths as arguments, writes a new version to the store at ``out``, and returns that version.
"""
