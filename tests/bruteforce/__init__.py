"""Brute-force reference implementations of the jobs in plain Python, one manifest or request at a time.

A function decorated with ``@states`` produces the expected rows for the query of the same name.
"""

from tests.bruteforce import analysis, files, manifests, registry
from tests.bruteforce.data import EXPECTED, Data

__all__ = ["EXPECTED", "Data", "analysis", "files", "manifests", "registry"]
