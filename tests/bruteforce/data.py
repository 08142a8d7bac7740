"""An in-memory copy of a dataset, with each table loaded as a list of dicts."""

from collections import defaultdict

import pyarrow.parquet as pq

from samplegate.sources.tables import SCHEMAS

EXPECTED = {}


def states(function):
    EXPECTED[function.__name__] = function
    return function


class Data:
    def __init__(self, data_dir):
        for name in SCHEMAS:
            setattr(self, name, pq.read_table(f"{data_dir}/{name}.parquet").to_pylist())
        self.families = {row["study"]: row["study_family"] for row in self.studies}
        self.allowed = {
            (row["column_name"], row["allowed_value"]) for row in self.vocabularies
        }
        self.rows_of = group(
            sorted(self.submitted_samples, key=lambda row: row["row_no"]),
            "submission_id",
        )
        self.master_of = group(
            self.master_samples, lambda row: self.family(row["study"])
        )
        self.entries_of = group(self.id_registry, "study")
        self.excluded = {row["line_text"].strip() for row in self.exclusion_lines} - {
            ""
        }
        self.corrections_of = group(self.id_corrections, "global_sample_id")
        self.corrections_of[None] = []

    def family(self, study):
        return self.families.get(study, study)


def group(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row) if callable(key) else row[key]].append(row)
    return groups


def values(rows, column):
    return {row[column] for row in rows}


def select_values(row, columns):
    return tuple(row[column] for column in columns)


def nulls_last_key(value):
    return value is None, value or ""
