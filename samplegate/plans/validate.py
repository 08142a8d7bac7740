"""Base validation jobs for submissions, published files, the master sheet, or a single manifest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplegate.functions.text import string_array
from samplegate.operators.differences import diff_against_workbooks
from samplegate.operators.history import filter_manifest_files
from samplegate.operators.rules import (
    MANIFEST_GROUP_RULES,
    MASTER_GROUP_RULES,
    highest_priority_error,
)
from samplegate.operators.submission_checks import summarize_arm_phenotypes
from samplegate.operators.validation import (
    union_findings,
    collect_manifest_findings,
    compute_manifest_verdicts,
    collect_master_findings,
    rows_in_error,
)
from samplegate.operators.vocabulary import Vocabulary
from samplegate.runtime.scratch import dropping_intermediates, materialize
from samplegate.sinks.store import VersionedStore, Version
from samplegate.sources.csv_manifests import read_csv_headers, read_csv_rows
from samplegate.sources.folders import list_tree
from samplegate.sources.workbooks import read_workbooks
from samplegate.template import MANIFEST_COLUMNS

_MAX_EXAMPLES_IN_MESSAGE = 10


class ManifestError(ValueError):
    """Raised when a manifest violates ``rule``. ``findings`` holds the manifest's findings for all rules."""

    def __init__(self, rule: str, findings: DataFrame):
        violations = (
            findings.where(F.col("rule_name") == rule)
            .select("column_name", "bad_value")
            .distinct()
        )
        examples = violations.orderBy(*violations.columns).take(
            _MAX_EXAMPLES_IN_MESSAGE
        )
        descriptions = (
            name if value is None else f"{name}={value!r}" for name, value in examples
        )
        super().__init__(f"{rule}: {', '.join(descriptions)}")
        self.rule = rule
        self.findings = findings


@dropping_intermediates()
def validate_submissions(
    submissions: DataFrame,
    rows: DataFrame,
    vocabularies: DataFrame,
    out: str,
    bucket: str | None = None,
) -> Version:
    """Validate every submission; an invalid submission does not block the others.

    Writes ``findings`` (partitioned by severity), ``verdicts``, and the ``arm_summary`` of valid submissions.
    If the upload ``bucket`` is given, also writes the ``edits`` made since each workbook was timestamped and
    adds an ``edited_copy`` warning for modified submissions. Validation always runs on the working copy.
    """
    spark = rows.sparkSession
    all_findings = collect_manifest_findings(
        submissions, rows, Vocabulary(vocabularies)
    )
    with VersionedStore(spark, out).new_version() as version:
        if bucket is not None:
            objects = list_tree(spark, bucket).where("n_bytes IS NOT NULL")
            workbooks = read_workbooks(
                objects.join(submissions, F.expr("path = object_path"), "left_semi"),
                bucket,
            )
            edited = version.save(
                "edits", diff_against_workbooks(submissions, rows, workbooks)
            ).where("is_modified")
            warning_exprs = (
                "'edited_copy' AS rule_name",
                "greatest(n_only_original, n_only_working) AS n_rows",
            )
            all_findings = union_findings(
                [all_findings, edited.selectExpr("submission_id", *warning_exprs)]
            )
        findings = version.save("findings", all_findings, ["severity"])
        verdicts = compute_manifest_verdicts(submissions, rows, findings)
        valid_rows = rows.join(
            verdicts.where("verdict = 'ok'"), "submission_id", "left_semi"
        )
        version.save_all(
            verdicts=verdicts, arm_summary=summarize_arm_phenotypes(valid_rows)
        )
    return version


@dropping_intermediates()
def validate_published(
    published_root: str, vocabularies: DataFrame, out: str
) -> Version:
    """Revalidate every published manifest, for example after a rule change or a manual edit.

    Writes the same tables as ``validate_submissions``, using each file's path as its ``submission_id``.
    """
    files = filter_manifest_files(list_tree(vocabularies.sparkSession, published_root))
    headers, rows = (
        materialize(
            read(files, published_root).withColumnRenamed("path", "submission_id")
        )
        for read in (read_csv_headers, read_csv_rows)
    )
    return validate_submissions(headers, rows, vocabularies, out)


@dropping_intermediates()
def validate_master(master: DataFrame, vocabularies: DataFrame, out: str) -> Version:
    """Validate the master sheet, which may contain multiple studies.

    Writes ``findings`` (partitioned by severity) and ``rows_in_error`` per study and rule.
    """
    vocabulary = Vocabulary(vocabularies)
    with VersionedStore(master.sparkSession, out).new_version() as version:
        findings = version.save(
            "findings", collect_master_findings(master, vocabulary), ["severity"]
        )
        version.save("rows_in_error", rows_in_error(master, findings, vocabulary))
    return version


def require_valid_manifest(
    manifest: DataFrame, vocabularies: DataFrame, *, is_master: bool = False
) -> DataFrame:
    """Validate a single manifest, using its column names as the header, and return its warnings.

    Raises ``ManifestError`` for the highest-priority rule it violates. ``is_master`` allows multiple studies.
    """
    id_expr = "0 AS submission_id"
    submission = manifest.sparkSession.range(1).select(
        F.expr(id_expr), string_array(manifest.columns).alias("header_names")
    )
    cast_exprs = (
        f"CAST({name if name in manifest.columns else 'NULL'} AS string) AS {name}"
        for name in MANIFEST_COLUMNS
    )
    rules = MASTER_GROUP_RULES if is_master else MANIFEST_GROUP_RULES
    rows = manifest.selectExpr(id_expr, *cast_exprs)
    findings = materialize(
        collect_manifest_findings(
            submission, rows, Vocabulary(vocabularies), rules
        ).drop("submission_id")
    )
    if rule := findings.agg(highest_priority_error()).first()[0]:
        raise ManifestError(rule, findings)
    return findings
