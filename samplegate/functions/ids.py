"""Column expressions for participant, sample and replicate ids."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from samplegate.functions.text import nulls_last_key

type ReplicateOrder = Literal["text", "numeric"]

# Local ids may contain ASCII letters, digits, inner spaces and _ - / ( ) . : =
_LOCAL_ID_PATTERN = r"\A(?! )[A-Za-z0-9 _\-/().:=]*+(?<! )\z"


def has_bad_characters(local_id: str) -> Column:
    """Check whether a study-local sample or participant id has characters the registry rejects; null for null input."""
    return ~F.col(local_id).rlike(_LOCAL_ID_PATTERN)


def has_wrong_prefix(
    global_id: str = "global_sample_id", study: str = "study"
) -> Column:
    """Check whether a global id lacks its study code prefix; null if either input is null."""
    return ~F.startswith(global_id, study)


def extract_study_code(participant_id: str = "participant_id") -> Column:
    return F.substring_index(participant_id, "_", 1)


def to_study_global_id(global_id: str, family: str, study: str) -> Column:
    """Replace the family code in a registered global id with the study code: ``X_1_s1`` -> ``X-A_1_s1`` for ``X-A``."""
    return F.replace(
        global_id, F.concat(family, F.lit("_")), F.concat(study, F.lit("_"))
    )


def parse_replicate_number(replicate: str = "replicate_no") -> Column:
    """Parse the number from a replicate id ``s1`` to ``s99``; null for any other value."""
    return F.regexp_extract(replicate, r"\As([1-9][0-9]?)\z", 1).try_cast("int")


def replicate_sort_key(order: ReplicateOrder = "text") -> Column:
    """Build the sort key for a participant's samples. Text order, the curators' convention, puts ``s9`` after ``s10``."""
    if order not in ("text", "numeric"):
        raise ValueError(f"Unknown replicate order: {order!r}")
    leading_keys = [parse_replicate_number()] if order == "numeric" else []
    return nulls_last_key(*leading_keys, "replicate_no", "global_sample_id")
