"""The manifest template schema: column groups and missing-value tokens."""

# Columns that must be populated in every row, in template order.
REQUIRED_COLUMNS = (
    "study",
    "participant_id",
    "clinical_id",
    "global_sample_id",
    "sample_id",
    "study_type",
    "phenotype",
    "study_arm",
    "diagnosis",
    "biological_sex_for_qc",
    "race_for_qc",
    "family_history_for_qc",
    "region_for_qc",
    "manifest_id",
    "replicate_no",
    "genotyping_site",
)

# Ages in years. They are read as strings and must be numeric when present.
AGE_COLUMNS = (
    "age",
    "age_of_onset",
    "age_at_diagnosis",
    "age_at_death",
    "age_at_last_follow_up",
)

# Participant-level rather than visit-level ages, which should be consistent across a participant's samples.
LIFE_EVENT_AGE_COLUMNS = ("age_of_onset", "age_at_diagnosis", "age_at_death")

# Columns that must appear in every header, in template order.
TEMPLATE_COLUMNS = (
    *REQUIRED_COLUMNS,
    "family_index",
    "family_index_relationship",
    "sample_type",
    "dna_volume",
    "dna_conc",
    "r260_280",
    "plate_name",
    "plate_position",
    "race",
    "sex",
    *AGE_COLUMNS,
    "family_history_pd",
    "family_history_other",
    "family_history_details",
    "region_text",
    "remarks",
    "alternative_id1",
    "alternative_id2",
    "phenotype_for_qc",
    "filename",
)

# All columns allowed in a header: the template columns plus one optional column.
MANIFEST_COLUMNS = (*TEMPLATE_COLUMNS, "modality")

# Columns from older sheets. They are allowed in historical data and rejected in new submissions.
LEGACY_COLUMNS = (
    "legacy_pheno",
    "legacy_family_id",
    "alternative_id3",
    "alternative_id4",
    "gdpr_flag",
)

MASTER_COLUMNS = (*MANIFEST_COLUMNS, *LEGACY_COLUMNS)

# Columns that should be consistent across a participant's samples.
TRAIT_COLUMNS = (
    "study_type",
    "phenotype",
    "biological_sex_for_qc",
    "race_for_qc",
    "family_history_for_qc",
    "region_for_qc",
)

# Columns with a controlled vocabulary.
CODED_COLUMNS = (*TRAIT_COLUMNS, "manifest_id", "replicate_no")

# Maps a coded column to the column holding the study's original free-text value.
RAW_COLUMN_BY_CODED = {
    "biological_sex_for_qc": "sex",
    "race_for_qc": "race",
    "family_history_for_qc": "family_history_pd",
    "region_for_qc": "region_text",
}

# Columns of an ID registry entry.
ENTRY_COLUMNS = ("study", "sample_id", "global_sample_id", "clinical_id")

# Strings treated as null when they make up an entire cell of a CSV file or workbook.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
