"""Turn raw documents into packed training sequences in five stages (see ``samplegate.llm.stages``)."""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from samplegate.llm import stages
from samplegate.llm.packing import assemble_sequences
from samplegate.runtime.scratch import dropping_intermediates
from samplegate.session import build_session

STAGES = [
    ("toxicity", stages.drop_toxic_documents),
    ("line_dedup", stages.drop_repeated_lines),
    ("minhash_near_dedup", stages.drop_near_duplicate_documents),
    ("substring_dedup", stages.drop_repeated_passages),
    ("sequence_packing", stages.pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments with their token ids."""
    return stages.run_stages(spark, sf_dir, STAGES)


@dropping_intermediates()
def main() -> None:
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="new Parquet folder for the training sequences")
    options = parser.parse_args()
    assemble_sequences(run(build_session(), options.tables)).write.parquet(options.out)


if __name__ == "__main__":
    main()
