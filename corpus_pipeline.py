"""Pipeline that turns raw documents into packed training sequences.

Each stage's output is checkpointed to shared storage and read back, so the next stage sees exactly
the rows that were written, and executor loss never triggers recomputation of an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession

from reeltally.llm import stages
from reeltally.llm.tables import read_documents
from reeltally.scratch import save_step

STAGES = [
    ("quality", stages.drop_low_quality),
    ("near_duplicates", stages.drop_near_duplicates),
    ("decontamination", stages.drop_contaminated),
    ("personal_data", stages.mask_personal_data),
    ("packing", stages.pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed output."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = save_step(stage(spark, docs, sf_dir))
    return docs
