"""Test the output of each pipeline stage on synthetic documents, including edge cases."""

from random import Random

import pytest
from pyarrow import parquet

import corpus_pipeline
from tests.builders import make_arrow_table
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENT_SCHEMA,
    documents,
    generate_text,
    with_conflicting_columns,
)

RANDOM = Random(14)
ITEM, CLEAN, OTHER, NAMELESS = (
    generate_text(RANDOM, size) for size in (30, 200, 200, 200)
)
CONTACT_TEMPLATE = generate_text(RANDOM, 200) + " {} ba."

ROWS = {
    "clean": (1, CLEAN),
    "near copy": (2, CLEAN + " Ba ce."),
    "copy without id": (None, CLEAN),
    "without id": (None, NAMELESS),
    "row": (3, OTHER),
    "repeated row": (3, OTHER),
    "quoting": (4, f"{generate_text(RANDOM, 150)} {ITEM}"),
    "personal": (5, CONTACT_TEMPLATE.format("someone@example.com")),
    "null": (6, None),
    "empty": (7, ""),
    "junk": (8, generate_text(RANDOM, 200).replace(" ", "$$$ ")),
    "long": (9, generate_text(RANDOM, 30_000)),
    **{
        f"filler {doc_id}": (doc_id, generate_text(RANDOM, 200))
        for doc_id in range(10, 40)
    },
}

REMOVED_BY_STAGE = {
    "quality": {"null", "empty", "junk"},
    "near_duplicates": {"near copy", "copy without id", "repeated row"},
    "decontamination": {"quoting"},
    "personal_data": set(),
}


def write_data_dir(data_dir, rows):
    benchmark = make_arrow_table([(1, ITEM)], "item_id long, text string")
    parquet.write_table(benchmark, data_dir / "benchmark.parquet")
    parquet.write_table(
        make_arrow_table(rows, DOCUMENT_SCHEMA), data_dir / "documents.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize("name", REMOVED_BY_STAGE)
def test_stage_changes_only_targeted_rows_and_preserves_schema(spark, tmp_path, name):
    input_df = with_conflicting_columns(documents(spark, ROWS.values()))
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, input_df, write_data_dir(tmp_path, [])
    )
    expected = {
        case: row for case, row in ROWS.items() if case not in REMOVED_BY_STAGE[name]
    }
    if name == "personal_data":
        expected["personal"] = (5, CONTACT_TEMPLATE.format("[EMAIL]"))
    extra_values = ["extra"] * len(CONFLICTING_COLUMN_NAMES)
    assert result_df.dtypes == input_df.dtypes
    assert_rows_equal(
        result_df,
        [
            (*row, *extra_values)
            for row in documents(spark, expected.values()).collect()
        ],
    )


def test_packs_documents_that_pass_all_stages(spark, tmp_path, no_broadcasts):
    packed_df = corpus_pipeline.run(spark, write_data_dir(tmp_path, ROWS.values()))
    retained_cases = ROWS.keys() - set().union(*REMOVED_BY_STAGE.values())
    assert_rows_equal(
        packed_df.filter("piece = 0").select("doc_id"),
        [ROWS[case][:1] for case in retained_cases],
    )


def test_empty_input(spark, tmp_path):
    assert_rows_equal(corpus_pipeline.run(spark, write_data_dir(tmp_path, [])), [])
