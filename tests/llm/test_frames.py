import pytest

from vialflow.llm.frames import document_key, to_fraction


def test_document_key_is_unique_for_distinct_texts_with_null_ids(spark):
    docs_df = spark.range(500_000).selectExpr(
        "bigint(NULL) AS doc_id", "md5(string(id)) AS text"
    )
    assert docs_df.select(document_key()).distinct().count() == 500_000


@pytest.mark.parametrize("threshold", [0, -0.5, 1.01])
def test_rejects_out_of_range_threshold(threshold):
    with pytest.raises(ValueError):
        to_fraction(threshold)
