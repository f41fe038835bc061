import pytest

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text[, lang[, source]]) rows, with a column that operators must ignore."""

    def build(rows):
        filled = [(*row, *("en", "a")[len(row) - 2 :])[:4] + (len(row[1] or ""),) for row in rows]
        table = spark.createDataFrame(filled, DOCUMENT)
        return table.selectExpr("*", "'clash' AS size", "'clash' AS digest", "'clash' AS words", "'clash' AS copies")

    return build
