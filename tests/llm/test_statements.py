import duckdb
import pytest

from tamiz.llm import jobs, statements
from tests.llm.support import EDGE_CASE_TEXTS, make_documents
from tests.support import assert_same_table


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.near_duplicate_documents, statements.NEAR_DUPLICATE_GROUPS_SQL),
        (jobs.repeated_phrases, statements.WORDS_OUTSIDE_REPEATED_PHRASES_SQL),
    ],
    ids=["near_duplicate_documents", "repeated_phrases"],
)
def test_job_matches_reference_sql_on_sample_with_edge_cases(
    spark, sample, tmp_path, job, statement
):
    edge_case_df = make_documents(
        spark, list(enumerate(EDGE_CASE_TEXTS * 2, 10**6))
    ).select("doc_id", "text")
    edge_case_df.union(
        jobs.read_table(spark, sample).select("doc_id", "text")
    ).write.parquet(f"{tmp_path}/documents.parquet")
    with duckdb.connect() as conn:
        conn.read_parquet(f"{tmp_path}/documents.parquet/*.parquet").create_view(
            "documents"
        )
        assert_same_table(
            job(spark, str(tmp_path)), conn.sql(statement).to_arrow_table()
        )
