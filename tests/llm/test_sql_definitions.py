"""Check that corpus jobs match their SQL definitions exactly. The edge-case rows are synthetic."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from docktide.llm import queries, queries_sql
from docktide.llm.frames import BATCH_BYTES_SETTING
from tests.helpers import assert_same_rows, run_sql, settings
from tests.llm.corpus import replace_random_words, make_edge_case_rows, generate_text

QUERY_SQL_PAIRS = [
    (queries.near_duplicate_documents, queries_sql.NEAR_DUPLICATE_DOCUMENTS),
    (queries.near_duplicate_embeddings, queries_sql.NEAR_DUPLICATE_EMBEDDINGS),
    (queries.warc_round_trip, queries_sql.WARC_ROUND_TRIP),
]


@pytest.fixture(scope="module")
def corpus_dir(data_dir, tmp_path_factory):
    """Write the sample tables plus edge-case rows and near-duplicate chains, and return the directory."""
    doc_rows = [
        *make_edge_case_rows(),
        *(
            (-step, replace_random_words(generate_text(1, 200), 1, 3 * step))
            for step in range(1, 6)
        ),
    ]
    chained_embeddings = [
        (-step, [math.cos(step / 4), math.sin(step / 4)], 1)
        for step in (1, 2, 2, 3, 4, 9)
    ]
    invalid_embeddings = [
        (-20, vector, 1)
        for vector in (
            None,
            [],
            [0.0, 0.0],
            [1.0, None],
            [math.nan, 1.0],
            [math.inf, 1.0],
        )
    ]
    extra_rows_by_table = {
        "documents": doc_rows,
        "embeddings": [
            *chained_embeddings,
            *invalid_embeddings * 2,
            (None, [1.0, 0.1], 1),
            (-30, [1.0, 0.1], None),
        ],
        "pages": [
            (page_id, None, text)
            for doc_id, text in doc_rows
            for page_id in (doc_id, 7)
        ],
    }
    output_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in extra_rows_by_table.items():
        sample = pq.read_table(f"{data_dir}/{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            [dict(zip(sample.column_names, row)) for row in rows], sample.schema
        )
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_query_matches_sql_on_sample_tables_with_edge_cases(
    spark, corpus_dir, query, sql
):
    """Use a batch size small enough that a task receives each tile in multiple batches."""
    with settings(spark, {BATCH_BYTES_SETTING: "4k"}):
        assert_same_rows(query(spark, corpus_dir), run_sql(corpus_dir, sql))
