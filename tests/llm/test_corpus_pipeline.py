"""End-to-end tests for the corpus pipeline. The toxic text and the credential are synthetic test data."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from docktide.llm.byte_bpe import Vocabulary, decode_ids
from docktide.llm.queries import RANK_FILE
from docktide.llm.vocabularies import vocabulary_path
from docktide.storage import materialize
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import replace_random_words, sort_rows, generate_text

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_chars": pa.int64(),
        "score": pa.string(),
    }
)
LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
ITEM_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def write_corpus(output_dir, docs, labels, items):
    for name, schema, rows in (
        ("documents", DOCUMENT_SCHEMA, docs),
        ("labels", LABEL_SCHEMA, labels),
        ("benchmark", ITEM_SCHEMA, items),
    ):
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def test_each_stage_filters_or_redacts_only_targeted_rows(spark, tmp_path):
    clean = [
        *((i, generate_text(i, 120)) for i in range(60)),
        (60, None),
        (61, ""),
        (None, generate_text(62, 30_000)),
    ]
    toxic = [
        (i, f"{generate_text(i, 120)} you utter nincompoop") for i in range(100, 125)
    ]
    duplicates = [
        (200, generate_text(1, 120)),
        (201, replace_random_words(generate_text(2, 120), 1, 1)),
        (3, generate_text(3, 120)),
    ]
    contaminated = [(300, f"{generate_text(300, 80)} {generate_text(301, 40)}")]
    secrets = [(400, "é password=madeup123 end")]
    labels = [(doc_id, int((doc_id, text) in toxic)) for doc_id, text in clean + toxic]
    corpus_dir = write_corpus(
        tmp_path,
        clean + toxic + duplicates + contaminated + secrets,
        labels,
        [(1, generate_text(301, 40))],
    )

    final_rows = [*clean, (400, "é password=[REDACTED] end")]
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    *cleaning_stages, (_, encode) = corpus_pipeline.STAGES
    expected_by_stage = [
        clean + duplicates + contaminated + secrets,
        clean + contaminated + secrets,
        clean + secrets,
        final_rows,
    ]
    for (_, stage), expected in zip(cleaning_stages, expected_by_stage, strict=True):
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        assert docs_df.columns == DOCUMENT_SCHEMA.names and collect_sorted_rows(
            docs_df, "doc_id", "text"
        ) == sort_rows(expected)
    assert docs_df.filter("not n_chars <=> length(text)").isEmpty()
    decoded_df = decode_ids(
        encode(spark, docs_df, corpus_dir), Vocabulary.read(vocabulary_path(RANK_FILE))
    )
    assert collect_sorted_rows(decoded_df, "doc_id", "decoded") == sort_rows(
        (doc_id, (text or "").encode()) for doc_id, text in final_rows
    )


def test_handles_empty_inputs(spark, tmp_path):
    encoded_df = corpus_pipeline.run(spark, write_corpus(tmp_path, [], [], []))
    assert encoded_df.columns == ["doc_id", "n_tokens", "ids"] and encoded_df.isEmpty()
