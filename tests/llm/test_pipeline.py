"""Test the corpus pipeline stages on the stored documents and synthetic edge cases."""

from collections import Counter

import pytest

import corpus_pipeline
from gaugeworks.llm.pieces import decode_pieces
from gaugeworks.llm.vocabulary import load_vocabulary
from gaugeworks.sources.scratch import materialize_to_parquet
from tests.llm.corpus import generate_text, read_stored_rows

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
COLLIDING_COLUMNS = [
    "row",
    "toxicity",
    "rank",
    "kept_bytes",
    "size",
    "copies",
    "copy",
    "samples",
]
PASSAGE = generate_text(1, 60)
LONG = generate_text(2, 50_000)
INJECTED_DOCUMENTS = {
    2001: LONG,
    2002: LONG,
    2003: LONG + " more",
    2004: f"{generate_text(3, 200)}<{PASSAGE}>",
    2005: f"{generate_text(4, 200)}[{PASSAGE}]",
    2006: "you stupid worthless idiot, pathetic moron",
    2007: None,
    2008: "",
    None: generate_text(5, 100),
}


def get_pipeline_outputs(spark, rows, corpus_dir):
    schema = ", ".join([CORPUS_SCHEMA, *(f"{name} int" for name in COLLIDING_COLUMNS)])
    dfs = [
        spark.createDataFrame(
            [(*row, *range(len(COLLIDING_COLUMNS))) for row in rows], schema
        )
    ]
    for name, stage in corpus_pipeline.STAGES:
        dfs.append(materialize_to_parquet(stage(spark, dfs[-1], corpus_dir), name))
    assert all(df.dtypes == dfs[0].dtypes for df in dfs[:-1])
    return dfs[1:]


@pytest.fixture(scope="module")
def stages(spark, corpus_dir):
    rows = [tuple(doc.values()) for doc in read_stored_rows(corpus_dir, "documents")]
    injected_rows = [
        (doc_id, text, None, None, None) for doc_id, text in INJECTED_DOCUMENTS.items()
    ]
    return get_pipeline_outputs(
        spark, rows + injected_rows + injected_rows[3:4], corpus_dir
    )


def collect_injected_documents(df):
    rows = df.filter("doc_id > 2000 OR doc_id IS NULL").orderBy("doc_id").collect()
    return [(row.doc_id, row.text) for row in rows]


def test_applies_each_filter_and_preserves_clean_documents(stages):
    expected_ids = [None, 2001, 2002, 2003, 2004, 2004, 2005, 2007, 2008]
    assert collect_injected_documents(stages[0]) == [
        (doc_id, INJECTED_DOCUMENTS[doc_id]) for doc_id in expected_ids
    ]
    expected_texts = {
        doc_id: INJECTED_DOCUMENTS[doc_id] for doc_id in (None, 2001, 2004, 2005, 2007)
    }
    assert collect_injected_documents(stages[1]) == list(expected_texts.items())
    expected_texts[2005] = expected_texts[2005].replace(PASSAGE, "")
    assert collect_injected_documents(stages[2]) == list(expected_texts.items())
    assert stages[2].filter("n_chars != length(text)").isEmpty()
    assert stages[3].select(*COLLIDING_COLUMNS).distinct().collect() == [
        tuple(range(len(COLLIDING_COLUMNS)))
    ]


def test_each_document_copy_gets_distinct_segmentation(stages):
    copy_counts = Counter((row.doc_id, row.text or "") for row in stages[3].collect())
    assert (
        set(copy_counts.values()) == {1, 2, 3} and len(copy_counts) < stages[2].count()
    )
    encoded_df = stages[4]
    decoded_df = encoded_df.select(
        "doc_id", decode_pieces(encoded_df.piece_ids, load_vocabulary())
    )
    assert Counter(map(tuple, decoded_df.collect())) == copy_counts
    long_docs_df = encoded_df.filter("n_pieces > 5").select("doc_id", "piece_ids")
    assert long_docs_df.distinct().count() == long_docs_df.count()


def test_empty_input_returns_no_rows(spark, tmp_path):
    spark.createDataFrame([], CORPUS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
