from random import Random

import pytest

import corpus_pipeline
from faultledger.llm.piece_sampling import decode_pieces
from faultledger.sources.datasets import create_small_dataframe
from faultledger.sources.scratch import materialise
from tests.llm.support import make_corpus, normalise_rows, make_edge_case_rows, prose
from tests.support.comparing import assert_same_rows

random = Random(0)
PASSAGE = prose(random, 60)
ITEM = prose(random, 20)
CLEAN_DOCS = [(key, prose(random, 100)) for key in range(60)]
# "grobnitz" is a synthetic placeholder for a toxic word.
TOXIC_DOCS = [
    (key, " grobnitz ".join(prose(random, 15) for _ in range(6)))
    for key in range(100, 130)
]
DUPLICATE_DOCS = [(200, CLEAN_DOCS[0][1]), (201, f"{CLEAN_DOCS[1][1]} end")]
SHARED_PASSAGE_DOCS = [
    (300, f"first:{PASSAGE}."),
    (301, f"second;{PASSAGE}!"),
    (302, PASSAGE[:250]),
]
CONTAMINATED_DOCS = [(400, f"{prose(random, 80)} {ITEM}")]
SHARED_PASSAGE_DOCS[:2] = [
    (key, f"{prose(random, 40)} {text}") for key, text in SHARED_PASSAGE_DOCS[:2]
]
ROWS = [
    *CLEAN_DOCS,
    *TOXIC_DOCS,
    *DUPLICATE_DOCS,
    *SHARED_PASSAGE_DOCS,
    *CONTAMINATED_DOCS,
    *make_edge_case_rows(500),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        {"doc_id": key, "toxic": int(key >= 100)} for key, _ in CLEAN_DOCS + TOXIC_DOCS
    ]
    make_corpus(spark, ROWS).write.parquet(f"{corpus_dir}/documents.parquet")
    create_small_dataframe(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    make_corpus(spark, [(0, ITEM)]).withColumnRenamed(
        "doc_id", "item_id"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, data_dir):
    input_df = make_corpus(spark, ROWS)
    for (_, stage), dropped_rows in zip(
        corpus_pipeline.STAGES,
        [
            [*TOXIC_DOCS, ROWS[-1]],
            DUPLICATE_DOCS,
            SHARED_PASSAGE_DOCS[2:],
            CONTAMINATED_DOCS,
        ],
    ):
        output_df = materialise(stage(spark, input_df, data_dir))
        assert output_df.dtypes == input_df.dtypes
        assert_same_rows(
            input_df.select("doc_id").subtract(output_df.select("doc_id")),
            [row[:1] for row in dropped_rows],
        )
        input_df = output_df


def test_pipeline_output_decodes_to_cleaned_texts(spark, data_dir, vocabulary):
    decoded_df = corpus_pipeline.run(spark, data_dir).select(
        "doc_id", decode_pieces("piece_ids", vocabulary)
    )
    stripped_rows = [
        (key, text.replace(PASSAGE, "")) for key, text in SHARED_PASSAGE_DOCS[:2]
    ]
    assert_same_rows(
        decoded_df,
        [*CLEAN_DOCS, *stripped_rows, *set(normalise_rows(make_edge_case_rows(500)))],
    )


def test_every_stage_handles_empty_input(spark, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, make_corpus(spark, []), data_dir).collect() == []
