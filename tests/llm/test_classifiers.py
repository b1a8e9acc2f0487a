import zlib
from random import Random

import numpy as np
import pytest

from faultledger.llm import queries
from faultledger.llm.quality import (
    STATISTICS,
    FourierFeatures,
    document_statistics,
    fit_quality,
    fit_isotonic_curve,
    score_quality,
)
from faultledger.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from faultledger.sources.datasets import create_small_dataframe
from tests.llm.support import make_corpus, normalise_rows, make_edge_case_rows, prose
from tests.support.comparing import assert_same_rows, collect_rows

# Synthetic placeholders for toxic words.
TOXIC_WORDS = ("grobnitz", "zwackle", "fumbix")


def make_labels(spark, pairs):
    rows = [
        {"doc_id": doc_id, "toxic": label, "quality": label} for doc_id, label in pairs
    ]
    return create_small_dataframe(spark, rows, "doc_id long, toxic int, quality int")


def rude(random, words):
    return " ".join(
        f"{prose(random, 10)} {random.choice(TOXIC_WORDS)}" for _ in range(words // 10)
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    random = Random(0)
    rows = [(key, (rude if key % 4 == 0 else prose)(random, 60)) for key in range(200)]
    edge_case_labels = [(None, 1), (1, None), (2, 7), (3, 0), (9999, 1)]
    labels = make_labels(
        spark, [*((key, int(key % 4 == 0)) for key in range(220)), *edge_case_labels]
    )
    return fit_toxicity(make_corpus(spark, [*rows, *make_edge_case_rows(201)]), labels)


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [
        (queries.quality_scores, "quality", 3, 1),
        (queries.toxicity_scores, "toxic", 5, 0),
    ],
)
def test_held_out_accuracy_meets_thresholds(
    spark, medium_dir, query, label, folds, fold
):
    scores = query(spark, medium_dir).toArrow().to_pandas()
    assert len(scores) == queries.read_table(spark, medium_dir, "documents").count()
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % key) % folds == fold for key in scores.doc_id
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.5)).all()
    )
    test_set = scores[scores.held_out].merge(
        queries.read_table(spark, medium_dir, "labels").toArrow().to_pandas()
    )
    is_correct = test_set.predicted == test_set[label]
    assert is_correct.mean() >= 0.95
    assert is_correct.groupby(test_set[label]).mean().mean() >= 0.8


@pytest.mark.parametrize(
    ("query", "folds", "fold"),
    [(queries.quality_scores, 3, 1), (queries.toxicity_scores, 5, 0)],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, small_dir, tmp_path, query, folds, fold
):
    queries.read_table(spark, small_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flip_expr = f"int(crc32(string(doc_id)) % {folds} = {fold})"
    labels = queries.read_table(spark, small_dir, "labels")
    flipped_df = labels.selectExpr(
        "doc_id", f"quality ^ {flip_expr} as quality", f"toxic ^ {flip_expr} as toxic"
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert_same_rows(query(spark, str(tmp_path)), query(spark, small_dir))


def test_detects_toxicity_in_unseen_word_forms_and_at_end_of_long_text(
    spark, toxicity_model
):
    random = Random(1)
    clean_rows = [
        *make_edge_case_rows(10),
        (1, prose(random, 60)),
        (2, prose(random, 50_000)),
    ]
    toxic_rows = [
        (3, rude(random, 60).upper()),
        (4, "zwackles and fumbixed grobnitzes"),
    ]
    toxic_rows.append((5, clean_rows[-1][1] + rude(random, 3000)))
    filtered_df = drop_toxic(
        make_corpus(spark, [*clean_rows, *toxic_rows]), toxicity_model
    )
    assert_same_rows(
        filtered_df,
        make_corpus(spark, [row for row in clean_rows if row[0] is not None]),
    )


def test_toxicity_score_is_independent_of_partitioning(spark, toxicity_model):
    rows = [(1, "grob"), (2, "nitz"), (3, ""), (4, "zwackle"), (5, None)]
    single_partition_df, multi_partition_df = (
        score_toxicity(make_corpus(spark, rows, n), toxicity_model) for n in (1, 16)
    )
    assert_same_rows(single_partition_df, multi_partition_df)


def test_fit_toxicity_respects_max_training_rows(spark):
    documents = spark.range(1000).selectExpr(
        "id as doc_id", "concat('alike ', id) as text", "0 as toxic"
    )
    assert fit_toxicity(
        documents, documents, max_training_rows=9
    ).intercept == pytest.approx(np.log(0.5 / 10))


def test_training_sample_deduplicates_texts_using_majority_label(spark):
    rows = [
        *((key, "alike") for key in range(500)),
        (500, "one"),
        (500, "one"),
        (500, "two"),
        (501, "three"),
    ]
    labels = make_labels(
        spark, [(key, int(key == 0 or key >= 500)) for key in range(502)]
    )
    model = fit_toxicity(make_corpus(spark, rows), labels, max_training_rows=4)
    assert model.intercept == pytest.approx(np.log(3.5 / 2))


@pytest.mark.parametrize("copies_label", [0, 1])
def test_detects_held_out_toxicity_when_a_third_of_training_rows_are_duplicates(
    spark, copies_label
):
    random = Random(2)
    duplicate_text = prose(random, 6000) + f" {TOXIC_WORDS[0]}" * 600 * copies_label
    rows = [(key, (rude if key % 4 == 0 else prose)(random, 60)) for key in range(400)]
    labels = [
        *((key, int(key % 4 == 0)) for key in range(200)),
        *((key, copies_label) for key in range(400, 500)),
    ]
    model = fit_toxicity(
        make_corpus(
            spark, [*rows, *((key, duplicate_text) for key in range(400, 500))]
        ),
        make_labels(spark, labels),
    )
    flagged_df = score_toxicity(make_corpus(spark, rows[200:]), model).where(
        "predicted = 1"
    )
    assert_same_rows(
        flagged_df.select("doc_id"), [(key,) for key in range(200, 400, 4)]
    )


def test_learns_rare_toxic_word_among_many_more_frequent_predictive_ngrams(spark):
    random = Random(3)
    # Synthetic data: a long passage of random letters shared by many distinct toxic texts.
    shared_passage = "".join(random.choices("bcfghjqwxyz", k=5000))
    toxic_texts = [
        *(f"{prose(random, 60)} {shared_passage}" for _ in range(60)),
        *(rude(random, 60) for _ in range(30)),
    ]
    rows = list(enumerate([*toxic_texts, *(prose(random, 60) for _ in range(900))]))
    model = fit_toxicity(
        make_corpus(spark, rows),
        make_labels(spark, [(key, int(key < len(toxic_texts))) for key, _ in rows]),
    )
    unseen_rows = [(1, prose(random, 60)), (2, rude(random, 60))]
    assert_same_rows(
        drop_toxic(make_corpus(spark, unseen_rows), model),
        make_corpus(spark, unseen_rows[:1]),
    )
    assert len(model.slots) > 13_000


@pytest.mark.parametrize("labelled", [[], [0], [1]])
def test_empty_or_single_class_labels_give_constant_predictions(spark, labelled):
    rows = make_edge_case_rows(0)
    documents = make_corpus(spark, rows)
    labels = make_labels(
        spark, [(key, label) for key in range(5) for label in labelled]
    )
    quality_df = score_quality(documents, labels)
    toxicity_df = score_toxicity(documents, fit_toxicity(documents, labels))
    assert collect_rows(quality_df.select("score")) == [
        (float(*labelled or [0.5]),)
    ] * len(normalise_rows(rows))
    assert collect_rows(toxicity_df.select("predicted")) == [(sum(labelled),)] * len(
        normalise_rows(rows)
    )


def test_empty_input_returns_no_rows(spark):
    documents = make_corpus(spark, [])
    labels = make_labels(spark, [(1, 1)])
    assert score_quality(documents, labels).collect() == []
    assert score_toxicity(documents, fit_toxicity(documents, labels)).collect() == []


def test_document_statistics_for_short_null_and_long_texts(spark):
    rows = [(1, "Ab ab ab\n12#é."), (2, None), (3, "x " * 1_000_000)]
    stats_by_id = dict(document_statistics(make_corpus(spark, rows, 1)).collect())
    fractions = [count / 15 for count in (5, 1, 2, 2, 1, 1, 2, 1)]
    assert stats_by_id[1] == pytest.approx(
        [*fractions, np.log(5), np.log(4), 3 / 4, 2 / 4, 3 / 4, 3 / 4]
    )
    assert stats_by_id[2] == [0] * len(STATISTICS)
    assert stats_by_id[3][STATISTICS.index("log_words")] == pytest.approx(
        np.log(1_000_001)
    )


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 3.0])
    features = FourierFeatures.draw(bandwidths, 20_000, seed=0)(points)[:, :-1]
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.03


def test_distributed_ridge_fit_matches_direct_solve_on_nonlinear_boundary(spark):
    points = np.pad(
        np.random.default_rng(0).normal(size=(3000, 2)),
        ((0, 0), (0, len(STATISTICS) - 2)),
    )
    labels = (np.linalg.norm(points, axis=1) < 1.2).astype(int)
    rows = [
        {"doc_id": key, "statistics": point}
        for key, point in enumerate(points.tolist())
    ]
    statistics = create_small_dataframe(
        spark, rows, "doc_id long, statistics array<double>"
    ).repartition(7)
    model = fit_quality(
        statistics,
        make_labels(spark, enumerate(labels[:2000].tolist())),
        bandwidth=1.0,
        penalty=0.1,
    )
    features = model.features(points[:2000])
    expected_weights = np.linalg.solve(
        features.T @ features + 0.1 * np.eye(features.shape[1]),
        features.T @ labels[:2000],
    )
    assert model.weights == pytest.approx(expected_weights, abs=1e-8)
    predicted = np.array(
        collect_rows(model.score(statistics).orderBy("doc_id").select("predicted"))
    ).ravel()
    assert (predicted == labels)[2000:].mean() > 0.95


def test_isotonic_regression_pools_violators_by_weight():
    _, curve = fit_isotonic_curve(
        [(0, 0.0, 5), (1, 0.8, 1), (2, 0.6, 1), (3, 0.1, 2), (4, 1.0, 1)]
    )
    assert curve == pytest.approx([0.0, 0.4, 0.4, 0.4, 1.0])
