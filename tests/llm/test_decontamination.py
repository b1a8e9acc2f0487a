from random import Random

import numpy as np
import pytest

from faultledger.llm import decontamination, queries
from faultledger.llm.decontamination import (
    MatchRule,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import make_corpus, normalise_rows, make_edge_case_rows, prose
from tests.support.comparing import assert_same_rows, collect_rows


def make_benchmark(spark, rows):
    return make_corpus(spark, rows).withColumnRenamed("doc_id", "item_id")


def min_edit_distance(passage, text):
    """Return the minimum edit distance between the passage and any substring of the text, using the full DP table."""
    code_points = np.array([ord(character) for character in text])
    positions = np.arange(len(text) + 1)
    costs = np.zeros(len(positions), int)
    for row, passage_char in enumerate(passage, 1):
        costs = np.append(
            row,
            np.minimum(costs[1:] + 1, costs[:-1] + (code_points != ord(passage_char))),
        )
        costs = np.minimum.accumulate(costs - positions) + positions
    return int(costs.min())


def brute_force_contamination(rows, items, rule):
    for doc_id, text in set(normalise_rows(rows)):
        for item_id, item in set(items):
            passages = rule.passages(item or "")
            edits = [
                min_edit_distance(passage, " ".join(text.lower().split()))
                for passage in passages
            ]
            if match_edits := [
                count
                for count, passage in zip(edits, passages)
                if count <= rule.budget(len(passage))
            ]:
                yield doc_id, item_id, len(match_edits), len(passages), min(match_edits)


def add_typos(random, text, num_edits):
    """Apply random character deletions, insertions or substitutions, either all of one type or mixed."""
    edit_ops = random.choice(
        [[(1, "")], [(0, "q")], [(1, "q")], [(1, ""), (0, "q"), (1, "q")]]
    )
    for _ in range(num_edits):
        pos, (num_deleted, inserted) = random.randrange(len(text)), random.choice(
            edit_ops
        )
        text = text[:pos] + inserted + text[pos + num_deleted :]
    return text


@pytest.mark.parametrize(
    "rule", [MatchRule(), MatchRule(30, 0.2, 4), MatchRule(50, 0.0, 8)]
)
def test_contamination_matches_brute_force_alignment(spark, monkeypatch, rule):
    monkeypatch.setattr(decontamination, "_SCANNED_AT_ONCE", 700)
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 200)
    random = Random(0)
    items = [
        *enumerate(prose(random, num_words) for num_words in (3, 6, 11, 25)),
        (None, prose(random, 8)),
        (7, "ab" * 30),
    ]
    texts = [
        prose(random, random.choice([0, 9]))
        + add_typos(random, item, num_edits)
        + prose(random, random.choice([0, 9]))
        for _, item in items
        for num_edits in range(13)
    ]
    item_variants = [
        items[2][1][:35],
        items[2][1][35:],
        items[2][1].upper().replace(" ", " \n"),
    ]
    rows, items = [*enumerate([*texts, *item_variants]), *make_edge_case_rows(500)], [
        *items,
        items[0],
        (8, None),
        (9, ""),
        (10, "x"),
    ]
    matches_df = find_contamination(
        make_corpus(spark, rows, 1), make_benchmark(spark, items), rule, block_bytes=250
    )
    assert_same_rows(matches_df, brute_force_contamination(rows, items, rule))


def test_drops_long_document_ending_in_excerpt_and_keeps_clean_rows(spark):
    random = Random(1)
    item = prose(random, 100)
    clean_rows = [(1, prose(random, 100_000)), *make_edge_case_rows(10)[:-1]]
    documents = make_corpus(spark, [*clean_rows, (2, clean_rows[0][1] + item[203:323])])
    assert_same_rows(
        drop_contaminated(documents, make_benchmark(spark, [(0, item)])),
        make_corpus(spark, clean_rows),
    )


@pytest.mark.parametrize(("length", "edits"), [(71, None), (72, 8), (80, 0), (102, 0)])
def test_excerpt_detection_is_independent_of_start_offset(spark, length, edits):
    # Synthetic data: a benchmark item of random letters.
    item = "".join(Random(3).choices("abcdefghijklmnop", k=300))
    rows = [
        (start, f"{'#' * 20}{item[start : start + length]}{'#' * 20}")
        for start in range(301 - length)
    ]
    matches_df = find_contamination(
        make_corpus(spark, rows, 1), make_benchmark(spark, [(0, item)])
    )
    overlaps = {
        start: [min(pos + 80, start + length) - max(pos, start) for pos in range(221)]
        for start, _ in rows
    }
    expected = [
        (start, 0, sum(overlap >= 72 for overlap in overlaps[start]), 221, edits)
        for start, _ in rows
    ]
    assert sorted(collect_rows(matches_df)) == ([] if edits is None else expected)


def test_empty_inputs_return_no_rows(spark):
    rows = [(1, prose(Random(2), 20))]
    assert (
        find_contamination(
            make_corpus(spark, []), make_benchmark(spark, rows)
        ).collect()
        == []
    )
    assert (
        find_contamination(
            make_corpus(spark, rows), make_benchmark(spark, [])
        ).collect()
        == []
    )
    assert (
        find_contamination(
            make_corpus(spark, [(1, None)]), make_benchmark(spark, rows)
        ).collect()
        == []
    )


def test_rejects_rule_that_does_not_guarantee_a_shared_qgram():
    with pytest.raises(ValueError, match="error_rate"):
        MatchRule(error_rate=0.2, q=8)


def test_query_finds_every_verbatim_item(spark, medium_dir):
    documents, items = (
        collect_rows(queries.read_table(spark, medium_dir, name))
        for name in ("documents", "benchmark")
    )
    verbatim_pairs = {
        (doc[0], item[0])
        for doc in documents
        for item in items
        if item[1].lower() in doc[1].lower()
    }
    matches_df = queries.benchmark_leaks(spark, medium_dir).filter(
        "matched_passages = item_passages and fewest_edits = 0"
    )
    assert verbatim_pairs and verbatim_pairs == set(
        collect_rows(matches_df.select("doc_id", "item_id"))
    )
