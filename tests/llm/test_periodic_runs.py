"""Runs of repeated words against a brute-force search. All texts here are made up for the tests."""

import random

import numpy as np

from pluvio.llm import periodic_runs


def all_runs(words):
    """Every maximal run by comparing words q apart, for each q."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        same = [words[i] == words[i + q] for i in range(len(words) - q)] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            if not equal and start is not None:
                length = i + q - start
                smaller = any(all(words[k] == words[k + r] for k in range(start, start + length - r)) for r in range(1, q))
                if length >= max(6, 4 * q) and not smaller:
                    found.append((start, length, q))
                start = None
    return sorted(found)


def random_words(rng):
    words = []
    for _ in range(rng.randrange(5)):
        passage = [rng.randrange(3) for _ in range(rng.randrange(1, 6))]
        words += (passage * rng.randrange(1, 9))[: rng.randrange(1, 40)]
    return words


def test_runs_equal_brute_force():
    rng = random.Random(1)
    for _ in range(500):
        texts = [random_words(rng) for _ in range(rng.randrange(1, 6))]
        assert periodic_runs.runs_of_texts([np.array(t, np.int64) for t in texts]) == [all_runs(t) for t in texts]


def test_runs_are_found_and_cut_whatever_the_rows(spark):
    loop = "start " + "round and  round\n" * 5 + "end"
    rows = [(1, loop, 0), (1, loop, 0), (2, None, 0), (3, "", 0), (None, "a b", 0), (4, "word " * 50_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, length int")
    found = sorted(map(tuple, periodic_runs.periodic_runs(docs).collect()))
    assert found == [(1, 1, 15, 3), (1, 1, 15, 3), (4, 0, 50_000, 1)]
    texts = {r.doc_id: r.text for r in periodic_runs.collapse_runs(docs).collect()}
    assert texts == {1: "start round and round end", 2: None, 3: "", None: "a b", 4: "word"}
    report = {r.doc_id: r for r in periodic_runs.run_report(docs).collect()}
    assert report[1].exponent_milli == 5000 and report[2].n_runs == 0 and report[2].start is None
    assert periodic_runs.run_report(docs.limit(0)).collect() == []
