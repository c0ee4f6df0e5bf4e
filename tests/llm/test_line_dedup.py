"""Removal of passages against a brute-force version. All texts here are made up for the tests."""

import random

from pluvio.llm import line_dedup


def dedup(spark, docs, min_words=50):
    rows = line_dedup.dedup_lines(spark.createDataFrame(docs, "doc_id bigint, text string"), min_words).collect()
    return sorted((r.doc_id, r.text) for r in rows)


def test_long_passage_goes_from_a_repeated_row(spark):
    passage = "\n".join(f"line {i} " + "of a shared passage " * 3 for i in range(5))
    docs = [(1, f"first\n{passage}\nend"), (2, f"second\n{passage}")]
    assert dedup(spark, docs * 2) == [docs[0], docs[0], (2, "second"), (2, "second")]


def test_first_copy_survives_in_a_text_that_repeats_one_line(spark):
    line = "ten words of one line that is there many times"
    docs = [(1, "\n".join([line] * 10)), (2, "\n".join([line] * 5))]
    assert dedup(spark, docs) == [(1, "\n".join([line] * 5)), (2, "")]


def expected_texts(docs, min_words):
    """Later copies deleted, with every shortest run of at least ``min_words`` words looked up in all texts."""
    runs = {}
    for doc, text in docs:
        lines = text.split("\n")
        sizes = [len(line.split()) for line in lines]
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                total = sum(sizes[start:end])
                if total >= min_words and (total - sizes[start] < min_words or total - sizes[end - 1] < min_words):
                    runs.setdefault(tuple(lines[start:end]), []).append((doc, start))
    gone = set()
    for run, places in runs.items():
        doc, first = min(places)
        gone |= {(d, line) for d, start in places if d != doc or start >= first + len(run) for line in range(start, start + len(run))}
    return [(doc, "\n".join(line for i, line in enumerate(text.split("\n")) if (doc, i) not in gone)) for doc, text in docs]


def test_random_lines_equal_brute_force_and_no_line_is_lost(spark):
    rng = random.Random(1)
    lines = ["one", "two words", "now three words", "and here are four"]
    docs = []
    for group in range(12):
        # Lines of different groups have no text in common.
        own = [f"{line}{group}" for line in lines]
        docs += [(10 * group + i, "\n".join(rng.choices(own, k=rng.randrange(1, 16)))) for i in range(4)]
    got = dedup(spark, docs, 7)
    assert got == expected_texts(docs, 7)
    assert {line for _, text in docs for line in text.split("\n")} == {line for _, text in got for line in text.split("\n")} - {""}
