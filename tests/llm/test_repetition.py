"""Limits on repeated passages. All texts here are made up for the tests."""

from pluvio.llm import repetition


def test_long_clean_text_may_repeat_a_paragraph():
    words = [f"w{i}" for i in range(20_000)]
    long, short = (" ".join(words[:n] + words[:100]).encode() for n in (20_000, 1_000))
    assert repetition.measure_texts([long, short])["kept"].tolist() == [True, False]
