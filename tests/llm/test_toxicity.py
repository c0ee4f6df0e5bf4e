"""Toxicity scores use whole texts. All texts here are made up for the tests."""

import random

from pluvio.llm import toxicity


def test_edited_copy_of_a_toxic_example_is_found_by_its_plain_words(spark):
    rng = random.Random(7)
    # No word points to toxic texts: each is in one labelled document only.
    texts = [" ".join("".join(rng.choices("abcdefghij", k=9)) for _ in range(40)) for _ in range(60)]
    docs = [*enumerate(texts), (1000, "edited " + texts[1]), (1001, "edited " + texts[2]), (1002, texts[1] + " " + " ".join("".join(rng.choices("klmnop", k=9)) for _ in range(4000)))]
    labels = spark.createDataFrame([(i, int(i % 6 == 1)) for i in range(60)], "doc_id bigint, toxic int")
    rows = {r.doc_id: r for r in toxicity.score_toxicity(spark.createDataFrame(docs, "doc_id bigint, text string"), labels).collect()}
    assert not rows[1].held_out and not rows[2].held_out
    assert rows[1000].evidence[0] == 1 and rows[1000].score > 0.5
    assert rows[1001].evidence[0] == 2 and rows[1001].score < 0.5
    # The other words of a long text dilute what it shares with an example.
    assert rows[1002].score < 0.5
