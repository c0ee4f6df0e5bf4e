"""Round trips of formatted conversations. All conversations and attachments here are made up for the tests."""

import random
from collections import defaultdict

from pluvio.llm import chat_format

PARTS = "array<struct<kind string, text string, ref string, width int, height int, seconds double, pages int>>"


def test_turns_and_loss_are_read_back(spark):
    rng = random.Random(1)
    pieces = ["<", "|", "\\", "s>", "/", "[", "INST]", "<|end|>", "</s>", "<|turn|>", "a", "\n", "ß🙂", "$1"]
    rows = [(c, t, rng.choice(["user", "assistant", "<|text|>", None]), "".join(rng.choices(pieces, k=rng.randrange(9)))) for c in range(60) for t in range(5)]
    turns = spark.createDataFrame([*rows, (None, None, None, None)], "conv_id bigint, turn bigint, role string, text string")
    formatted = chat_format.format_conversations(turns.withColumn("parts", chat_format.text_parts("text")))
    texts = formatted.withColumn("formatted", chat_format.formatted_text())
    got = texts.withColumn("turns", chat_format.read_turns(texts["formatted"])).collect()
    expected = defaultdict(list)
    for c, _, role, text in rows:
        expected[c].append((role or "", text))
    expected[None].append(("", ""))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in got} == expected
    for r in got:
        assert "[INST]" not in r.formatted and "</s>" not in r.formatted
        assert len([s for s in r.segments if s.loss]) == sum(role == "assistant" for role, _ in expected[r.conv_id])


def test_attachments_become_ordered_placeholders(spark):
    def part(kind, text=None, ref=None, width=None, height=None, seconds=None, pages=None):
        return kind, text, ref, width, height, seconds, pages

    first = [part("text", "<"), part("text", "|end|> see "), part("image", ref="a.png", width=29, height=14), part("audio", ref="b.wav", seconds=1.5)]
    second = [part("document", ref="c.pdf", pages=2), part("video", ref="d.mp4"), part("image", ref=None), part(None, "end")]
    turns = spark.createDataFrame([(1, 0, "user", first), (1, 1, "user", second), (1, 2, "user", None)], f"conv_id bigint, turn bigint, role string, parts {PARTS}")
    row = chat_format.format_conversations(turns).withColumn("formatted", chat_format.formatted_text()).first()
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 3), ("audio", "b.wav", 38), ("document", "c.pdf", 2048), ("video", "d.mp4", 1), ("image", None, 1)]
    assert row.expanded_tokens == 3 + 38 + 2048 + 2
    places = [row.formatted.index(p) for p in ("<|image|>", "<|audio|>", "<|document|>", "<|attachment|>")]
    assert places == sorted(places)
    read = spark.createDataFrame([(row.formatted,)], "formatted string").select(chat_format.read_turns("formatted").alias("turns")).first().turns
    assert read[0].text == "<|end|> see <|image|><|audio|>" and read[1].text.endswith("<|image|>end") and read[2].text == ""
