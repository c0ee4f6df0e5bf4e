"""The stages of the corpus pipeline. All texts here are made up for the tests."""

import os
import random

import pytest

import corpus_pipeline
from pluvio.llm import byte_bpe, language, packing, tokens
from pluvio.session import shared_dir

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
STAGES = dict(corpus_pipeline.STAGES)


def prose(seed, lines):
    rng = random.Random(seed)
    return "\n".join(" ".join("".join(rng.choices("aeioulmnrst", k=rng.randrange(3, 8))) for _ in range(12)) for _ in range(lines))


def table(spark, texts):
    return spark.createDataFrame([(i, t, None, "made up", len(t or "")) for i, t in texts], SCHEMA)


def kept(spark, stage, docs):
    return {r.doc_id: r.text for r in STAGES[stage](spark, docs, "").collect()}


def test_quality_rules_drop_short_and_repetitive_texts(spark):
    docs = table(spark, [(1, prose(1, 5)), (2, "too short"), (3, "again and again " * 50), (4, None)])
    assert set(kept(spark, "quality rules", docs)) == {1}


def test_language_stage_keeps_texts_when_nothing_is_labelled(spark):
    docs = table(spark, [(1, prose(1, 5)), (2, "½ ² Ⅷ 12"), (3, None), (4, "")])
    assert set(kept(spark, "language ID", docs)) == {1}
    assert not language.has_letter("½²Ⅷ_1") and language.has_letter("½a") and language.has_letter("字")


def test_dedup_steps_put_no_files_into_shared_storage(spark):
    passage = prose(2, 8)
    docs = table(spark, [(1, passage), (2, f"{passage}\nand a few more words"), (3, passage), (4, prose(4, 8))])
    stored = lambda: {os.path.join(d, f) for d, _, files in os.walk(shared_dir(spark).removeprefix("file:")) for f in files}
    before = stored()
    assert set(kept(spark, "line dedup", docs)) == {1, 4}
    assert set(kept(spark, "SimHash near-dedup", docs)) == {1, 2, 4}
    assert stored() <= before


def test_line_dedup_drops_what_was_mostly_copied(spark):
    passage, own = prose(2, 8), prose(3, 6)
    docs = table(spark, [(1, passage), (2, f"{passage}\nand a few more words"), (3, f"{passage}\n{own}"), (4, None)])
    assert kept(spark, "line dedup", docs) == {1: passage, 3: own, 4: None}


def test_one_of_each_group_of_near_duplicates_stays(spark):
    docs = table(spark, [(1, prose(4, 30)), (1, prose(4, 30)), (2, prose(4, 30)), (3, prose(5, 30)), (None, prose(6, 30))])
    rows = STAGES["SimHash near-dedup"](spark, docs, "").collect()
    assert sorted(r.doc_id or 0 for r in rows) == [0, 1, 3] and rows[0].source == "made up"


@pytest.mark.parametrize("stage", STAGES)
def test_stages_take_an_empty_table(spark, stage):
    assert STAGES[stage](spark, table(spark, [(1, "a")]).limit(0), "").collect() == []


def test_whole_pipeline(spark, tmp_path):
    texts = [(i, prose(i, 10)) for i in range(20)] + [(50, prose(3, 10)), (51, "short"), (52, None)]
    table(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    placed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in placed.collect()} == set(range(20))


def test_sequences_hold_the_ids_of_their_documents(spark):
    docs = table(spark, [(i, prose(i, 40)) for i in range(8)])
    sequences = {r.sequence_id: r.ids for r in packing.packed_sequences(docs).collect()}
    ids = tokens.load_tokenizer(packing.default_tokenizer())
    for r in packing.pack_documents(docs).collect():
        whole = [*ids.encode(prose(r.doc_id, 40), add_special_tokens=False).ids, 0]
        assert sequences[r.sequence_id][r.offset : r.offset + r.length] == whole[r.start : r.start + r.length]


def test_encoded_documents_decode_to_their_texts(spark):
    texts = {1: "Ünï çødé 漢字 🙂", 2: "", 3: prose(1, 3)}
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(table(spark, texts.items())))
    assert {r.doc_id: r.text for r in decoded.collect()} == texts
