"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts here are made up for the tests.
"""

import os
import random

import numpy as np
import pytest

from pluvio.llm import byte_bpe, extraction, fingerprints, language, line_dedup, packing, repetition, sharding, simhash, tokens, toxicity

SCHEMA = "doc_id bigint, text string, lang string, shard string, removed_lines int, runs string"


def odd_rows():
    """Nulls, empty and repeated rows, a long text, and columns named like results."""
    texts = ["a b c d e", None, "", " \n\t ", "a b c d e", "Ünï çødé 漢字 🙂 <|endoftext|>", "word " * 30_000]
    rows = [(i, t, None, "x", 1, "y") for i, t in enumerate(texts)]
    return [*rows, rows[0], (None, "null id", None, None, None, None)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


OPERATORS = {
    "shards": lambda d: sharding.assign_shards(d, ["doc_id"], ["a", "b", "c"], 101),
    "packing": packing.pack_documents,
    "repetition": repetition.repetition_rules,
    "simhash": simhash.near_duplicates,
    "bpe": byte_bpe.round_trip,
    "language": language.identify_languages,
    "lines": lambda d: line_dedup.dedup_lines(d, keep=["lang", "shard", "runs"]),
    "toxicity": lambda d: toxicity.score_toxicity(d, d.sparkSession.createDataFrame([], "doc_id bigint, toxic int")),
    "fingerprints": lambda d: fingerprints.compare_texts(d, {"text": "digest"}, {"same": ("text", "text")}, ["doc_id"]),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_of_an_odd_table_has_a_result(odd, name):
    got = [r["doc_id"] for r in OPERATORS[name](odd).collect()]
    expected = [r[0] for r in odd_rows()]
    assert sorted(set(map(str, got))) == sorted(set(map(str, expected)))
    assert name == "packing" or len(got) == len(expected)
    assert OPERATORS[name](odd.limit(0)).collect() == []


def test_shards_are_even_and_stable():
    names = [f"s{i}" for i in range(20)]
    full, fewer = sharding.fill_table(names, 10_007), sharding.fill_table(names[:-1], 10_007)
    sizes = np.bincount(full)
    assert sizes.max() - sizes.min() <= 1
    moved = np.mean([a != b for a, b in zip(full, fewer) if a != 19])
    assert moved < 0.1


def test_packing_is_gapless_whole_and_tight(spark):
    rng = random.Random(1)
    docs = spark.createDataFrame([(i, "the cat sat " * rng.randrange(0, 1500)) for i in range(300)], "doc_id bigint, text string")
    rows = packing.pack_documents(docs).collect()
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 2048
    assert len(filled) <= 1.05 * -(-sum(filled.values()) // 2048) + 1


def test_word_ids_equal_the_tokenizer_on_whole_texts():
    path = packing.default_tokenizer()
    whole = tokens.load_tokenizer(path)
    texts = ["It's 12a, B́c ok… <|startoftext|>", "İstanbul ΣΑΣ x_y a'. À\x85b ª", "T̈ \x1c \x00 z, 't'd"]
    assert tokens.word_encoder(path)([t.encode() for t in texts]) == tokens.id_bytes(whole.encode_batch(texts, add_special_tokens=False))


def test_words_of_a_large_corpus_are_tokenized_once():
    encoder = tokens.WordEncoder(packing.default_tokenizer())
    letters = str.maketrans("0123456789", "abcdefghij")
    texts = [" ".join(map(str, range(at, at + 1_000))).translate(letters).encode() for at in range(0, 450_000, 1_000)]
    first = encoder(texts)
    encoder._plain = None
    assert encoder([t.replace(b" ", b"\n") for t in texts]) == first



def test_repeated_passages_equal_brute_force():
    rng = random.Random(2)
    for _ in range(60):
        words = [rng.randrange(3) for _ in range(rng.randrange(1, 30))]
        expected = []
        for i in range(len(words)):
            lengths = [0]
            for j in range(len(words)):
                size = 0
                while i != j and max(i, j) + size < len(words) and words[i + size] == words[j + size]:
                    size += 1
                lengths.append(size)
            expected.append(max(lengths))
        assert repetition.repeated_lengths(np.array(words), np.full(len(words), len(words))).tolist() == expected


def test_near_duplicate_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_FINGERPRINTS", 20)
    rng = random.Random(3)
    texts = [" ".join(str(rng.randrange(50)) for _ in range(60)) for _ in range(60)]
    texts += [t.replace(" 7 ", " 8 ", 1) for t in texts] + texts[:10]
    rows = simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    bits = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    group = {d: d for d in bits}
    for _ in bits:
        new = {a: min(group[b] for b in bits if (bits[a] ^ bits[b]).bit_count() <= 3) for a in bits}
        if new == group:
            break
        group = new
    assert {r.doc_id: r.component_id for r in rows} == group


def test_byte_bpe_equals_the_rank_library_and_decodes():
    import tiktoken

    path = byte_bpe.default_ranks()
    own = byte_bpe.ByteBpe(path)
    other = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    rng = random.Random(4)
    texts = ["".join(rng.choice(" \n\t　\xa0'sdtAé漢🙂12½,.<|>́ß") for _ in range(20)) for _ in range(2000)]
    for text, ids in zip(texts, own.encode(texts)):
        assert ids.tolist() == other.encode_ordinary(text) and own.decode(ids) == text.encode()
    spans = own.spans("é漢a", own.encode(["é漢a"])[0])
    assert spans["byte_ends"][-1] == 6 and spans["char_starts"][0] == 0 and spans["char_ends"][-1] == 3


def test_later_copies_of_long_passages_go(spark):
    passage = "\n".join(f"line {i} " + "of a shared passage " * 3 for i in range(5))
    docs = [(1, f"first\n{passage}\nend"), (2, f"second\n\n{passage}"), (3, "first\nend")]
    got = {r.doc_id: r.text for r in line_dedup.dedup_lines(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()}
    assert got == {1: docs[0][1], 2: "second\n", 3: docs[2][1]}


def test_pages_lose_everything_but_the_article(spark):
    page = (
        "<html><head><title>t</title><script>var a='</p>'</script></head><body><nav><a href=/>menu</a></nav>"
        "<div class='post-12'><h1>Head &amp; more</h1><p>One <b>two</b><br>three.<p>Four, a longer paragraph of text.</p></div>"
        "<div class='comments'><p>{}</p></div><footer>foot</footer>"
    )
    rows = [(i, "http://a.example/x", page.format("nice " * i)) for i in range(4)] + [(9, None, None)]
    got = {r.page_id: r.text for r in extraction.extract_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    article = "Head & more\n\nOne two three.\n\nFour, a longer paragraph of text."
    assert got == {0: article, 1: article, 2: article, 3: article, 9: ""}


def test_digests_tell_edits_from_other_texts():
    rng = random.Random(5)
    one, two = (" ".join(rng.choice(["ka", "lo", "mi", "ter", "su"]) * rng.randrange(1, 4) for _ in range(400)).encode() for _ in range(2))
    edited = one[:-200] + two[:200]
    near, far = (fingerprints.likeness(fingerprints.digest(one), fingerprints.digest(t)) for t in (edited, two))
    assert near > far and fingerprints.likeness(fingerprints.digest(one), fingerprints.digest(one)) == 1


def test_models_learn_from_labelled_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    named = language.identify_languages(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in named]) > 0.95


def test_held_out_toxic_documents_are_found(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scored = toxicity.score_toxicity(docs, labels).where("held_out").join(labels, "doc_id").collect()
    flagged = {toxic: np.mean([r.predicted for r in scored if r.toxic == toxic]) for toxic in (0, 1)}
    assert flagged[1] >= 0.9 and flagged[0] <= 0.01


def test_nearest_examples_equal_a_full_search():
    rng = np.random.default_rng(6)
    counts = np.where(rng.random((700, 60)) < 0.1, rng.integers(1, 4, (700, 60)), 0)
    counts[:, 0] = 1
    weights, others = rng.random(60) + 1, rng.random(700)
    found = toxicity.TermCounts((counts > 0).sum(1), np.nonzero(counts)[1], counts[counts > 0], others)
    for frequent in (5, 100):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(toxicity, "FREQUENT_TERMS", frequent)
            index = toxicity.ExampleIndex(weights, 0.5, np.arange(700), np.arange(700) % 2, found)
        vectors = np.where(counts > 0, (1 + np.log(np.maximum(counts, 1))) * weights, 0)
        vectors /= np.sqrt((vectors**2).sum(1) + others * 0.25)[:, None]
        full = np.sort(vectors @ vectors.T, 1)[:, ::-1][:, :15]
        assert np.allclose(np.sort(index.cosines(found), 1)[:, ::-1][:, :15], full, atol=1e-5)
