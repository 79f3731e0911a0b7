"""Test encoding and decoding against the tokenizers library."""

import os
import random
import re
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest

from fieldgauge.llm import queries
from fieldgauge.llm.bpe import PLAIN_CHARACTERS, Vocabulary
from fieldgauge.llm.lexicon import Lexicon, compile_lexicon
from fieldgauge.llm.tokenization import (
    Encoder,
    compile_encoder,
    decode_documents,
    encode_documents,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    load_sample_texts,
)

# Synthetic normalization edge cases: special tokens, final sigma, dotted I, combining accents.
TOKENIZER_EDGE_CASES = [
    "a<|endoftext|>B <|ENDOFTEXT|> <|startoftext|><|endoftext|≯",
    "ΟΔΟΣ İstanbul é ́x ǅ ẞ K 한 x\x85y z\x00",
    "It's I'LL 's'd ''t 12.5% ½ ² 日本語のテキスト" + "語" * 100,
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa " + "!" * 65 + " " + "thequickbrownfox" * 50,
]


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_sample_corpus_matches_reference(spark, tables, tokenizer):
    expected = {}
    for doc_id, text in load_sample_texts(tables["sf0.01"]).items():
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(token_ids, skip_special_tokens=False)
        expected[doc_id] = (
            doc_id,
            len(token_ids),
            digest(" ".join(map(str, token_ids))),
            digest(decoded),
        )
    assert collect_by_id(queries.token_digests(spark, tables["sf0.01"])) == expected


def test_random_plain_and_unicode_texts_match_reference(vocabulary, tokenizer):
    rng = random.Random(0)
    all_chars = "".join(
        chr(codepoint)
        for codepoint in range(0x20000)
        if not 0xD800 <= codepoint < 0xE000
    )
    plain_chars = re.findall(f"[{PLAIN_CHARACTERS}]", all_chars)
    texts = [f"a{char}{char}.{char}1" for char in plain_chars]
    for alphabet in (
        plain_chars + [" "] * 99,
        all_chars + " a'" * 20_000,
        "ab 'stlrevmd1.",
    ):
        texts += ["".join(rng.choices(alphabet, k=200)) for _ in range(200)]
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert Encoder(vocabulary).encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("lexicon_words", [0, 5, 1000])
def test_edge_cases_match_reference_for_any_lexicon_size(
    spark, vocabulary, tokenizer, lexicon_words
):
    texts = dict(enumerate([*EDGE_CASE_TEXTS, *TOKENIZER_EDGE_CASES]))
    docs_df = create_documents_df(spark, texts)
    encoded_df = encode_documents(
        docs_df, compile_encoder(docs_df, vocabulary, lexicon_words)
    )
    for doc_id, row in collect_by_id(decode_documents(encoded_df, vocabulary)).items():
        assert (
            row.ids
            == tokenizer.encode(texts.pop(doc_id) or "", add_special_tokens=False).ids
        )
        assert row.decoded == tokenizer.decode(row.ids, skip_special_tokens=False)
    assert not texts


def test_lexicon_shares_suffixes_and_matches_only_known_words(tmp_path):
    stems = {"walk": 1, "talk": 2}
    suffixes = {"": [], "ed": [7], "ing": [8, 9]}
    entries = {
        stem + suffix: [stems[stem], *suffixes[suffix]]
        for stem in stems
        for suffix in suffixes
    }
    path = tmp_path / "words.fst"
    path.write_bytes(
        compile_lexicon(
            (word.encode(), token_ids) for word, token_ids in entries.items()
        )
    )
    lexicon = Lexicon(str(path))

    # Arcs: w, t; a, l, k; end-of-word, e, i; d; n, g; and one end-of-word shared by both suffixes.
    assert lexicon.arcs == 12
    is_known, token_ids = lexicon.look_up(
        pa.array([*entries, "", "wal", "walks", "talkeding", "é"])
    )
    assert is_known.tolist() == [True] * 6 + [False] * 5
    assert token_ids.to_pylist() == [*entries.values(), *[[]] * 5]


def test_handles_duplicate_and_null_ids_column_conflicts_and_empty_input(
    spark, vocabulary, tokenizer
):
    docs_df = spark.createDataFrame(
        [(1, "a", "x"), (1, "a", "x"), (None, "a", "x")],
        "doc_id long, text string, ids string",
    )
    token_ids = tokenizer.encode("a").ids
    encoder = compile_encoder(docs_df.limit(0), vocabulary)
    assert encode_documents(docs_df, encoder).collect() == [
        (1, token_ids),
        (1, token_ids),
        (None, token_ids),
    ]
    assert encode_documents(docs_df.limit(0), encoder, decode=True).collect() == []

    invalid_df = spark.createDataFrame(
        [(None,), ([None, -1, 10**6, *token_ids],)], "ids array<int>"
    )
    assert [
        row.decoded for row in decode_documents(invalid_df, vocabulary).collect()
    ] == ["", "a</w>"]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word-end marks"):
        Vocabulary(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
