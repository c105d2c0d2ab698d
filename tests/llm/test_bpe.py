"""Test BPE encoding and decoding against the reference tokenizer applied to full texts."""

import random

import pytest
from tokenizers import Tokenizer, decoders, pre_tokenizers

from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import row_multiset, create_df
from tidelake.llm.bpe import MAX_BROADCAST_WORDS, decode, encode
from tidelake.llm.queries import WORD_TOKENIZER, get_tokenizer_path

BYTE_TOKENIZER = "byte_bpe_50k.json"

# Fragments that hit edge cases in normalisation, pre-tokenization or special token handling.
TEXT_FRAGMENTS = [
    *"aZéÿßİΣJ'sdt1².,-$?!<|>  \t\n\x0b\x1c\x85 ​　̸́̌क़가😀",
    *("'ll", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>"),
]


@pytest.fixture(scope="module")
def file() -> str:
    return get_tokenizer_path(WORD_TOKENIZER)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
@pytest.mark.parametrize("broadcast_words", [0, 200, MAX_BROADCAST_WORDS])
def test_encode_and_decode_match_reference_tokenizer(spark, name, broadcast_words):
    tokenizer_path = get_tokenizer_path(name)
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    rows = EDGE_CASE_ROWS + [
        (100 + i, "".join(rng.choices(TEXT_FRAGMENTS, k=40))) for i in range(400)
    ]

    actual = decode(
        encode(documents(spark, rows), tokenizer_path, broadcast_words), tokenizer_path
    ).collect()

    expected = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append(
            (doc_id, tuple(ids), tokenizer.decode(ids, skip_special_tokens=False))
        )
    assert row_multiset(
        [(row.doc_id, tuple(row.ids), row.decoded) for row in actual]
    ) == row_multiset(expected)


def test_decode_skips_unknown_ids(spark, file):
    rows = [(1, None), (2, []), (3, [-1, None, 0, 10**6, 1])]

    decoded_df = decode(create_df(spark, rows, "doc_id INT, ids ARRAY<INT>"), file)

    assert row_multiset(decoded_df.drop("ids")) == row_multiset(
        [(1, ""), (2, ""), (3, '! "')]
    )


def test_encode_ignores_truncation_and_padding_config(spark, file, tmp_path):
    tokenizer = Tokenizer.from_file(file)
    text = "antidisestablishmentarianism, a"
    expected = tokenizer.encode(text).ids
    tokenizer.enable_truncation(2)
    tokenizer.enable_padding(length=2)
    tokenizer.save(fixed_length_path := str(tmp_path / "limited.json"))

    assert (
        encode(documents(spark, [(1, text)]), fixed_length_path).first().ids == expected
    )


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, [(1, None), (2, "")]], ids=["odd rows", "no text"]
)
def test_byte_level_round_trip_is_lossless(spark, rows):
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)

    decoded_df = decode(encode(documents(spark, rows), tokenizer_path), tokenizer_path)

    assert row_multiset(decoded_df.drop("ids")) == row_multiset(
        [(doc_id, text or "") for doc_id, text in rows]
    )


def test_invalid_utf8_replacement_matches_reference_tokenizer(spark):
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    rng = random.Random(0)
    # Random sequences of single-byte tokens are rarely valid UTF-8.
    rows = [(doc_id, rng.choices(range(256), k=30)) for doc_id in range(500)]

    decoded_df = decode(
        create_df(spark, rows, "doc_id INT, ids ARRAY<INT>"), tokenizer_path
    )

    expected_texts = Tokenizer.from_file(tokenizer_path).decode_batch(
        [ids for _, ids in rows]
    )
    assert row_multiset(decoded_df.drop("ids")) == row_multiset(
        list(enumerate(expected_texts))
    )


def test_rejects_tokenizers_incompatible_with_lookup_tables(spark, tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.decoder = decoders.Metaspace()
    tokenizer.save(tokenizer_path := str(tmp_path / "prefixed.json"))

    with pytest.raises(ValueError, match="each word on its own"):
        encode(documents(spark, []), tokenizer_path)
    with pytest.raises(ValueError, match="not byte-level"):
        decode(create_df(spark, [], "doc_id INT, ids ARRAY<INT>"), tokenizer_path)


def test_empty_input_returns_no_tokens(spark, file):
    assert decode(encode(documents(spark, []), file), file).isEmpty()
