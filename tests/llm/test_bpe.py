"""Test BPE encoding, decoding and token counts against the ``tokenizers`` library."""

import hashlib
import json
import math
import os
import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from phoneshelf import llm
from phoneshelf.llm import bpe
from phoneshelf.llm.kernels.fragments import BPECodec
from phoneshelf.llm.lengths import (
    compute_length_histogram,
    compute_length_quantiles,
    compute_truncated_totals,
)
from tests.llm import corpus
from tests.support import collect_rows, read_table_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "a b",
    "It's   WE'LL don't 'Tis!'s 12,345.6\n\n  end ",
    "ΟΔΟΣ İstanbul ǅ ẞ é ́a 한국어 한 中文。😀️",
    "a   b   c　  d\x85  e\x1c f\x00g​ h",
    "<|endoftext|>a<|startoftext|> <|ENDOFTEXT|> !<|endoftext|>! </w> x</w>",
    "a" * 47 + " " + "a" * 48 + " " + "a" * 49 + " " + "=" * 1_001 + " " + "ha" * 4_000,
    "".join(random.Random(0).choices("etaoinshrdlu", k=20_000)),
    corpus.make_text(0, "cc", 3_000),
]


def load_tokenizers(name: str) -> tuple[BPECodec, Tokenizer]:
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    return bpe.load_codec(path), Tokenizer.from_file(path)


@pytest.fixture(scope="module", params=[bpe.DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def both(request):
    return load_tokenizers(request.param)


@pytest.fixture(scope="module")
def default():
    return load_tokenizers(bpe.DEFAULT_TOKENIZER)


def reference_round_trip(
    reference: Tokenizer, text: str | None
) -> tuple[list[int], str]:
    ids = reference.encode(text or "", add_special_tokens=False).ids
    return ids, reference.decode(ids, skip_special_tokens=False)


def assert_matches_reference(tokenizer_pair, texts):
    codec, reference = tokenizer_pair
    ids = codec.encode(pa.array(texts, pa.string()))
    results = zip(ids.to_pylist(), codec.decode(ids).to_pylist(), strict=True)
    for text, result in zip(texts, results, strict=True):
        assert result == reference_round_trip(reference, text), text


def test_edge_cases_match_reference_batched_and_individually(both):
    assert_matches_reference(both, EDGE_CASE_TEXTS)
    for text in EDGE_CASE_TEXTS:
        assert_matches_reference(both, [text])


def test_first_two_unicode_planes_match_reference(both):
    chars = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    chunks = [chars[start : start + 512] for start in range(0, len(chars), 512)]
    assert_matches_reference(
        both, ["".join(f"a{char}  1{char}. " for char in chunk) for chunk in chunks]
    )


def test_letters_within_and_at_end_of_plain_words_match_reference(both):
    letters = filter(str.isalpha, map(chr, range(0x2000)))
    assert_matches_reference(
        both, [f"{char} {char}A{char} B{char}, {char}c.\n{char}" for char in letters]
    )


def test_invalid_utf8_is_not_treated_as_plain_words(both):
    codec, reference = both
    # Synthetic invalid UTF-8: truncated sequences, a lone continuation byte and an overlong encoding.
    texts = [b"caf\xc3 au", b"a \xa9b, c", b" \xc1\x81bc.", b"ab\xe1\xba"]
    expected = [
        reference_round_trip(reference, text.decode(errors="replace"))[0]
        for text in texts
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == expected


def test_plain_words_skip_per_word_splitter_calls(default, monkeypatch):
    codec, _ = default
    calls, split_words = [], codec.splitter.words
    monkeypatch.setattr(
        codec.splitter, "words", lambda chunk: calls.append(chunk) or split_words(chunk)
    )
    assert_matches_reference(default, [corpus.make_text(0, "aa", 200)])
    assert calls == ["."]


EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \n 'sAé1.,?Яİ", "the", "ll", "̈", "<|endoftext|>"]
)


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.text() | st.lists(EDGE_CASE_FRAGMENTS).map("".join), min_size=1))
def test_arbitrary_texts_match_reference(both, texts):
    assert_matches_reference(both, texts)


def test_no_token_spans_a_forced_boundary():
    codec, reference = load_tokenizers("byte_bpe_50k.json")
    text = "".join(random.Random(1).choices("qzxjkQZXJvw", k=2_000))
    boundaries = codec.forced_boundaries(np.frombuffer(text.encode(), np.uint8))
    assert len(boundaries) > 500
    assert set(boundaries) <= {start for start, _ in reference.encode(text).offsets}


def test_rejects_unsupported_normalizer(default):
    config = json.loads(default[1].to_str()) | {"normalizer": {"type": "NFKD"}}
    with pytest.raises(ValueError, match="not supported"):
        BPECodec(json.dumps(config))


def test_rejects_multi_word_special_token(default):
    tokenizer = Tokenizer.from_str(default[1].to_str())
    tokenizer.add_special_tokens(["<|role:user|>"])
    with pytest.raises(ValueError, match="not supported"):
        BPECodec(tokenizer.to_str())


def test_byte_level_round_trip_is_lossless(spark):
    codec, _ = load_tokenizers("byte_bpe_50k.json")
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    encoded = bpe.encode(
        corpus.with_colliding_columns(corpus.documents(spark, rows)), codec
    )
    decoded = bpe.decode(encoded, codec)
    corpus.assert_extra_columns_preserved(decoded, {"token_ids"})
    pairs = collect_rows(decoded.select("text", "decoded_text"))
    assert len(pairs) == len(rows) and all(
        (text or "") == decoded_text for text, decoded_text in pairs
    )


def test_decode_handles_null_empty_and_invalid_ids(spark, both):
    codec, reference = both
    id_lists = [None, [], [None, 400, -5, 9_999_999, 500], [127, 400]]
    decoded = bpe.decode(
        spark.createDataFrame(zip(id_lists), "token_ids array<int>"), codec
    )
    expected = ["", "", reference.decode([400, 500]), reference.decode([127, 400])]
    assert [row.decoded_text for row in decoded.collect()] == expected


def test_digests_match_reference_for_samples_and_edge_cases(
    spark, data_dir, tmp_path, default
):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    rows += [(-1 - index, text) for index, text in enumerate(EDGE_CASE_TEXTS)]
    input_dir = corpus.write_table(tmp_path, "documents", corpus.to_arrow_table(rows))

    def expected_row(doc_id, text):
        ids, decoded_text = reference_round_trip(default[1], text)
        parts = struct.pack(f"<{len(ids)}I", *ids), decoded_text.encode()
        return doc_id, len(ids), *(hashlib.sha256(part).hexdigest() for part in parts)

    assert sorted(collect_rows(llm.token_digests(spark, input_dir))) == sorted(
        expected_row(*r) for r in rows
    )


def test_chunked_batch_preserves_row_order(spark, default):
    rows = [(doc_id, "word " * (900_000 + doc_id)) for doc_id in range(5)]
    token_counts = bpe.count_tokens(corpus.documents(spark, rows, 1), default[0])
    assert sorted(collect_rows(token_counts.select("doc_id", "n_tokens"))) == [
        (doc_id, 900_000 + doc_id) for doc_id in range(5)
    ]


def test_histogram_quantiles_and_truncated_totals_match_reference(
    spark, small_dir, tmp_path, default
):
    texts = [
        row["text"] for row in read_table_rows(small_dir, "documents")
    ] + EDGE_CASE_TEXTS * 2
    input_dir = corpus.write_table(
        tmp_path, "documents", corpus.to_arrow_table([(1, t) for t in texts])
    )
    lengths = np.sort(
        [len(reference_round_trip(default[1], text)[0]) for text in texts]
    )
    histogram = llm.token_lengths(spark, input_dir)

    def expected_row(n):
        tail_lengths = lengths[lengths >= n]
        totals = (
            len(lengths),
            lengths.sum(),
            np.mean(lengths <= n),
            np.minimum(lengths, n).sum(),
        )
        return n, np.sum(lengths == n), len(tail_lengths), tail_lengths.sum(), *totals

    assert sorted(collect_rows(histogram)) == [
        expected_row(n) for n in np.unique(lengths)
    ]
    limits = [0, 1, int(lengths[100]), 512, 4_096, 10**9]
    assert sorted(collect_rows(compute_truncated_totals(histogram, limits))) == sorted(
        (limit, np.sum(lengths > limit), np.minimum(lengths, limit).sum())
        for limit in limits
    )
    quantiles = [0.0, 0.1, 0.5, 0.99, 1.0]
    assert sorted(collect_rows(compute_length_quantiles(histogram, quantiles))) == [
        (q, lengths[max(math.ceil(q * len(lengths)) - 1, 0)]) for q in quantiles
    ]


def test_handles_empty_tables_and_extra_columns(spark, default):
    empty_df = corpus.documents(spark, [])
    assert bpe.round_trip(empty_df, default[0]).count() == 0
    assert (
        compute_truncated_totals(
            compute_length_histogram(empty_df, default[0]), [8]
        ).count()
        == 0
    )
    colliding_df = corpus.with_colliding_columns(
        corpus.documents(spark, [(None, "a b")])
    )
    assert collect_rows(compute_length_histogram(colliding_df, default[0])) == [
        (2, 1, 1, 2, 1, 2, 1.0, 2)
    ]
