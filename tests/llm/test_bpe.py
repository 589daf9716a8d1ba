import hashlib
import random
import struct

import pytest

from farelane.llm import bpe, queries
from tests.compare import collect_sorted_rows
from tests.llm.made_up import create_documents_df, generate_text, sha256, read_texts

# Edge cases for pre-tokenization, normalization and special token handling.
FRAGMENTS = [
    *"aZ9.,!'_-<|> \t\n\r\x0b\x00\x1c\x85\xa0\u2003\u200b\u0301\u0338ΣİßÅ語😀",
    *"'s 'LL it's ... <|endoftext|> <|ENDOFTEXT|> <|startoftext|> </w> ΟΔΟΣ Hello".split(),
]


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encode_and_decode_match_reference_tokenizer_for_rare_and_frequent_words(
    spark, name
):
    rng = random.Random(7)
    tokenizer = bpe.load_tokenizer(name)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(600)]
    texts += [None, "", "  ", "x" * 3000, generate_text(rng, 3000)]
    docs = create_documents_df(
        spark, [*enumerate(texts), (0, texts[0]), (None, "no id")]
    )
    encoded_df = bpe.encode(docs, tokenizer, max_broadcast_words=40)
    expected_ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert collect_sorted_rows(bpe.decode(encoded_df, tokenizer)) == [
        (doc_id, token_ids, tokenizer.decode(token_ids, skip_special_tokens=False))
        for doc_id, token_ids in enumerate(expected_ids)
    ]


def test_decode_handles_rows_independently_and_skips_unknown_ids(spark):
    tokenizer = bpe.load_tokenizer(queries.TOKENIZER_FILE)
    hello_id = tokenizer.token_to_id("hello</w>")
    rows = [
        (None, [hello_id]),
        (1, [hello_id, None, -1, 10**6]),
        (1, [hello_id]),
        (2, None),
        (3, []),
    ]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), tokenizer
    )
    assert decoded_df.collect() == [
        (*row, "hello</w>" if row[1] else "") for row in rows
    ]


def test_token_digests_match_reference_tokenizer(spark, sample):
    tokenizer = bpe.load_tokenizer(queries.TOKENIZER_FILE)
    expected = []
    for doc_id, text in sorted(read_texts(sample).items()):
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        ids_digest = hashlib.sha256(
            struct.pack(f"<{len(token_ids)}I", *token_ids)
        ).hexdigest()
        decoded_digest = sha256(tokenizer.decode(token_ids, skip_special_tokens=False))
        expected.append((doc_id, len(token_ids), ids_digest, decoded_digest))
    assert collect_sorted_rows(queries.token_digests(spark, sample)) == expected
