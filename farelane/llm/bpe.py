"""Byte-pair encoding and decoding through joins with word and vocabulary lookup tables.

Spark splits the texts into words, and each distinct word is tokenized once. A bounded number of
short, frequent words is broadcast, which keeps the hot keys out of the shuffle. Only the remaining
words go through a shuffle join. The two sets of token ids are then merged by position.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders, models

from farelane.llm.batches import (
    Batches,
    to_utf8_bytes,
    sizes_to_offsets,
    iter_text_chunks,
    rebatch_by_group,
)
from farelane.llm.tables import (
    select_texts_with_unique_ids,
    find_count_threshold,
    store,
    temporary_tables,
)
from farelane.llm.words import extract_matches
from farelane.scratch import materialize

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_WORD_TABLE_SCHEMA = "word string, count long, ids array<int>"
_MAX_BROADCAST_WORD_BYTES = 32
_KEYS_PER_ROW = 16
# Placeholder token id for a word that is not in the broadcast table.
_RARE_WORD_SENTINEL = -1


def load_tokenizer(name: str, directory: str | None = None) -> Tokenizer:
    """Load a BPE tokenizer from a `tokenizers` file, with truncation and padding disabled.

    It must have an end-of-word suffix and no decoder, or be byte-level. `directory` defaults to
    the `TOKENIZER_DIR` environment variable and only needs to exist where the job is submitted.
    """
    directory = directory or os.environ[TOKENIZER_DIR_ENV_VAR]
    tokenizer = Tokenizer.from_file(os.path.join(directory, name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not isinstance(tokenizer.model, models.BPE):
        raise ValueError(f"{name} is not a BPE tokenizer.")
    uses_word_suffix = tokenizer.model.end_of_word_suffix and tokenizer.decoder is None
    if not uses_word_suffix and not _is_byte_level(tokenizer):
        raise ValueError(f"{name} neither marks word ends nor is byte-level.")
    return tokenizer


def build_word_table(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each distinct `word` in the texts with its `count` and token `ids`."""
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_words(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_chunks(batches, "word"):
            words = [
                word.decode(errors="replace") for word in to_utf8_bytes(batch["word"])
            ]
            tokens = broadcast_tokenizer.value.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(tokens.word_ids, np.arange(len(words) + 1))
            ids = pa.ListArray.from_arrays(offsets, pa.array(tokens.ids, pa.int32()))
            yield batch.append_column("ids", ids)

    word_counts = (
        docs.select(F.explode(_split_words(tokenizer)).alias("word"))
        .groupBy("word")
        .count()
    )
    return word_counts.mapInArrow(encode_words, _WORD_TABLE_SCHEMA)


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    packed: bool = False,
    max_broadcast_words: int = 500_000,
) -> DataFrame:
    """Return each `doc_id` with the token `ids` of its full text, without adding special tokens.

    If `packed` is set, a `packed` column also holds the ids as little-endian 32-bit integers. Null
    and empty texts yield no ids. Document ids are made unique by `deduplicate_by_key`, other
    columns are ignored, and empty input returns no rows. `max_broadcast_words` does not affect the
    result.
    """
    texts = select_texts_with_unique_ids(docs)
    words = _split_words(tokenizer)
    with temporary_tables() as store_temp:
        word_table = store_temp(build_word_table(texts, tokenizer))
        is_frequent = F.col("count") >= find_count_threshold(
            word_table, max_broadcast_words
        )
        is_frequent &= F.octet_length("word") <= _MAX_BROADCAST_WORD_BYTES
        frequent_words = store(word_table.filter(is_frequent).drop("count"))
        rare_entry = F.struct(
            "position", F.array_prepend("ids", _RARE_WORD_SENTINEL).alias("ids")
        )
        rare_ids = store(
            texts.select("doc_id", F.posexplode(words).alias("position", "word"))
            .join(F.broadcast(frequent_words), "word", "anti")
            .join(word_table.filter(~is_frequent), "word")
            .groupBy("doc_id")
            .agg(
                F.flatten(F.sort_array(F.collect_list(rare_entry))["ids"]).alias("rare")
            )
        )
    doc_words = texts.join(rare_ids, "doc_id", "left").select(
        "doc_id", "rare", words.alias("keys")
    )
    chunks, column_pairs = _join_array_elements(doc_words, frequent_words)
    id_arrays = (
        F.nvl2(word, F.coalesce(ids, F.lit([_RARE_WORD_SENTINEL])), F.array())
        for word, ids in column_pairs
    )
    schema = "doc_id long, ids array<int>" + (", packed binary" if packed else "")
    chunks = chunks.select("head", F.concat(*id_arrays).alias("ids"))
    return chunks.mapInArrow(partial(_assemble_ids, packed=packed), schema)


def build_vocab_table(spark: SparkSession, tokenizer: Tokenizer) -> DataFrame:
    """Build a lookup table from each token `id` to its `piece` of text, as UTF-8 bytes."""
    vocab = tokenizer.get_vocab(with_added_tokens=False)
    if _is_byte_level(tokenizer):
        latin1_table = _build_byte_alphabet()
        pieces = {
            token_id: token.translate(latin1_table).encode("latin1")
            for token, token_id in vocab.items()
        }
    else:
        pieces = {token_id: token.encode() for token, token_id in vocab.items()}
    pieces |= {
        token_id: str(token).encode()
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    ids = pa.array(list(pieces), pa.int32())
    return materialize(
        spark.createDataFrame(pa.table({"id": ids, "piece": list(pieces.values())}))
    )


def decode(
    encoded: DataFrame, tokenizer: Tokenizer, keep: Sequence[str] = ("doc_id", "ids")
) -> DataFrame:
    """Return the `keep` columns and the `text` decoded from `ids`, including special tokens.

    Each row is decoded independently, regardless of `doc_id`. Null ids, unknown ids and null
    arrays produce no text. The broadcast size is bounded by the vocabulary size.
    """
    separator = "" if _is_byte_level(tokenizer) else " "

    def assemble_texts(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch, bounds in rebatch_by_group(batches, _find_head_rows):
            fragments = batch["text"]
            valid_offsets = sizes_to_offsets(
                fragments.is_valid().to_numpy(zero_copy_only=False)
            )[bounds]
            fragments = pa.ListArray.from_arrays(valid_offsets, fragments.drop_null())
            heads = pa.RecordBatch.from_struct_array(batch["head"].drop_null())
            yield heads.append_column(
                "text", pc.binary_join(fragments, separator.encode())
            )

    doc_tokens = encoded.select(*keep, F.col("ids").cast("array<int>").alias("keys"))
    chunks, column_pairs = _join_array_elements(
        doc_tokens, build_vocab_table(encoded.sparkSession, tokenizer)
    )
    # A fragment may end inside a multi-byte character, so pass fragments to Arrow as binary.
    fragment = F.concat_ws(
        separator, *(piece.cast("string") for _, piece in column_pairs)
    )
    return (
        chunks.select(
            "head", F.nullif(fragment, F.lit("")).cast("binary").alias("text")
        )
        .mapInArrow(
            assemble_texts, f"{encoded.select(*keep).schema.toDDL()}, text binary"
        )
        .withColumn("text", F.make_valid_utf8(F.col("text").cast("string")))
    )


def _join_array_elements(
    df: DataFrame, lookup: DataFrame
) -> tuple[DataFrame, list[tuple[Column, Column]]]:
    """Broadcast-join each element of the `keys` array to a small (key, value) lookup table.

    Passing a row to Python costs far more than a join, so each output row holds a chunk of keys.
    Returns the chunks and their (key, value) column pairs, in order. There is no shuffle, so an
    array's chunks stay contiguous. The first one carries the other input columns in `head`.
    """
    last_index = F.greatest(F.lit(0), F.size("keys") - 1)
    chunks = df.withColumn(
        "start", F.explode(F.sequence(F.lit(0), last_index, F.lit(_KEYS_PER_ROW)))
    )
    column_names = [(f"key{n}", f"value{n}") for n in range(_KEYS_PER_ROW)]
    chunks = chunks.select(
        F.when(F.col("start") == 0, F.struct(*df.drop("keys").columns)).alias("head"),
        *(
            F.get("keys", F.col("start") + n).alias(key)
            for n, (key, _) in enumerate(column_names)
        ),
    )
    for key, value in column_names:
        chunks = chunks.join(F.broadcast(lookup.toDF(key, value)), key, "left")
    return chunks, [(F.col(key), F.col(value)) for key, value in column_names]


def _find_head_rows(batch: pa.RecordBatch) -> np.ndarray:
    return np.flatnonzero(batch["head"].is_valid().to_numpy(zero_copy_only=False))


def _is_byte_level(tokenizer: Tokenizer) -> bool:
    return isinstance(tokenizer.decoder, decoders.ByteLevel)


def _split_words(tokenizer: Tokenizer) -> Column:
    """Split `text` only at boundaries that no token can span, regardless of normalisation.

    Splits occur at whitespace, and between an ASCII letter and punctuation that does not appear in
    any added token.
    """
    reserved_chars = "".join(map(str, tokenizer.get_added_tokens_decoder().values()))
    punctuation = "".join(
        f"\\{char}" for char in string.punctuation if char not in reserved_chars
    )
    if _is_byte_level(tokenizer):
        return extract_matches(
            "text", rf"(?U)\s*+(?:[A-Za-z]++(?=[{punctuation}])|\S+)|\s+"
        )
    # Whitespace yields no tokens here, so mark boundaries with spaces, the fastest to split on.
    single_line = F.replace("text", F.lit("\n"), F.lit(" "))
    return F.split(
        F.regexp_replace(single_line, f"[{punctuation}](?<=[A-Za-z].)", " $0"), " "
    )


def _build_byte_alphabet() -> dict[int, int]:
    """Map a byte-level vocabulary's code points from 256 up back to their unprintable bytes."""
    unprintable = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return dict(enumerate(unprintable, start=256))


def _assemble_ids(batches: Batches, packed: bool) -> Iterator[pa.RecordBatch]:
    """Concatenate each document's ids, replacing the n-th sentinel with the n-th run in `rare`."""
    for batch, bounds in rebatch_by_group(batches, _find_head_rows):
        heads = batch["head"].drop_null()
        flat_ids = batch["ids"].flatten().to_numpy()
        rare_ids = heads.field("rare").flatten().to_numpy()
        sizes = np.ones(len(flat_ids), np.int64)
        sizes[flat_ids == _RARE_WORD_SENTINEL] = (
            np.diff(
                np.flatnonzero(rare_ids == _RARE_WORD_SENTINEL), append=len(rare_ids)
            )
            - 1
        )
        ids = flat_ids.repeat(sizes)
        ids[ids == _RARE_WORD_SENTINEL] = rare_ids[rare_ids != _RARE_WORD_SENTINEL]
        offsets = sizes_to_offsets(sizes)[
            sizes_to_offsets(batch["ids"].value_lengths().to_numpy())[bounds]
        ]
        columns = {
            "doc_id": heads.field("doc_id"),
            "ids": pa.ListArray.from_arrays(offsets, ids),
        }
        if packed:
            columns["packed"] = [
                ids[start:end].astype("<u4").tobytes()
                for start, end in pairwise(offsets)
            ]
        yield pa.record_batch(columns)
