"""Byte-level BPE encoding using a table of distinct words, and decoding using a token lookup table.

Words repeat throughout a corpus, and BPE never merges across word boundaries. Texts are therefore split into words,
the words are deduplicated and encoded once, and the token ids are joined back to each occurrence.

The join is split in two to avoid skew. Frequent words, which would be hot keys and make up most of a corpus, go into
a broadcast table of bounded size. Only occurrences of the remaining words are shuffled to join with the word table.

The broadcast joins run directly on Arrow batches of lists. Exploding to one row per word or token for a native Spark
join and then re-aggregating costs more than all other steps combined.
"""

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    collect_set,
    floor,
    log2,
    octet_length,
    posexplode_outer,
    struct,
)

from yearbook.llm.tables import stage_to_disk
from yearbook.llm.texts import (
    to_binary_array,
    sizes_to_offsets,
    document_key,
    nondeterministic_arrow_udf,
    flatten_bytes,
    iter_text_batches,
    list_offsets,
    to_list_array,
    sanitize_text,
)
from yearbook.llm.tokenizer import TOKEN_ID, BroadcastTokenizer
from yearbook.llm.word_splitter import WordSplitter
from yearbook.operators.skew import lookup_join

MAX_FREQUENT_WORDS = 500_000
MAX_FREQUENT_WORD_BYTES = 32

# Placeholder for a rare word's token ids until they are joined in. No vocabulary uses this id.
_PLACEHOLDER_ID = np.array([0xFFFFFFFF], TOKEN_ID)
_LISTS_PER_CHUNK = 256
# Arrow rebuilds its hash table for each probe, so batch several chunks to amortize the cost.
_CHUNKS_PER_PROBE = 8


def encode(
    documents: DataFrame, tokenizer_path: str, frequent_words: int = MAX_FREQUENT_WORDS
) -> DataFrame:
    """Return each document's ``doc_id`` and token ``ids``, matching the ``tokenizers`` library on the full text.

    Ids are packed as little-endian uint32, the format trainers read; ``unpack_token_ids`` converts them to an array.
    No special tokens are added, but any that appear literally in a text get their id. Null or empty text yields no ids.
    Duplicate rows and rows with a null id each produce a row, empty input produces none, and other columns are ignored.
    ``frequent_words`` caps the number of broadcast words and does not affect the result.
    """
    tokenizer = _byte_level_tokenizer(documents, tokenizer_path)
    splitter = WordSplitter(list(tokenizer.added_tokens().values()))
    texts = documents.select(document_key().alias("key"), sanitize_text().alias("text"))
    words = stage_to_disk(build_word_table(texts, splitter, tokenizer))
    is_frequent = _is_frequent(words, frequent_words)
    frequent_lookup = _BroadcastTable(
        documents.sparkSession,
        words.filter(is_frequent).select("word", "ids").toArrow(),
    )

    def join_frequent_ids(strings: pa.Array) -> Iterator[tuple[pa.Array, pa.Array]]:
        return frequent_lookup.left_join(
            splitter.split(batch) for (batch,) in iter_text_batches(strings)
        )

    def find_rare_words(strings: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_unmatched_items(*joined) for joined in join_frequent_ids(strings)]
        )

    def encode_frequent_words(strings: pa.Array) -> pa.Array:
        """Encode frequent words, insert a placeholder for each rare word, and compress the result for the shuffle."""
        batches = (
            _concat_joined_bytes(lists, ids.fill_null(_PLACEHOLDER_ID.tobytes()))
            for lists, ids in join_frequent_ids(strings)
        )
        compressor = zstandard.ZstdCompressor()
        return pa.array(
            (
                compressor.compress(ids)
                for batch in batches
                for ids in batch.to_pylist()
            ),
            pa.binary(),
        )

    rare_words = texts.select(
        "key",
        nondeterministic_arrow_udf(find_rare_words, "array<binary>")("text").alias(
            "words"
        ),
    )
    occurrences = rare_words.select(
        "key", posexplode_outer("words").alias("position", "word")
    )
    ordered_ids = array_sort(collect_set(struct("position", "ids")))["ids"].alias(
        "fillings"
    )
    rare_ids = stage_to_disk(
        lookup_join(occurrences, words.filter(~is_frequent), "word")
        .groupBy("key")
        .agg(ordered_ids)
    )

    partial_encodings = texts.select(
        "key",
        nondeterministic_arrow_udf(encode_frequent_words, "binary")("text").alias(
            "draft"
        ),
    )
    merged_ids = nondeterministic_arrow_udf(_fill_placeholders, "binary")(
        "draft", "fillings"
    )
    return partial_encodings.join(rare_ids, "key", "left").select(
        "key.doc_id", merged_ids.alias("ids")
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace the ``ids`` column with the decoded ``text``, including special tokens.

    Accepts packed ids from ``encode`` or an array of integers. Null and unknown ids are skipped, and a row with no ids
    decodes to an empty string. Invalid UTF-8, such as at the end of a truncated sequence, becomes U+FFFD. The token
    lookup table is broadcast, so no shuffle is needed.
    """
    pieces_by_id = _byte_level_tokenizer(encoded, tokenizer_path).pieces()
    table = pa.table(
        {
            "id": pa.array(pieces_by_id, pa.int32()),
            "piece": pa.array(pieces_by_id.values(), pa.binary()),
        }
    )
    piece_lookup = _BroadcastTable(encoded.sparkSession, table)

    def decode_ids(ids: pa.Array) -> pa.Array:
        joined = piece_lookup.left_join(
            _split_into_chunks(ids if pa.types.is_list(ids.type) else _as_lists(ids))
        )
        return pa.concat_arrays(
            [
                _concat_joined_bytes(lists, pieces.fill_null(b""))
                for lists, pieces in joined
            ]
        )

    return encoded.withColumn(
        "text",
        sanitize_text(
            nondeterministic_arrow_udf(decode_ids, "binary")("ids").cast("string")
        ),
    ).drop("ids")


def unpack_token_ids(ids: Column | str) -> Column:
    """Convert the packed ids from ``encode`` to an array of integers."""
    return nondeterministic_arrow_udf(_as_lists, "array<int>")(ids)


def build_word_table(
    texts: DataFrame, splitter: WordSplitter, tokenizer: BroadcastTokenizer
) -> DataFrame:
    """Return each distinct UTF-8 ``word`` with its ``count`` and its token ``ids`` as little-endian uint32."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_words = pa.chunked_array(
                [
                    splitter.split(part).flatten()
                    for (part,) in iter_text_batches(batch["text"])
                ]
            )
            words, counts = all_words.value_counts().flatten()
            yield pa.record_batch({"word": words.cast(pa.binary()), "count": counts})

    def encode_words(words: pa.Array) -> pa.Array:
        return pa.array(
            tokenizer.encode_each(words.cast(pa.string()).to_pylist()), pa.binary()
        )

    batch_counts = texts.select("text").mapInArrow(
        count_words, "word binary, count bigint"
    )
    word_counts = batch_counts.groupBy("word").agg(F.sum("count").alias("count"))
    return word_counts.withColumn(
        "ids", nondeterministic_arrow_udf(encode_words, "binary")("word")
    )


class _BroadcastTable:
    """A broadcast lookup table with two columns: a unique key and its value."""

    def __init__(self, spark: SparkSession, table: pa.Table) -> None:
        self._shared = spark.sparkContext.broadcast(
            [column.combine_chunks() for column in table.columns]
        )

    def left_join(
        self, chunks: Iterable[pa.Array]
    ) -> Iterator[tuple[pa.Array, pa.Array]]:
        """Yield each chunk of key lists with a flat array of values aligned to its keys. Unmatched keys get null."""
        (keys, values), chunks = self._shared.value, iter(chunks)
        while probe_chunks := list(islice(chunks, _CHUNKS_PER_PROBE)):
            items = pa.chunked_array([lists.flatten() for lists in probe_chunks])
            matches = pc.index_in(items, keys.cast(items.type))
            offsets = sizes_to_offsets(list(map(len, items.chunks)))
            for lists, start, end in zip(probe_chunks, offsets, offsets[1:]):
                yield lists, values.take(matches[start:end].combine_chunks())


def _byte_level_tokenizer(df: DataFrame, path: str) -> BroadcastTokenizer:
    tokenizer = BroadcastTokenizer(df.sparkSession, path)
    if not tokenizer.is_byte_level():
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return tokenizer


def _is_frequent(words: DataFrame, max_words: int) -> Column:
    """Build a predicate that selects the most frequent short words, up to ``max_words``."""
    is_short = octet_length("word") <= MAX_FREQUENT_WORD_BYTES
    frequency_bucket = floor(8 * log2("count"))
    num_words = 0
    for bucket, size in sorted(
        words.filter(is_short).groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        num_words += size
        if num_words > max_words:
            return is_short & (frequency_bucket > bucket)
    return is_short


def _as_lists(ids: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(ids)
    return to_list_array(data.view("<i4"), offsets // TOKEN_ID.itemsize)


def _split_into_chunks(values: pa.Array) -> list[pa.Array]:
    return [
        values.slice(start, _LISTS_PER_CHUNK)
        for start in range(0, len(values), _LISTS_PER_CHUNK)
    ]


def _concat_joined_bytes(lists: pa.Array, values: pa.Array) -> pa.Array:
    """Concatenate the joined binary values of each list."""
    data, offsets = flatten_bytes(values)
    return to_binary_array(data, offsets[list_offsets(lists)]).cast(pa.binary())


def _unmatched_items(lists: pa.Array, values: pa.Array) -> pa.Array:
    """Return the items of each list that had no match in the join."""
    positions = np.flatnonzero(values.is_null())
    return to_list_array(
        lists.flatten().take(positions).cast(pa.binary()),
        np.searchsorted(positions, list_offsets(lists)),
    )


def _fill_placeholders(partial_encodings: pa.Array, fillings: pa.Array) -> pa.Array:
    """Replace placeholders with the rare-word token ids in ``fillings``, which must be ordered by position."""
    decompressor = zstandard.ZstdDecompressor()
    merged_chunks = []
    for compressed, rare_ids in zip(
        _split_into_chunks(partial_encodings), _split_into_chunks(fillings), strict=True
    ):
        data, offsets = flatten_bytes(
            pa.array(
                map(decompressor.decompress, compressed.to_pylist()), pa.large_binary()
            )
        )
        rare_data, rare_offsets = flatten_bytes(rare_ids.flatten())
        partial_ids = data.view(TOKEN_ID)
        repeats = np.ones(len(partial_ids), np.int64)
        repeats[partial_ids == _PLACEHOLDER_ID] = (
            np.diff(rare_offsets) // TOKEN_ID.itemsize
        )
        ids = np.repeat(partial_ids, repeats)
        ids[ids == _PLACEHOLDER_ID] = rare_data.view(TOKEN_ID)
        merged_chunks.append(
            to_binary_array(
                ids, sizes_to_offsets(repeats)[offsets // TOKEN_ID.itemsize]
            ).cast(pa.binary())
        )
    return pa.concat_arrays(merged_chunks)
