"""Documents as token ids, cut into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
import string
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallyhound.llm.documents import Batches
from tallyhound.llm.words import concat_ranges
from tallyhound.tables import require_columns

TOKEN_DTYPE = np.dtype("<u4")
_BATCH_BYTES = 6 << 20
_WORD_BATCH_SIZE = 512
_CACHE_BYTES = 24 << 20


def _build_byte_mask(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_IS_WHITESPACE = _build_byte_mask(b" \t\r\n")
_IS_PUNCTUATION = _build_byte_mask(b"!,.")
_IS_LETTER = _build_byte_mask(string.ascii_letters.encode())
_IS_VISIBLE = _build_byte_mask(bytes(range(0x21, 0x7F)))
# The first bytes of U+00C0 to U+07FF, none of which is white space.
_IS_TWO_BYTE_LEAD = _build_byte_mask(bytes(range(0xC3, 0xE0)))


def find_word_boundaries(text: np.ndarray) -> np.ndarray:
    """Offsets in UTF-8 bytes at which the byte-level splitting pattern breaks, whatever stands around them.

    It always breaks between a visible character and white space, and between a letter and punctuation.
    """
    places = np.flatnonzero(
        text[2:] <= np.flatnonzero(_IS_WHITESPACE | _IS_PUNCTUATION).max().item()
    )
    before_last, last, following = (text[shift:].take(places) for shift in range(3))
    after_visible = _IS_VISIBLE.take(last) | _IS_TWO_BYTE_LEAD.take(before_last)
    return (
        places[
            after_visible & _IS_WHITESPACE.take(following)
            | _IS_LETTER.take(last) & _IS_PUNCTUATION.take(following)
        ]
        + 2
    )


def _build_binary_array(data: pa.Buffer, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), data]
    )


def _get_offsets(values: pa.Array) -> np.ndarray:
    return np.frombuffer(values.buffers()[1], np.int64)[values.offset :][
        : len(values) + 1
    ]


def _serialise_token_ids(ids: list[list[int]]) -> pa.Array:
    lists = pa.array(ids, pa.large_list(pa.uint32()))
    return _build_binary_array(
        pa.py_buffer(lists.values.to_numpy().astype(TOKEN_DTYPE)),
        _get_offsets(lists) * TOKEN_DTYPE.itemsize,
    )


class CachingTokenizer:
    """Gives a ``tokenizers`` definition's own ids, but asks it only once for each distinct word.

    That holds for byte-level tokenizers, whose tokens never cross ``word_ends``. Others are given whole texts.
    The ``words`` and their ``ids`` are kept in ``known``, up to a fixed size.
    """

    def __init__(self, definition: str, known: dict[str, pa.Array]) -> None:
        self.definition, self._known = definition, known
        settings = json.loads(definition)
        splitter = settings["pre_tokenizer"] or {}
        self.by_word = (
            (
                splitter.get("type"),
                splitter.get("use_regex"),
                splitter.get("add_prefix_space"),
                settings["normalizer"],
            )
            == ("ByteLevel", True, False, None)
        ) and not any(
            added["lstrip"]
            or added["rstrip"]
            or (_IS_WHITESPACE | _IS_PUNCTUATION)[list(added["content"].encode())].any()
            for added in settings["added_tokens"]
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core, and the library's own threads would only add memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array, end_id: int) -> tuple[pa.Buffer, np.ndarray]:
        """The ids of all texts end to end, each text's closed by ``end_id``, and the number that each text has."""
        offsets = _get_offsets(texts)
        data = texts.buffers()[2].slice(offsets[0], offsets[-1] - offsets[0])
        cuts = offsets = offsets - offsets[0]
        if self.by_word:
            cuts = np.sort(
                np.concatenate(
                    [offsets, find_word_boundaries(np.frombuffer(data, np.uint8))]
                ),
                kind="stable",
            )
        words = _build_binary_array(data, cuts).dictionary_encode()
        spellings = pa.concat_arrays(
            [self._ids_of(words.dictionary), _serialise_token_ids([[end_id]])]
        )
        last_words = np.searchsorted(cuts, offsets[1:])
        ids = spellings.take(np.insert(words.indices, last_words, len(spellings) - 1))
        ends = (
            _get_offsets(ids)[last_words + np.arange(1, len(texts) + 1)]
            // TOKEN_DTYPE.itemsize
        )
        return ids.buffers()[2], np.diff(ends, prepend=0)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        known = self._known
        if not known:
            known["words"] = known["ids"] = pa.array([], pa.large_binary())
        # Frequent words are met early, so the latest are the ones to forget.
        while known["words"].nbytes + known["ids"].nbytes > _CACHE_BYTES:
            known.update(
                {name: values[: len(values) * 3 // 4] for name, values in known.items()}
            )
        # Looking the known words up among the present ones hashes the smaller side.
        found = pc.index_in(known["words"], words)
        places = np.full(len(words), -1)
        places[found.drop_null()] = pc.indices_nonzero(found.is_valid())
        new = words.filter(places < 0)
        places[places < 0] = len(known["words"]) + np.arange(len(new))
        ids = [known["ids"]]
        for start in range(0, len(new), _WORD_BATCH_SIZE):
            some = (
                new.slice(start, _WORD_BATCH_SIZE)
                .cast(pa.large_string())
                .to_numpy(False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                some, add_special_tokens=False
            )
            ids.append(_serialise_token_ids([encoding.ids for encoding in encodings]))
        known.update(
            words=pa.concat_arrays([known["words"], new]), ids=pa.concat_arrays(ids)
        )
        return known["ids"].take(places)


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int
) -> DataFrame:
    """``(doc_id, piece, start, length, ids)``: each row's tokens and then ``end_id``, as little-endian 32-bit ids.

    Only a document of over ``max_tokens`` is cut, however long it is: its first piece takes the remainder and all
    others are full. ``piece`` counts from 0, and ``start`` is the number of its document's ids before it. A null or
    empty text is ``end_id`` alone, and bytes that are not UTF-8 read as U+FFFD. Repeated rows and rows without an id
    each give their own pieces. Other columns are not read, and no documents give no pieces.
    """
    require_columns(documents, ["doc_id", "text"], "the documents")
    if max_tokens < 1:
        raise ValueError("a piece must hold at least one token")
    # A worker keeps a broadcast value from task to task, and with it the words that it has seen.
    shared = documents.sparkSession.sparkContext.broadcast(
        (Path(tokenizer_file).read_text("utf-8"), {})
    )

    def pieces_of(
        doc_ids: pa.Array, ids: pa.Buffer, sizes: np.ndarray
    ) -> pa.RecordBatch:
        counts = -(-sizes // max_tokens)
        owners = np.repeat(np.arange(len(sizes)), counts)
        numbers = concat_ranges(np.zeros_like(counts), counts)
        ends = sizes[owners] - (counts[owners] - 1 - numbers) * max_tokens
        lengths = np.minimum(ends, max_tokens)
        contents = _build_binary_array(
            ids, np.append(0, np.cumsum(lengths)) * TOKEN_DTYPE.itemsize
        ).cast(pa.binary())
        columns = [
            doc_ids.take(owners),
            numbers.astype(np.int32),
            ends - lengths,
            lengths,
            contents,
        ]
        return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])

    def cut(batches: Batches) -> Batches:
        tokenizer = CachingTokenizer(*shared.value)
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary())
            _, firsts = np.unique(
                _get_offsets(texts)[:-1] // _BATCH_BYTES, return_index=True
            )
            for first, after in pairwise([*firsts, len(texts)]):
                yield pieces_of(
                    batch["doc_id"][first:after],
                    *tokenizer.encode(texts[first:after], end_id),
                )
        pa.default_memory_pool().release_unused()

    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id",
        "make_valid_utf8(coalesce(string(text), '')) AS text",
    )
    return texts.mapInArrow(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    )
