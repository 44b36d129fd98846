"""Byte-pair encoding and decoding of whole documents, matching the output of the tokenizers library."""

import json
import os
import re
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from barlake.llm.arrays import iter_bounded_slices, sizes_to_offsets, concat_ranges
from barlake.llm.batches import (
    to_list_array,
    python_texts,
    run_kernel,
    get_text_buffers,
    whole_text,
    with_struct_fields,
)
from barlake.llm.pretokenizer import (
    ConfiguredSplitter,
    LowerCaseSplitter,
    build_byte_alphabet,
)
from barlake.llm.transducer import NO_TOKEN, MergeTransducer, TextDecoder

# Merges run once per distinct word in a batch, so encoding uses larger batches than other kernels.
ENCODE_BATCH_BYTES = 4 * 1024 * 1024

_SEGMENT_CHARS = 64 * 1024
_DECODE_BATCH_TOKENS = 64 * 1024

# Safe split point: no word or composed character spans a space or newline between two non-whitespace characters.
_WORD_SEPARATOR_PATTERN = re.compile(r"(?<=\S)[ \n](?=\S)")


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


class Codec:
    """A byte-level BPE tokenizer loaded from the JSON format of the tokenizers library.

    The file is read once on the driver, and its lookup tables are serialized with the tasks.
    """

    def __init__(self, path: str, stride: int = 2048) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(config)
        model = config["model"]
        alphabet = build_byte_alphabet()
        vocab = model["vocab"]
        self._word_end = model["end_of_word_suffix"] or ""
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special_pattern = re.compile(
            "|".join(map(re.escape, longest_first)) or "(?!)"
        )
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._specials).items()
        }
        self._tokens = pa.array(
            [id_to_token[token_id] for token_id in range(len(id_to_token))]
        )
        self._decodes_bytes = config["decoder"] is not None

        self._inner_symbols = np.array([vocab[char] for char in alphabet], np.int32)
        self._final_symbols = np.array(
            [vocab[char + self._word_end] for char in alphabet], np.int32
        )
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        widths = [1] * len(id_to_token)
        for left, right, merged in merges:
            widths[merged] = widths[left] + widths[right]
        self.transducer = MergeTransducer(
            np.array(merges, np.int64).reshape(-1, 3), np.array(widths), stride
        )

        splitter_cls = (
            LowerCaseSplitter if LowerCaseSplitter.fits(config) else ConfiguredSplitter
        )
        splitter_config = config | {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._splitter = splitter_cls(Tokenizer.from_str(json.dumps(splitter_config)))

    def encode(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, along with per-text offsets."""
        segments_by_text = [list(self._segments(text)) for text in texts]
        segments, special_ids = zip(
            *(segment for group in segments_by_text for segment in group)
        )
        slices = iter_bounded_slices(
            [len(segment) for segment in segments], ENCODE_BATCH_BYTES, len(segments)
        )
        ids, counts = map(
            np.concatenate,
            zip(*(self._encode_segments(segments[batch]) for batch in slices)),
        )
        special_ids = np.array(special_ids)
        has_special = special_ids != NO_TOKEN
        ids = np.insert(ids, np.cumsum(counts)[has_special], special_ids[has_special])
        return (
            ids,
            sizes_to_offsets(counts + has_special)[
                sizes_to_offsets([len(group) for group in segments_by_text])
            ],
        )

    def spellings(self, readable: bool = False) -> tuple[pa.Array, bytes]:
        """Return the bytes for each token id and their leading separator, for use by :class:`TextDecoder`.

        If the file defines no decoder, the tokenizers library joins the raw vocabulary tokens with spaces.
        Set ``readable`` to get the normalized text instead, with a space after every word.
        """
        tokens = python_texts(self._tokens)
        if not (readable or self._decodes_bytes):
            return (
                pa.array([f" {token}".encode() for token in tokens], pa.large_binary()),
                b" ",
            )
        char_to_byte = {
            ord(char): byte for byte, char in enumerate(build_byte_alphabet())
        }

        def token_to_bytes(token: str) -> bytes:
            if token in self._specials:
                return token.encode()
            stem = token.removesuffix(self._word_end)
            return stem.translate(char_to_byte).encode("latin-1") + (
                b"" if stem == token else b" "
            )

        return pa.array(map(token_to_bytes, tokens), pa.large_binary()), b""

    def _segments(self, text: str) -> Iterator[tuple[str, int]]:
        """Yield independently encodable segments, each with its trailing special token id or ``NO_TOKEN``."""
        start = 0
        special_spans = (
            (*match.span(), self._specials[match[0]])
            for match in self._special_pattern.finditer(text)
        )
        for end, next_start, special_id in (
            *special_spans,
            (len(text), len(text), NO_TOKEN),
        ):
            while separator := _WORD_SEPARATOR_PATTERN.search(
                text, min(start + _SEGMENT_CHARS, end), end
            ):
                yield text[start : separator.start()], NO_TOKEN
                start = separator.start()
            yield text[start:end], special_id
            start = next_start

    def _encode_segments(
        self, segments: tuple[str, ...]
    ) -> tuple[np.ndarray, np.ndarray]:
        words, word_offsets = self._splitter.split(segments)
        dict_encoded = words.dictionary_encode()
        data, byte_offsets = get_text_buffers(dict_encoded.dictionary)
        symbols = self._inner_symbols[data]
        symbols[byte_offsets[1:] - 1] = self._final_symbols[data[byte_offsets[1:] - 1]]
        tokens = self.transducer.run(symbols, byte_offsets)
        token_starts = np.flatnonzero(tokens != NO_TOKEN)
        token_offsets = np.searchsorted(token_starts, byte_offsets)
        codes = dict_encoded.indices.to_numpy()
        sizes = np.diff(token_offsets)[codes]
        return tokens[token_starts][
            concat_ranges(token_offsets[codes], sizes)
        ], np.diff(sizes_to_offsets(sizes)[word_offsets])


def encode(docs: DataFrame, codec: Codec) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column. Null or empty text produces an empty array.

    No special tokens are added, but any that appear in the text map to their ids. No truncation or padding is applied.
    """
    ids = run_kernel(
        lambda texts: to_list_array(*codec.encode(python_texts(texts))),
        "array<int>",
        whole_text(),
        slice_bytes=ENCODE_BATCH_BYTES,
    )
    return docs.withColumn("ids", ids)


def decode(df: DataFrame, codec: Codec, readable: bool = False) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column (see :meth:`Codec.spellings` for ``readable``).

    Null and unknown ids are skipped, and a null or empty array produces an empty string.
    """
    decoder_args = codec.spellings(readable)

    def kernel(id_lists: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        return _decode_batch(
            id_lists.flatten().fill_null(NO_TOKEN).to_numpy(),
            sizes_to_offsets(sizes),
            *decoder_args,
        )

    return df.withColumn("decoded", run_kernel(kernel, "string", col("ids")))


def round_trip(docs: DataFrame, codec: Codec, readable: bool = False) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in a single pass to inspect each text as a model would receive it."""
    decoder_args = codec.spellings(readable)

    def kernel(texts: pa.Array) -> pa.Array:
        encoded = codec.encode(python_texts(texts))
        return pa.StructArray.from_arrays(
            [to_list_array(*encoded), _decode_batch(*encoded, *decoder_args)],
            ["ids", "decoded"],
        )

    struct_col = run_kernel(
        kernel,
        "ids array<int>, decoded string",
        whole_text(),
        slice_bytes=ENCODE_BATCH_BYTES,
    )
    return with_struct_fields(docs, struct_col, ["ids", "decoded"])


def _decode_batch(
    ids: np.ndarray, offsets: np.ndarray, token_bytes: pa.Array, separator: bytes
) -> pa.Array:
    texts = []
    for row_ids in np.split(ids, offsets[1:-1]):
        decoder = TextDecoder(token_bytes, separator)
        chunks = [
            decoder.feed(row_ids[i : i + _DECODE_BATCH_TOKENS])
            for i in range(0, len(row_ids), _DECODE_BATCH_TOKENS)
        ]
        texts.append("".join([*chunks, decoder.finish()]))
    return pa.array(texts, pa.string())


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    unsupported = {
        "a model other than BPE": model["type"] != "BPE",
        "words that are not split into bytes": last_step.get("type") != "ByteLevel",
        "a blank put before texts": last_step.get("add_prefix_space"),
        "dropout": model.get("dropout"),
        "subword prefixes": model.get("continuing_subword_prefix"),
        "words that skip the merges": model.get("ignore_merges"),
        "options on added tokens": any(
            token[name] for token in config["added_tokens"] for name in token_options
        ),
        "a decoder other than ByteLevel": config["decoder"]
        and config["decoder"]["type"] != "ByteLevel",
    }
    if found := [feature for feature, present in unsupported.items() if present]:
        raise ValueError(f"The tokenizer file asks for {', '.join(found)}")
