"""Encode and decode text with a byte-level BPE tokenizer file from the ``tokenizers`` library.

*Plain* words (Latin letters with at most one leading space) take a fast path that maps them to
symbols with array lookups. All other text goes through the tokenizer's own pre-tokenizer, so that
Unicode character classes match the library's in every version. Merging (:mod:`merges`) and decoding
are implemented here and operate on whole batches. No shuffle is required.
"""

import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgraph.llm.support import buffers, documents
from snapgraph.llm.tokens import vocabulary
from snapgraph.llm.tokens.merges import MergeTable

_LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]


def encode(
    docs: DataFrame, tokenizer_path: str | Path, *, decoded: bool = False
) -> DataFrame:
    """Tokenize each row into ``doc_id`` and ``ids``, matching the library with no special tokens added.

    Special tokens that appear literally in the text are mapped to their IDs. Null or empty text
    produces no IDs, and rows are encoded independently. If ``decoded`` is true, a ``decoded`` column
    holds the result of :func:`decode`, computed within the same task. Other columns are ignored.
    Long texts are encoded in one pass, using about 20 times their size in memory.
    """
    tokenizer_broadcast = vocabulary.share(docs.sparkSession, tokenizer_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = vocabulary.get_worker_encoder(BpeCodec, tokenizer_broadcast)
        for batch in buffers.slice_batches(batches):
            ids, offsets = codec.encode(batch["text"])
            id_lists = buffers.to_lists(ids.view(np.int32), offsets)
            extra_columns = {"decoded": codec.decode(ids, offsets)} if decoded else {}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": id_lists, **extra_columns}
            )

    schema = "doc_id bigint, ids array<int>" + (", decoded string" if decoded else "")
    return docs.select(documents.doc_id(), documents.text()).mapInArrow(
        encode_batches, schema
    )


def decode(encoded_df: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``.

    Special tokens are included in the output. Null and unknown IDs are skipped, a null array decodes
    to an empty string, and invalid UTF-8 bytes become replacement characters. The end-of-word
    suffix, if the tokenizer has one, becomes a space.
    """
    tokenizer_broadcast = vocabulary.share(encoded_df.sparkSession, tokenizer_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = vocabulary.get_worker_encoder(BpeCodec, tokenizer_broadcast)
        for batch in batches:
            ids = batch["ids"].flatten().fill_null(-1).to_numpy().view(np.uint32)
            offsets = buffers.sizes_to_offsets(
                pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": codec.decode(ids, offsets)}
            )

    ids_df = encoded_df.select(documents.doc_id(), F.col("ids").cast("array<int>"))
    return ids_df.mapInArrow(decode_batches, "doc_id bigint, text string")


def fastest_encoder(file: str) -> vocabulary.ChunkEncoder:
    """Return a :class:`BpeCodec` if supported, else the library encoder. Both produce the same IDs."""
    try:
        return BpeCodec(file)
    except ValueError:
        return vocabulary.ChunkEncoder(file)


def _build_unicode_to_byte_map() -> dict[int, int]:
    """Map the code points of a byte-level vocabulary to the bytes they represent.

    Printable Latin-1 bytes represent themselves; the rest use code points from U+0100 onward.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(0x100)) - set(printable))
    return {byte: byte for byte in printable} | dict(enumerate(non_printable, 0x100))


class BpeCodec(vocabulary.ChunkEncoder):
    """Vectorized byte-level BPE encoder and decoder built from a tokenizer file."""

    def __init__(self, file: str):
        super().__init__(file)
        config = json.loads(file)
        _require_plain_bpe(config)
        model = config["model"]
        unicode_to_byte = _build_unicode_to_byte_map()
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        n_ids = max(*vocab.values(), *self._special.values()) + 1

        if any(
            chr(code) + suffix not in vocab
            for code in unicode_to_byte
            for suffix in ("", word_suffix)
        ):
            raise ValueError("The vocabulary lacks a token for some byte")
        self._letter_of_byte = np.array(
            sorted(unicode_to_byte, key=unicode_to_byte.get), np.uint16
        )
        self._symbol, self._last_symbol = np.zeros(
            (2, max(unicode_to_byte) + 1), np.int64
        )
        for code in unicode_to_byte:
            self._symbol[code] = vocab[chr(code)]
            self._last_symbol[code] = vocab[chr(code) + word_suffix]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merges = MergeTable(
            np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]), n_ids
        )

        # The extra trailing entry is the fallback for unknown IDs.
        token_bytes = [b""] * (n_ids + 1)
        for token, token_id in vocab.items():
            if word_suffix and token.endswith(word_suffix):
                token = token.removesuffix(word_suffix) + " "
            token_bytes[token_id] = token.translate(unicode_to_byte).encode(
                "latin-1", errors="replace"
            )
        for token, token_id in self._special.items():
            token_bytes[token_id] = token.encode()
        self._spellings = pa.array(token_bytes, pa.large_binary())

        self._lowers_case = self._split("A") == ["a"]
        self._drops_space = self._split(" a") == ["a"]
        self._plain_word = self._plain_word_pattern()

    def encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Split the chunks into words and apply BPE merges to all words at once in flat arrays."""
        if self._plain_word is None:
            return self._encode_by_rules(chunks)
        texts = chunks.view(pa.string())
        is_plain = pc.match_substring_regex(texts, self._plain_word).to_numpy(False)
        encoded = pa.concat_arrays(
            [
                self._encode_plain(texts.filter(is_plain)),
                self._encode_by_rules(chunks.filter(~is_plain)),
            ]
        )
        return encoded.take(
            np.where(is_plain, is_plain.cumsum(), is_plain.sum() + (~is_plain).cumsum())
            - 1
        )

    def _split(self, text: str) -> list[str]:
        """Normalize and pre-tokenize text without special tokens into words in the byte-level alphabet."""
        if self.library.normalizer is not None:
            text = self.library.normalizer.normalize_str(text)
        return [word for word, _ in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def _plain_word_pattern(self) -> str | None:
        """Build a regex for words the tokenizer is known not to split or to alter except in case."""

        def to_byte_level(text: str) -> str:
            return "".join(map(chr, self._letter_of_byte[list(text.encode())]))

        if not self._cuts_after_words or any(map(str.isalpha, self._special)):
            return None
        case_pairs = zip(
            _LATIN_LETTERS,
            self._cased(pa.array(_LATIN_LETTERS)).to_pylist(),
            strict=True,
        )
        letters = "".join(
            char
            for char, cased in case_pairs
            if self._split(char) == [to_byte_level(cased)]
        )
        return rf"\A ?[{letters}]+\z" if letters else None

    def _cased(self, words: pa.Array) -> pa.Array:
        return pc.utf8_lower(words) if self._lowers_case else words

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        words = pc.ascii_ltrim(words, " ") if self._drops_space else words
        data, offsets = buffers.from_binary(self._cased(words))
        ids, offsets = self._merges.apply(
            self._symbols(self._letter_of_byte[data], offsets), offsets
        )
        return buffers.to_binary(ids.astype(np.uint32), offsets)

    def _encode_by_rules(self, chunks: pa.Array) -> pa.Array:
        words, special_ids, chunk_offsets = [], {}, [0]
        for chunk in chunks.to_numpy(False):
            parts = self._special_pattern.split(chunk.decode(errors="replace"))
            for index, part in enumerate(parts):
                if index % 2:
                    special_ids[len(words)] = self._special[part]
                    words.append(
                        "?"
                    )  # Single-symbol placeholder, replaced by the special token below
                elif part:
                    words.extend(self._split(part))
            chunk_offsets.append(len(words))

        offsets = buffers.sizes_to_offsets(list(map(len, words)))
        symbols = self._symbols(
            np.frombuffer("".join(words).encode("utf-16-le"), "<u2"), offsets
        )
        symbols[offsets[list(special_ids)]] = list(special_ids.values())
        ids, offsets = self._merges.apply(symbols, offsets)
        return buffers.to_binary(ids.astype(np.uint32), offsets[chunk_offsets])

    def _symbols(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Map code points to base token IDs, using the end-of-word variant for the last of each word."""
        symbols = self._symbol[code_points]
        symbols[offsets[1:] - 1] = self._last_symbol[code_points[offsets[1:] - 1]]
        return symbols

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each slice of ``ids`` delimited by ``offsets`` into a string."""
        token_bytes = self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        data, token_offsets = buffers.from_binary(token_bytes)
        texts = buffers.to_binary(data, token_offsets[offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _require_plain_bpe(config: dict) -> None:
    model = config["model"]
    if model["type"] != "BPE" or "ByteLevel" not in json.dumps(config["pre_tokenizer"]):
        raise ValueError("Only byte-level BPE tokenizers are supported")
    options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported = {option for option in options if model.get(option)} | {
        option
        for token in config["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip")
        if token[option]
    }
    if config["normalizer"] and any(
        token["normalized"] for token in config["added_tokens"]
    ):
        unsupported.add("normalized")
    if unsupported:
        raise ValueError(f"Unsupported tokenizer options: {sorted(unsupported)}")
