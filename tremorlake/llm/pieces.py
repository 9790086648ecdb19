"""Tokenize text in cacheable pieces, so that a repeated piece costs a single lookup."""

import json
import os
import re
from collections.abc import Callable
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from tremorlake.llm.arrays import counts_to_bounds
from tremorlake.llm.pretokens import code_point_classes, split_pretokens
from tremorlake.llm.texts import NON_WHITESPACE, Spans, Texts, byte_set
from tremorlake.sources.folders import resolve_hadoop_path

CACHE_ENTRIES = 900_000
ID_CACHE_ENTRIES = 1 << 21
_MAX_CACHED_PIECE_BYTES = 64
_ENTRY_BYTES = 24

_METASPACE = "▁"
_PUNCTUATION_BYTES = byte_set(rb"[.,;:!?]")
_ASCII_LETTERS = byte_set(rb"[A-Za-z]")
_LATIN_WORD_PATTERN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Tokenizer config steps under which whitespace acts only as a word separator.
_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return f"{folder}/{name}"


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a local path or any Spark-supported URL on the driver. Tasks receive a broadcast copy."""
    url = path if "://" in path else f"file:{os.path.abspath(path)}"
    hadoop_path, file_system = resolve_hadoop_path(spark, url)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(spark._jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
    finally:
        stream.close()


class PieceCache:
    """Per-worker cache of `compute` results for short pieces, reused across tasks."""

    def __init__(
        self, compute: Callable[[list[bytes]], list], capacity: int = CACHE_ENTRIES
    ):
        self._compute = compute
        self._capacity = capacity
        self._entries = {}

    def get(self, pieces: list[bytes]) -> list:
        """Return the results for a list of distinct pieces, computing any cache misses."""
        entries = self._entries
        values = list(map(entries.get, pieces))
        missing = [index for index, value in enumerate(values) if value is None]
        # Evict the newest entries, since frequent pieces tend to be cached early.
        if len(entries) > self._capacity:
            for _ in range(len(entries) - 3 * self._capacity // 4):
                entries.popitem()
        for index, value in zip(
            missing, self._compute([pieces[index] for index in missing])
        ):
            values[index] = value
            if len(pieces[index]) <= _MAX_CACHED_PIECE_BYTES:
                entries[pieces[index]] = value
        return values


def _pack_id_lists(id_lists: list[list[int]]) -> pa.Array:
    ids = np.fromiter(chain.from_iterable(id_lists), "<u4")
    return Texts(
        ids.view(np.uint8), 4 * counts_to_bounds(list(map(len, id_lists)))
    ).to_arrow()


def packed_ids(id_lists: list[list[int]]) -> list[bytes]:
    """Serialize each list of token ids as little-endian 32-bit integers."""
    return _pack_id_lists(id_lists).to_pylist()


class IdCache:
    """Per-worker cache of token ids by piece, backed by arrays so hits allocate no Python objects.

    Each piece hashes to one entry, which is verified by comparing bytes. The cache resets when full.
    """

    def __init__(
        self, encode: Callable[[list[bytes]], list], capacity: int = ID_CACHE_ENTRIES
    ):
        self._encode = encode
        self._slots = np.zeros(4 * capacity, np.int32)
        self._shelves = [
            Texts(
                np.zeros(_ENTRY_BYTES * capacity, np.uint8),
                np.zeros(capacity + 1, np.int64),
            )
            for _ in ("pieces", "ids")
        ]
        # Unused slots point to entry 0, which is reserved for the empty piece.
        self._size = 1

    def ids(self, pieces: Spans) -> Texts:
        """Return the token ids of each text's pieces as little-endian 32-bit integers."""
        unique_pieces, inverse = pieces.distinct()
        piece_texts = Texts.of(unique_pieces)
        slots = (
            piece_texts.cut(piece_texts.offsets[:-1]).hashes() % len(self._slots)
        ).astype(np.int64)
        cached_pieces, cached_ids = (
            Texts(buffer.data, buffer.offsets[: self._size + 1])
            .to_arrow()
            .take(self._slots[slots])
            for buffer in self._shelves
        )
        missing = np.flatnonzero(
            pc.not_equal(cached_pieces, unique_pieces).to_numpy(False)
        )
        new_pieces = unique_pieces.take(missing)
        rows = np.arange(len(unique_pieces))
        new_ids = _pack_id_lists(self._encode(new_pieces.to_numpy(False).tolist()))
        self._remember(slots[missing], Texts.of(new_pieces), Texts.of(new_ids))
        rows[missing] = len(unique_pieces) + np.arange(len(missing))
        ids = Texts.of(pa.concat_arrays([cached_ids, new_ids]).take(rows[inverse]))
        return Texts(ids.data, ids.offsets[pieces.bounds])

    def _remember(self, slots: np.ndarray, *entries: Texts) -> None:
        start, end = self._size, self._size + len(slots)
        for buffer, values in zip(self._shelves, entries):
            offsets = buffer.offsets[start] + values.offsets
            if end > len(buffer) or offsets[-1] > len(buffer.data):
                self._slots[:], self._size = 0, 1
                return
            buffer.offsets[start : end + 1], buffer.data[offsets[0] : offsets[-1]] = (
                offsets,
                values.data,
            )
        self._slots[slots], self._size = np.arange(start, end), end


def encode_with_cache(pieces: Spans, cache: PieceCache) -> Texts:
    """Return each text's packed token ids by looking up its pieces in `cache`."""
    unique_pieces, inverse = pieces.distinct()
    ids = Texts.of(
        pa.array(cache.get(unique_pieces.to_pylist()), pa.large_binary()).take(inverse)
    )
    return Texts(ids.data, ids.offsets[pieces.bounds])


def _whole_text_spans(texts: Texts) -> Spans:
    return texts.cut(texts.offsets[:-1][texts.lengths > 0])


class SentencePieceTokenizer:
    """SentencePiece wrapper that splits before each run of spaces if no token spans that boundary."""

    def __init__(self, content: bytes):
        self._content = content
        model = self._load()
        self.n_ids = model.get_piece_size()
        tokens = map(model.id_to_piece, range(self.n_ids))
        spans_words = any(
            _METASPACE in token.lstrip(_METASPACE) or "\n" in token for token in tokens
        )
        probe = " a  ｆ\té\n "
        preserves_text = model.normalize(probe) == f" {probe}".replace(" ", _METASPACE)
        has_newline_token = model.encode("\n", out_type=str) == [_METASPACE, "<0x0A>"]
        self._can_cut = preserves_text and has_newline_token and not spans_words

    def _load(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._content)

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_model"}

    @cached_property
    def _model(self) -> sentencepiece.SentencePieceProcessor:
        return self._load()

    def split(self, texts: Texts) -> Spans:
        if not self._can_cut:
            return _whole_text_spans(texts)
        if _METASPACE.encode() in texts.data.tobytes():
            texts = Texts.of(pc.replace_substring(texts.to_arrow(), _METASPACE, " "))
        # Prepend a space to every non-empty text to match the model's dummy prefix.
        is_nonempty = texts.lengths > 0
        data = np.insert(texts.data, texts.offsets[:-1][is_nonempty], ord(" "))
        texts = Texts(data, counts_to_bounds(texts.lengths + is_nonempty))
        is_space = data == ord(" ")
        is_piece_start = (data == ord("\n")) | (is_space > np.roll(is_space, 1))
        is_piece_start[texts.offsets[:-1][is_nonempty]] = True
        return texts.cut(np.flatnonzero(is_piece_start))

    def encode(self, pieces: list[bytes]) -> list[list[int]]:
        if not self._can_cut:
            return self._model.encode(pieces, num_threads=1)
        # Newlines never merge, so prepend one to isolate the dummy prefix, then drop both tokens.
        return [
            ids[2:]
            for ids in self._model.encode(
                [b"\n" + piece for piece in pieces], num_threads=1
            )
        ]


class HuggingFaceTokenizer:
    """Hugging Face wrapper that splits at word boundaries if the config is known to allow it."""

    def __init__(self, content: bytes):
        self._content = content.decode()
        config = json.loads(self._content)
        self.n_ids = max(self._load().get_vocab().values()) + 1

        def get_steps(step: dict | None, key: str) -> list[dict]:
            return step.get(key, [step]) if step else []

        normalizers = get_steps(config["normalizer"], "normalizers")
        pre_tokenizers = get_steps(config["pre_tokenizer"], "pretokenizers")
        last_step = pre_tokenizers[-1] if pre_tokenizers else {}
        is_byte_level = (
            last_step.get("type") == "ByteLevel" and not last_step["add_prefix_space"]
        )
        added_tokens = config["added_tokens"]
        self._added = [token["content"].encode() for token in added_tokens]
        added_match_exactly = not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "normalized")
        )
        is_supported = (
            is_byte_level and added_match_exactly and not config["model"].get("dropout")
        )
        self._by_words = (
            is_supported
            and pre_tokenizers[:-1] == [_WORD_PRE_TOKENIZER]
            and all(step in _WORD_NORMALIZERS for step in normalizers)
        )
        splits_by_regex = (
            is_supported
            and len(pre_tokenizers) == 1
            and last_step.get("use_regex", True)
            and not normalizers
        )
        self._classes = code_point_classes() if splits_by_regex else None

    def _load(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_tokenizer"
        }

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        # Disable parallelism because Spark allocates one core per task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        return self._load()

    @cached_property
    def _model_letters(self) -> dict[int, str] | None:
        """Translation table for passing Latin words directly to the model, or None if unsafe."""
        if not self._by_words or any(
            _LATIN_WORD_PATTERN.fullmatch(token.decode()) for token in self._added
        ):
            return None
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalize = normalizer.normalize_str if normalizer is not None else str
        letters = filter(_LATIN_WORD_PATTERN.match, map(chr, range(256)))
        return {
            ord(letter): pre_tokenizer.pre_tokenize_str(normalize(letter))[0][0]
            for letter in letters
        }

    def split(self, texts: Texts) -> Spans:
        if self._by_words:
            non_whitespace = texts.flags(NON_WHITESPACE)
            after_letter = np.roll(texts.flags(_ASCII_LETTERS), 1)
            pieces = texts.runs(
                non_whitespace, opens=texts.flags(_PUNCTUATION_BYTES) & after_letter
            )
        elif self._classes is not None:
            pieces = split_pretokens(texts, self._classes)
        else:
            return _whole_text_spans(texts)
        return self._around_added_tokens(pieces)

    def _around_added_tokens(self, pieces: Spans) -> Spans:
        """Leave texts that contain an added token unsplit, as a split could fall inside the token."""
        texts = pieces.texts
        data = pieces.texts.data.tobytes()
        has_added_token = np.zeros(len(texts), bool)
        for token in self._added:
            if token in data:
                has_added_token |= pc.match_substring(texts.to_arrow(), token).to_numpy(
                    False
                )
        if not has_added_token.any():
            return pieces
        safe_pieces = pieces.select(~has_added_token[pieces.owners])
        starts = np.sort(
            np.append(safe_pieces.starts, texts.offsets[:-1][has_added_token])
        )
        return Spans(
            texts,
            starts,
            np.sort(np.append(safe_pieces.ends, texts.offsets[1:][has_added_token])),
        )

    def encode(self, pieces: list[bytes]) -> list[list[int]]:
        strings = [piece.decode(errors="replace") for piece in pieces]
        letter_map = self._model_letters
        tokenize = self._tokenizer.model.tokenize
        word_matches = (
            list(map(_LATIN_WORD_PATTERN.fullmatch, strings))
            if letter_map
            else [None] * len(strings)
        )
        fallback_strings = [
            string for string, is_word in zip(strings, word_matches) if not is_word
        ]
        encodings = iter(
            self._tokenizer.encode_batch_fast(
                fallback_strings, add_special_tokens=False
            )
        )
        return [
            (
                [token.id for token in tokenize(string.translate(letter_map))]
                if is_word
                else next(encodings).ids
            )
            for string, is_word in zip(strings, word_matches)
        ]


Tokenizer = SentencePieceTokenizer | HuggingFaceTokenizer


def load_tokenizer(spark: SparkSession, path: str) -> Tokenizer:
    """Load a SentencePiece `.model` file or a Hugging Face tokenizers `.json` file.

    Concatenating the ids of the pieces from `split` matches the library's encoding of the whole
    text, without special tokens added. Texts stay unsplit unless the config is known to allow it.
    """
    tokenizer_cls = (
        SentencePieceTokenizer if path.endswith(".model") else HuggingFaceTokenizer
    )
    return tokenizer_cls(read_vocabulary(spark, path))
