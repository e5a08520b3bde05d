"""Wrappers for public byte-preserving tokenizers, encoding each distinct word only once."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers

from barlab.llm.arrays import lengths_to_offsets, expand_ranges
from barlab.llm.words import ByteTokens, join_words

_SPACE = ord(" ")
_SPACE_MARK = "\u2581"
# All non-ASCII characters that a tokenizer may treat as whitespace.
_UNICODE_SPACES = [c for c in map(chr, range(0x80, 0x3001)) if c.isspace()] + [
    "\u180e",
    _SPACE_MARK,
]
# Lookup table indexed by a word's last two bytes: true if it definitely does not end in whitespace.
_ENDS_NON_SPACE = np.tile(np.arange(256) > _SPACE, 256)
_ENDS_NON_SPACE[
    [int.from_bytes(space.encode()[-2:], "big") for space in _UNICODE_SPACES]
] = False
# Bytes that a byte-level vocabulary maps to themselves. The rest are remapped from U+0100 upwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_WORDS_PER_CALL = 32
_WORD_CACHE_BYTES = 32 << 20
# The split pattern of the ``ByteLevel`` pre-tokenizer.
_PRE_TOKENIZER_PATTERN = (
    r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Short texts whose characters are old enough to be classified alike by the libraries' Unicode versions.
_COMMON_TEXT_PATTERN = re.compile(
    "[\x00-\u036f\u0400-\u04ff\u2000-\u2063\u20a0-\u20b1\u3000-\u303f\u3041-\u3096\u30a0-\u30ff"
    "\u4e00-\u9fa5\uac00-\ud7a3\uff01-\uff9f]{0,8192}"
)


@dataclass(frozen=True)
class TokenizerFile:
    """A ``tokenizers`` byte-level BPE file, or a space-prefixing SentencePiece BPE ``.model``.

    The file is read on the driver. Tokenizers whose tokens can span word boundaries are rejected.
    ``merges_by_id`` is true if a byte-level file's merges are determined by its token ids alone, in
    which case the faster ``tiktoken`` produces the same tokens.
    """

    content: bytes
    is_sentencepiece: bool
    merges_by_id: bool = False

    @classmethod
    def read(cls, path: str | Path) -> TokenizerFile:
        file = cls(Path(path).read_bytes(), Path(path).suffix == ".model")
        if any(
            b" " in token.lstrip() and token.isascii()
            for token in ByteTokenizer(file).tokens
        ):
            raise ValueError(f"{path} has tokens that span words")
        return replace(
            file,
            merges_by_id=not file.is_sentencepiece
            and _merges_follow_id_order(file.content),
        )


class SpacePrefixedWords:
    """Texts prefixed with a space, then split before every space that follows a word.

    Both tokenizer types encode the resulting pieces independently. Text ``i`` consists of
    ``distinct[numbers[bounds[i]:bounds[i + 1]]]``. Null and empty texts have no pieces.
    """

    def __init__(self, texts: pa.Array) -> None:
        texts = pc.if_else(pc.equal(texts, ""), None, texts.cast(pa.large_binary()))
        text = ByteTokens(pc.binary_replace_slice(texts, 0, 0, b" "))
        is_word_start = text.data == _SPACE
        is_word_start[is_word_start] = _ends_with_non_space(
            text.data, np.flatnonzero(is_word_start)
        )
        is_word_start[text.bounds[:-1][text.counts > 0]] = True
        offsets = np.append(np.flatnonzero(is_word_start), len(text))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(text.data)]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ).dictionary_encode()
        self.distinct = encoded.dictionary
        self.numbers = encoded.indices.to_numpy()
        self.bounds = np.searchsorted(offsets, text.bounds)


class ByteTokenizer:
    """Per-task tokenizer that adds no special tokens and treats their strings as plain text."""

    def __init__(self, file: TokenizerFile) -> None:
        load = _load_sentencepiece if file.is_sentencepiece else _load_byte_level_bpe
        self.tokens, self._encode = load(file)
        self._spellings = pa.array(self.tokens, pa.large_binary())
        self.sizes = pc.binary_length(self._spellings).to_numpy()

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode words from ``SpacePrefixedWords``; return ids, and per-word starts and counts.

        A word gets no tokens if they do not round-trip to its original bytes.
        """
        text = ByteTokens(words)
        is_batch_start = np.arange(len(words)) % _WORDS_PER_CALL == 0
        is_batch_start |= ~_ends_with_non_space(text.data, text.bounds[:-1])
        batch_offsets = np.append(np.flatnonzero(is_batch_start), len(words))
        ids, counts = self._encode_together(words, batch_offsets)
        # One word that fails to round-trip invalidates its batch, so retry those words one by one.
        failed = np.flatnonzero(counts == 0)
        starts = lengths_to_offsets(counts)[:-1]
        retry_offsets = np.arange(len(failed) + 1)
        retry_ids, counts[failed] = self._encode_together(
            words.take(failed), retry_offsets
        )
        starts[failed] = len(ids) + lengths_to_offsets(counts[failed])[:-1]
        return np.concatenate([ids, retry_ids]), starts, counts

    def _encode_together(
        self, words: pa.Array, batch_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-word token counts, calling the tokenizer once per batch."""
        joined = join_words(words, batch_offsets, "")
        encoded = [self._encode(text.decode()) for text in joined.to_pylist()]
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        token_offsets = lengths_to_offsets(list(map(len, encoded)))
        decoded = join_words(self._spellings.take(ids), token_offsets, "")
        is_valid = pc.equal(decoded, joined).to_numpy(zero_copy_only=False)
        ids = ids[expand_ranges(token_offsets[:-1], np.diff(token_offsets) * is_valid)]
        sizes = pc.binary_length(words).to_numpy() * np.repeat(
            is_valid, np.diff(batch_offsets)
        )
        return ids, np.diff(
            np.searchsorted(
                lengths_to_offsets(self.sizes[ids]), lengths_to_offsets(sizes)
            )
        )


class WordTokenCache:
    """Encodes words with several tokenizers and caches the token ids.

    The least frequently used words are evicted once the cache exceeds ``max_bytes``.
    """

    def __init__(
        self,
        byte_tokenizers: Sequence[ByteTokenizer],
        max_bytes: int = _WORD_CACHE_BYTES,
    ) -> None:
        self._sides = byte_tokenizers
        self._most_bytes = max_bytes
        self._known = self._encode_anew(pa.array([], pa.large_binary()))
        self._uses = np.zeros(0, np.int32)

    def encode(self, words: pa.Array) -> list[pa.ListArray]:
        """Return each tokenizer's ``ByteTokenizer.encode`` ids. The words must be distinct."""
        word_indices = (
            pc.index_in(self._known[0], value_set=words).fill_null(-1).to_numpy()
        )
        cache_rows = np.full(len(words), -1)
        hits = np.flatnonzero(word_indices >= 0)
        cache_rows[word_indices[hits]] = hits
        misses = np.flatnonzero(cache_rows < 0)
        cache_rows[misses] = len(self._known) + np.arange(len(misses))
        self._known = pa.concat_batches(
            [self._known, self._encode_anew(words.take(misses))]
        )
        self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[cache_rows] += 1
        encoded = [ids.take(cache_rows) for ids in self._known.columns[1:]]
        while len(self._known) and self._known.nbytes > self._most_bytes:
            retained_rows = np.argsort(self._uses, kind="stable")[
                len(self._known) // 4 + 1 :
            ]
            self._known, self._uses = (
                self._known.take(retained_rows),
                self._uses[retained_rows],
            )
        return encoded

    def _encode_anew(self, words: pa.Array) -> pa.RecordBatch:
        columns = {"word": words}
        for i, tokenizer in enumerate(self._sides):
            ids, starts, counts = tokenizer.encode(words)
            downcast_ids = ids[expand_ranges(starts, counts)].astype(
                np.min_scalar_type(len(tokenizer.tokens))
            )
            columns[f"ids_{i}"] = pa.ListArray.from_arrays(
                lengths_to_offsets(counts), downcast_ids
            )
        return pa.record_batch(columns)


def _ends_with_non_space(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    second_last, last = (
        data.take(ends - offset, mode="clip").astype(np.int32) for offset in (2, 1)
    )
    return _ENDS_NON_SPACE[second_last << 8 | last]


def _merges_follow_id_order(content: bytes) -> bool:
    """Return whether greedily merging by lowest resulting token id reproduces the file's merges.

    This holds if ids follow merge order and each token's bytes encode to that token. Two adjacent
    tokens can then only concatenate to a token if they are that token's own merge pair.
    """
    spec = json.loads(content)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"]
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if "merges" not in model or any(map(model.get, options)):
        return False
    if pre_tokenizer["add_prefix_space"] or not pre_tokenizer.get("use_regex", True):
        return False
    vocabulary = model["vocab"]
    bpe_model = tokenizers.Tokenizer.from_buffer(content).model
    tokens = sorted(vocabulary, key=vocabulary.get)
    return (
        set(tokens[:256]) == set(tokenizers.pre_tokenizers.ByteLevel.alphabet())
        and tokens[256:]
        == ["".join(merge).replace(" ", "") for merge in model["merges"]]
        and all(
            [t.id for t in bpe_model.tokenize(token)] == [i]
            for i, token in enumerate(tokens)
        )
    )


def _load_byte_level_bpe(
    file: TokenizerFile,
) -> tuple[Sequence[bytes], Callable[[str], list[int]]]:
    spec = json.loads(file.content)
    if spec["normalizer"] or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel":
        raise ValueError(
            "expected a byte-level BPE tokenizer that leaves the text as it is"
        )
    base_spec = spec | {"added_tokens": [], "truncation": None, "padding": None}
    tokenizer = tokenizers.Tokenizer.from_str(json.dumps(base_spec))
    unicode_to_byte = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE)), 0x100))
    token_strings = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    tokens = [
        (token or "").translate(unicode_to_byte).encode("latin-1", "replace")
        for token in token_strings
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    tiktoken_encoding = file.merges_by_id and tiktoken.Encoding(
        "byte-level",
        pat_str=_PRE_TOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )

    def encode(text: str) -> list[int]:
        if tiktoken_encoding and _COMMON_TEXT_PATTERN.fullmatch(text):
            return tiktoken_encoding.encode_ordinary(text)
        return tokenizer.encode(text, add_special_tokens=False).ids

    return tokens, encode


def _load_sentencepiece(
    file: TokenizerFile,
) -> tuple[Sequence[bytes], Callable[[str], list[int]]]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=file.content)
    tokens = [
        (
            bytes.fromhex(piece[3:5])
            if processor.is_byte(i)
            else piece.replace(_SPACE_MARK, " ").encode()
        )
        for i, piece in enumerate(
            processor.id_to_piece(list(range(processor.get_piece_size())))
        )
    ]
    # SentencePiece re-adds the leading space itself, unless the text is empty.
    space_ids = [processor.piece_to_id(_SPACE_MARK)]
    return tokens, lambda text: processor.encode(text[1:]) or space_ids
