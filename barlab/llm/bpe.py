"""Trie-based byte-pair encoding (BPE), and decoding.

Dropping the last token of a word's encoding gives the encoding of the remaining prefix, so the only
state needed per prefix is its last token. Of the tokens ending at that position, it is the only one
that can follow the preceding prefix's last token without a merge crossing the boundary (van
Antwerpen and Neubeck, 2024). Each task inserts its distinct words into a trie and propagates these
states depth first, so a prefix shared by many words is encoded only once. No text is
shuffled.
"""

from __future__ import annotations

import json
import math
import struct
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame

from barlab.llm.arrays import lengths_to_offsets, expand_ranges
from barlab.llm.tasks import Output, map_batches
from barlab.llm.words import WordTokens, join_words, rebatch_by_size

# A word's last symbol is marked by shifting it up by this many code points, beyond the byte-level
# alphabet.
_WORD_END_SHIFT = 0x200
_LATIN = r"^[!-~\x{A1}-\x{24F}]+$"
_WORD_DEDUP_BYTES = 16 << 20
_CHUNK_BYTES = 512 << 10
_TRIE_WORDS = 10_000
# About 25 MB.
_PAIR_CACHE_SIZE = 1 << 17

# The tokenizer steps required for each whitespace-delimited span to be encoded independently.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = ["Split", "ByteLevel"]


class Vocabulary:
    """A lowercasing byte-level BPE vocabulary with end-of-word markers, from a ``tokenizers`` file.

    Other tokenizer types are rejected. The file is read on the driver.
    """

    def __init__(self, path: str | Path) -> None:
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_spec(spec)
        model = spec["model"]
        ids = model["vocab"]
        suffix = model["end_of_word_suffix"]
        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        tokens_by_id = {
            token_id: token for token, token_id in (ids | self.special_ids).items()
        }
        # The last entry is a null sentinel for unknown ids.
        self.tokens = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 2)), pa.large_string()
        )
        self.split_pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"][
            "Regex"
        ]
        self.text_steps = json.dumps(
            spec
            | {"added_tokens": [], "model": {"type": "BPE", "vocab": {}, "merges": []}}
        )

        # Merge ranks are keyed by the id pair packed into one integer. The arrays map each token id
        # to the merge that produced it, if any.
        self._merge_ranks: dict[int, int] = {}
        unmerged = array("i", [-1]) * len(self.tokens)
        self._ranks = unmerged
        self._heads = unmerged[:]
        self._tails = unmerged[:]
        reachable = {
            token_id
            for token, token_id in ids.items()
            if len(token.removesuffix(suffix)) == 1
        }
        for rank, merge in enumerate(model["merges"]):
            pair = merge.split(" ") if isinstance(merge, str) else merge
            left = ids[pair[0]]
            right = ids[pair[1]]
            merged = ids["".join(pair)]
            # Some tokens are unreachable because an earlier merge always crosses the boundary
            # between their two parts.
            if {left, right} <= reachable and self.can_adjoin(left, right):
                reachable.add(merged)
                self._ranks[merged], self._heads[merged], self._tails[merged] = (
                    rank,
                    left,
                    right,
                )
            self._merge_ranks[left * len(self._ranks) + right] = rank
        self.ids_by_symbols = {
            (
                _mark_word_end(token.removesuffix(suffix))
                if token.endswith(suffix)
                else token
            ): token_id
            for token, token_id in ids.items()
            if token_id in reachable
        }

    @classmethod
    def from_fields(cls, fields: dict) -> Vocabulary:
        """Rebuild a vocabulary from its ``vars``, which, unlike the class, can be broadcast."""
        vocabulary = cls.__new__(cls)
        vars(vocabulary).update(fields)
        return vocabulary

    def can_adjoin(self, left: int, right: int) -> bool:
        """Return whether the concatenated text of two tokens encodes to those same tokens.

        Undo their merges in reverse rank order. At each step, the pair at the boundary must not
        have a merge that precedes the one that consumed either token. Ties go to the leftmost.
        """
        min_rank = math.inf
        while (
            self._merge_ranks.get(left * len(self._ranks) + right, math.inf) >= min_rank
        ):
            left_rank = self._ranks[left]
            right_rank = self._ranks[right]
            if left_rank > right_rank:
                min_rank, left = left_rank, self._tails[left]
            elif right_rank >= 0:
                min_rank = right_rank + 1
                right = self._heads[right]
            else:
                return True
        return False


def encode(
    docs: DataFrame, vocabulary: Vocabulary, packed: bool = False, decoded: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``ids`` for every document, regardless of id or length.

    ``ids`` is an array or, if ``packed`` is set, the little-endian uint32 buffer that training
    loaders read. Null texts have no tokens. Special tokens are recognized in the text but never
    added. Other columns are ignored.

    Setting ``decoded`` adds the ``decoded`` column of ``decode`` without starting a second Python
    worker per task.
    """
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Output]:
        local_vocab = Vocabulary.from_fields(vocab_broadcast.value)
        encoder = _Encoder(local_vocab)
        tokens = local_vocab.tokens
        for dedup_batch in rebatch_by_size(batches, _WORD_DEDUP_BYTES):
            chunks = list(rebatch_by_size([dedup_batch], _CHUNK_BYTES))
            for chunk, ids in zip(
                chunks, encoder.encode([chunk["text"] for chunk in chunks])
            ):
                offsets, flat_ids = _unpack_ids(ids)
                yield {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "ids": (
                        ids if packed else pa.ListArray.from_arrays(offsets, flat_ids)
                    ),
                    "decoded": (
                        _decode_tokens(tokens, offsets, flat_ids) if decoded else None
                    ),
                }

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text")
    schema = f"doc_id long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return map_batches(
        texts, encode_partition, f"{schema}, decoded string" if decoded else schema
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``ids`` (array or packed) and ``decoded``, the tokens joined by spaces.

    This matches the behavior of a tokenizer file without a decoder. Special tokens are kept, null
    and unknown ids are skipped, and null ``ids`` decode to an empty string.
    """
    tokens_broadcast = encoded.sparkSession.sparkContext.broadcast(vocabulary.tokens)
    ids_type = dict(encoded.select("ids").dtypes)["ids"]

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Output]:
        for batch in rebatch_by_size(batches, _CHUNK_BYTES, "ids"):
            decoded = _decode_tokens(tokens_broadcast.value, *_unpack_ids(batch["ids"]))
            yield {"doc_id": batch["doc_id"], "ids": batch["ids"], "decoded": decoded}

    ids_df = encoded.selectExpr("bigint(doc_id) AS doc_id", "ids")
    return map_batches(
        ids_df, decode_partition, f"doc_id long, ids {ids_type}, decoded string"
    )


def _decode_tokens(
    tokens: pa.Array, offsets: np.ndarray, flat_ids: np.ndarray
) -> pa.Array:
    token_strings = tokens.take(
        np.where((flat_ids >= 0) & (flat_ids < len(tokens)), flat_ids, len(tokens) - 1)
    )
    if token_strings.null_count:
        offsets = lengths_to_offsets(
            token_strings.is_valid().to_numpy(zero_copy_only=False)
        )[offsets]
    return join_words(token_strings.drop_null(), offsets)


def _unpack_ids(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row offsets and the flattened token ids."""
    if pa.types.is_list(ids.type):
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        return lengths_to_offsets(lengths), ids.flatten().fill_null(-1).to_numpy()
    rows = [row or b"" for row in ids.to_pylist()]
    return lengths_to_offsets([len(row) // 4 for row in rows]), np.frombuffer(
        b"".join(rows), "<i4"
    )


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    options = [
        model.get(key)
        for key in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    options += [
        step.get(name) for step in steps for name in ("add_prefix_space", "use_regex")
    ]
    options += [
        token[name]
        for token in spec["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip", "normalized")
    ]
    if (
        not model.get("end_of_word_suffix")
        or (spec["normalizer"] or {}).get("normalizers") != _NORMALIZERS
        or [step["type"] for step in steps] != _PRE_TOKENIZERS
        or spec["decoder"]
        or any(options)
    ):
        raise ValueError(
            "expected a lower-casing, byte-level BPE tokenizer with word-end marks"
        )


def _iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Yield at least one slice, each small enough to convert to Python objects."""
    return (
        values.slice(start, _TRIE_WORDS)
        for start in range(0, len(values) + 1, _TRIE_WORDS)
    )


def _mark_word_end(symbols: str) -> str:
    return symbols[:-1] + chr(ord(symbols[-1]) + _WORD_END_SHIFT)


def _build_trie(words: Iterable[str]) -> dict:
    """Build a path-compressed trie from distinct words. No word may be a prefix of another.

    A node maps each edge's first symbol to its label and child, which is a node or a complete word.
    """
    root: dict = {}
    for word in words:
        node, depth = root, 0
        while edge := node.get(word[depth]):
            label, child = edge
            if not word.startswith(label, depth):
                prefix_len = 1
                while label[prefix_len] == word[depth + prefix_len]:
                    prefix_len += 1
                label, child = label[:prefix_len], {
                    label[prefix_len]: (label[prefix_len:], child)
                }
                node[word[depth]] = label, child
            node, depth = child, depth + len(label)
        node[word[depth]] = word[depth:], word
    return root


class _Encoder:
    """Per-task encoder that deduplicates whitespace-delimited spans, then the words within them."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._ids = vocabulary.ids_by_symbols
        self._longest = max(map(len, self._ids))
        self._specials = {
            text: struct.pack("<I", token_id)
            for text, token_id in vocabulary.special_ids.items()
        }
        self._special = regex.compile(r"(\L<texts>)", texts=self._specials or [" "])
        self._latin_word = regex.compile(f"{vocabulary.split_pattern}| ")
        pipeline = tokenizers.Tokenizer.from_str(vocabulary.text_steps)
        self._normalize = pipeline.normalizer.normalize_str
        self._split, self._to_symbols = (
            pipeline.pre_tokenizer[i].pre_tokenize_str for i in (0, 1)
        )
        self._can_adjoin = lru_cache(_PAIR_CACHE_SIZE)(vocabulary.can_adjoin)

    def encode(self, chunks: Sequence[pa.Array]) -> Iterator[pa.Array]:
        """Yield one array per chunk, holding the packed token ids of each text."""
        dict_chunks = [
            (pc.dictionary_encode(chunk.strings()), chunk.bounds)
            for chunk in map(WordTokens, chunks)
        ]
        spans = pc.dictionary_encode(
            pa.concat_arrays([chunk.dictionary for chunk, _ in dict_chunks])
        )
        words, counts = zip(*map(self._words, _iter_slices(spans.dictionary)))
        words = pa.concat_arrays(words)
        word_offsets = lengths_to_offsets(np.concatenate(counts))
        distinct_words = pc.unique(words).sort()
        word_ids = pa.concat_arrays(
            [self._encode_words(batch) for batch in _iter_slices(distinct_words)]
        )
        span_ids = join_words(
            word_ids.take(pc.index_in(words, distinct_words)), word_offsets, ""
        )
        dict_offsets = lengths_to_offsets(
            [len(chunk.dictionary) for chunk, _ in dict_chunks]
        )
        for (chunk, offsets), start in zip(dict_chunks, dict_offsets):
            yield join_words(
                span_ids.take(spans.indices.slice(start).take(chunk.indices)),
                offsets,
                "",
            )

    def _words(self, spans: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split spans without ASCII whitespace into words and special tokens, with per-span counts.

        Latin text needs no NFC normalization and is split in a single pass. Other text goes through
        ``tokenizers``, since only its own Unicode tables are guaranteed to reproduce its splits.
        """
        is_latin = pc.match_substring_regex(spans, _LATIN)
        for special in self._specials:
            is_latin = pc.and_not(is_latin, pc.match_substring(spans, special))
        is_latin = is_latin.to_numpy(zero_copy_only=False)
        texts = spans.to_numpy(zero_copy_only=False)
        words = self._latin_word.findall(" ".join([*texts[is_latin], ""]).lower())
        for span in texts[~is_latin]:
            for i, part in enumerate(self._special.split(span)):
                words += (
                    [part]
                    if i % 2
                    else [w for w, _ in self._split(self._normalize(part))]
                )
            words.append(" ")
        # A space terminates each span's words. Restore the input order and drop the spaces.
        words = pa.array(words, pa.large_string())
        ends = np.flatnonzero(pc.equal(words, " "))
        order = np.argsort(np.argsort(~is_latin, kind="stable"))
        counts = (np.diff(ends, prepend=-1) - 1)[order]
        return words.take(expand_ranges(ends[order] - counts, counts)), counts

    def _encode_words(self, distinct_words: pa.Array) -> pa.Array:
        """Encode a contiguous slice of sorted words to packed token ids, using a single trie."""
        words = distinct_words.to_numpy(zero_copy_only=False)
        symbols = [
            _mark_word_end(
                w if w.isascii() and w.isprintable() else self._to_symbols(w)[0][0]
            )
            for w in words
        ]
        encoded = dict(self._traverse(_build_trie(symbols)))
        ids = [
            self._specials.get(word) or encoded[key]
            for word, key in zip(words, symbols)
        ]
        return pa.array(ids, pa.large_binary())

    def _traverse(self, trie: dict) -> Iterator[tuple[str, bytes]]:
        """Traverse the trie depth first, yielding each word with its packed token ids."""
        ids, can_adjoin = self._ids, self._can_adjoin
        # The last token and its start position for each prefix on the current path.
        states: list[tuple[int, int]] = []
        stack = [(0, "", *edge) for edge in trie.values()]
        while stack:
            depth, suffix, label, child = stack.pop()
            del states[depth:]
            for end, symbol in enumerate(label, depth + 1):
                suffix = suffix[1 - self._longest :] + symbol
                for start in range(end - 1, end - len(suffix) - 1, -1):
                    token = ids.get(suffix[start - end :])
                    if token is not None and (
                        not start or can_adjoin(states[start - 1][0], token)
                    ):
                        break
                else:
                    raise ValueError(
                        "the tokenizer lacks a byte, or its merges are out of order"
                    )
                states.append((token, start))
            if isinstance(child, dict):
                stack += [(len(states), suffix, *edge) for edge in child.values()]
                continue
            reversed_ids, start = [], len(states)
            while start:
                token, start = states[start - 1]
                reversed_ids.append(token)
            yield child, struct.pack(f"<{len(reversed_ids)}I", *reversed(reversed_ids))
