"""Vectorized byte-level BPE using greedy tokenization followed by validation.

A token sequence is a word's BPE encoding if and only if every adjacent pair is *compatible*:
encoding the pair's bytes yields that same pair (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). The encoder therefore proposes greedy longest matches, validates all pairs in
one batch, and falls back to BPE merges only for words with an incompatible pair.
"""

import heapq
import json
import os
import re
from collections.abc import Mapping, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from balancete.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    find_segment_indices,
    concat_ranges,
    find_run_offsets,
    split_ranges,
)
from balancete.llm.pretokens import mark_word_starts

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Words are processed in lockstep, so longer ones are matched in chunks and merged individually.
_MAX_VECTORIZED_BYTES = 64

_NONE = -1
_NO_MERGE_RANK = np.iinfo(np.int32).max


def load_tokenizer(path: str | Path | None = None) -> "Tokenizer":
    """Load a byte-level BPE file in ``tokenizers`` format, by default from ``TOKENIZER_DIR``."""
    path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    config = json.loads(path.read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or (pre_tokenizer["add_prefix_space"], pre_tokenizer.get("use_regex", True))
        != (False, True)
        or any([config["normalizer"], *map(model.get, unsupported_options)])
        or any(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in config["added_tokens"]
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    # The file stores printable non-space bytes as is and maps the rest to code points from 256 up.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    byte_decoder = dict(enumerate(sorted(set(range(256)) - set(printable)), 256))

    def to_bytes(token: str) -> bytes:
        return token.translate(byte_decoder).encode("latin-1")

    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return Tokenizer(
        {to_bytes(token): token_id for token, token_id in model["vocab"].items()},
        [(to_bytes(left), to_bytes(right)) for left, right in pairs],
        {token["content"].encode(): token["id"] for token in config["added_tokens"]},
    )


class _PairHashTable:
    """A hash table from integer pairs to integers, with vectorized lookups."""

    def __init__(self, entries: Mapping[tuple[int, int], int], default: int):
        left, right = np.array(list(entries), np.int64).reshape(-1, 2).T
        self._keys = pd.Index(left << 32 | right)
        self._values = np.array([*entries.values(), default], np.int32)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._values[self._keys.get_indexer(left.astype(np.int64) << 32 | right)]

    def get(self, left: int, right: int) -> int:
        key = left << 32 | right
        return int(self._values[self._keys.get_loc(key) if key in self._keys else -1])


class Tokenizer:
    """A BPE tokenizer with a vocabulary covering all bytes, ranked merges and special tokens.

    During encoding, token IDs are held in an array with one *slot* per input byte: each ID is
    stored in the slot of the token's first byte, and the other slots hold ``_NONE``.
    """

    def __init__(
        self,
        vocabulary: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: Mapping[bytes, int],
    ):
        self.special = dict(special_tokens)
        id_to_token = {
            token_id: token
            for token, token_id in (*vocabulary.items(), *special_tokens.items())
        }
        self._spellings = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )
        self._of_byte = np.array(
            [vocabulary[bytes([byte])] for byte in range(256)], np.int32
        )

        merge_pairs = [(vocabulary[left], vocabulary[right]) for left, right in merges]
        self._rank = _PairHashTable(
            {pair: rank for rank, pair in enumerate(merge_pairs)}, _NO_MERGE_RANK
        )
        self._merged = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )
        self._left, self._right = np.array(merge_pairs, np.int32).reshape(-1, 2).T
        self._made_at = np.full(len(self._spellings), _NONE, np.int32)
        self._made_at[self._merged] = ranks = np.arange(len(merges))
        max_child_rank = np.maximum(
            self._made_at[self._left], self._made_at[self._right]
        )
        if (max_child_rank >= ranks).any() or (
            self._made_at[self._merged] != ranks
        ).any():
            raise ValueError(
                "Each token must come from one merge, later than those of its parts"
            )

        nodes, edges = {b"": 0}, {}
        reachable_vocab = {
            id_to_token[token_id]: token_id
            for token_id in self._reachable_tokens().tolist()
        }
        for token in reachable_vocab:
            for end in range(1, len(token) + 1):
                if token[:end] not in nodes:
                    edges[nodes[token[: end - 1]], token[end - 1]] = nodes[
                        token[:end]
                    ] = len(nodes)
        self._trie_step = _PairHashTable(edges, _NONE)
        self._trie_token = np.array(
            [reachable_vocab.get(prefix, _NONE) for prefix in nodes], np.int32
        )

    def encode(self, texts: pa.Array, *, match_special: bool = True) -> pa.Array:
        """Return the token IDs of each text, treating nulls as empty.

        If ``match_special`` is false, special tokens are encoded as plain text.
        """
        data, offsets = flatten_bytes(texts)
        special_matches = self._find_special(data, offsets) if match_special else []
        special_offsets = np.array(
            [offset for span, _ in special_matches for offset in span], np.int64
        )
        is_word_start = mark_word_starts(data, np.append(offsets, special_offsets))
        for (start, end), _ in special_matches:
            is_word_start[start + 1 : end] = False
        word_offsets = np.flatnonzero(is_word_start)

        words = to_binary_array(data, word_offsets).dictionary_encode()
        word_ids = words.indices.to_numpy()
        special_by_word = {
            word_ids[find_segment_indices(word_offsets, start)]: token_id
            for (start, _), token_id in special_matches
        }
        word_tokens = self._encode_words(
            *flatten_bytes(words.dictionary), special_by_word
        ).take(words.indices)
        text_offsets = word_tokens.offsets.take(np.searchsorted(word_offsets, offsets))
        return pa.ListArray.from_arrays(text_offsets, word_tokens.values)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode lists of token IDs to bytes, treating nulls as empty and skipping unknown IDs."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._spellings))
        )
        data, token_offsets = flatten_bytes(
            self._spellings.take(pc.if_else(in_range, flat_ids, None))
        )
        return to_binary_array(
            data,
            token_offsets[lengths_to_offsets(pc.list_value_length(ids).fill_null(0))],
        )

    def propose(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokenize each word by greedy left-to-right longest match, and return the slot array."""
        slots = np.full(len(data), _NONE, np.int32)
        start, length = split_ranges(
            offsets[:-1], np.diff(offsets), _MAX_VECTORIZED_BYTES
        )
        end = start + length
        while len(start):
            match_end = start.copy()
            active = np.arange(len(start))
            node = np.zeros_like(start)
            pos = start
            while len(active):
                node = self._trie_step(node, data[pos])
                pos = pos + 1
                is_token = (node != _NONE) & (self._trie_token[node] != _NONE)
                slots[start[active[is_token]]] = self._trie_token[node[is_token]]
                match_end[active[is_token]] = pos[is_token]
                can_advance = (node != _NONE) & (pos < end[active])
                active = active[can_advance]
                node = node[can_advance]
                pos = pos[can_advance]
            start = match_end[match_end < end]
            end = end[match_end < end]
        return slots

    def compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        until: np.ndarray | int = _NO_MERGE_RANK,
    ) -> np.ndarray:
        """Check for each token pair that no merge ranked below ``until`` crosses its boundary.

        The merges that produced the two tokens are undone in reverse order. At each step, the
        tokens at the boundary must not have a merge that precedes the one just undone. Ties are
        resolved leftmost first.
        """
        is_compatible = np.ones(len(left), bool)
        pair_ids = np.arange(len(left))
        until = np.broadcast_to(until, len(left))
        while len(pair_ids):
            crosses_boundary = self._rank(left, right) < until
            is_compatible[pair_ids[crosses_boundary]] = False
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            is_pending = ~crosses_boundary & (
                np.maximum(left_rank, right_rank) != _NONE
            )
            undo_left = left_rank > right_rank
            until = np.where(undo_left, left_rank, right_rank + 1)[is_pending]
            left = np.where(undo_left, self._right[left_rank], left)[is_pending]
            right = np.where(undo_left, right, self._left[right_rank])[is_pending]
            pair_ids = pair_ids[is_pending]
        return is_compatible

    def _reachable_tokens(self) -> np.ndarray:
        """Return the IDs of tokens that encode to themselves; BPE never produces any others."""
        reachable = np.zeros(len(self._spellings), bool)
        reachable[self._of_byte] = True
        is_candidate = self.compatible(
            self._left, self._right, until=np.arange(len(self._merged))
        )
        while (
            frontier := is_candidate & reachable[self._left] & reachable[self._right]
        ).any():
            reachable[self._merged[frontier]] = True
            is_candidate &= ~frontier
        return np.flatnonzero(reachable)

    def _find_special(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[tuple, int]]:
        buffer = data.tobytes()
        found_tokens = sorted(
            (token for token in self.special if token in buffer), key=len
        )
        if not found_tokens:
            return []
        pattern = re.compile(b"|".join(map(re.escape, reversed(found_tokens))))
        matches = (
            match
            for span in pairwise(offsets)
            for match in pattern.finditer(buffer, *span)
        )
        return [(match.span(), self.special[match[0]]) for match in matches]

    def _encode_words(
        self, data: np.ndarray, offsets: np.ndarray, special_by_word: dict
    ) -> pa.Array:
        slots = self.propose(data, offsets)
        token_starts = np.flatnonzero(slots != _NONE)
        word_ids = np.repeat(
            np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets)
        )[token_starts]
        pair_indices = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        is_compatible = self.compatible(
            slots[token_starts[pair_indices]], slots[token_starts[pair_indices + 1]]
        )
        fallback_words = np.flatnonzero(
            np.bincount(word_ids[pair_indices[~is_compatible]])
        )

        starts = offsets[fallback_words]
        lengths = np.diff(offsets)[fallback_words]
        is_short = lengths <= _MAX_VECTORIZED_BYTES
        self._merge_together(data, slots, starts[is_short], lengths[is_short])
        for start, length in zip(starts[~is_short], lengths[~is_short]):
            slots[start : start + length] = self._merge_alone(
                data[start : start + length]
            )
        for word_id, token_id in special_by_word.items():
            slots[offsets[word_id] : offsets[word_id + 1]] = _NONE
            slots[offsets[word_id]] = token_id
        return pa.ListArray.from_arrays(
            lengths_to_offsets(slots != _NONE)[offsets], slots[slots != _NONE]
        )

    def _merge_together(
        self,
        data: np.ndarray,
        slots: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        """Re-encode words in place from bytes, applying each word's lowest-rank merge per round."""
        active = concat_ranges(starts, lengths)
        word_ids = np.repeat(np.arange(len(starts)), lengths)
        slots[active] = self._of_byte[data[active]]
        ranks = np.full(len(active), _NO_MERGE_RANK, np.int64)
        changed = np.arange(len(active) - 1)
        while len(active):
            changed = changed[(changed >= 0) & (changed < len(active) - 1)]
            changed = changed[word_ids[changed] == word_ids[changed + 1]]
            ranks[changed] = self._rank(
                slots[active[changed]], slots[active[changed + 1]]
            )
            offsets = find_run_offsets(word_ids)
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(active)), offsets[:-1]
            )
            has_merge = best_merges >> 32 != _NO_MERGE_RANK
            pos = best_merges[has_merge] & 0xFFFFFFFF
            slots[active[pos]], slots[active[pos + 1]] = self._merged[ranks[pos]], _NONE
            ranks[pos] = _NO_MERGE_RANK

            keep_mask = np.repeat(has_merge, np.diff(offsets))
            keep_mask[pos + 1] = False
            pos = np.cumsum(keep_mask)[pos] - 1
            active = active[keep_mask]
            word_ids = word_ids[keep_mask]
            ranks = ranks[keep_mask]
            changed = np.r_[pos - 1, pos]

    def _merge_alone(self, word: np.ndarray) -> list[int]:
        """Apply BPE merges to a single long word in near-linear time using a heap."""
        slots = self._of_byte[word].tolist()
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 1))
        ranks = [
            *self._rank(self._of_byte[word[:-1]], self._of_byte[word[1:]]).tolist(),
            _NO_MERGE_RANK,
        ]
        heap = sorted(
            rank << 32 | pos for pos, rank in enumerate(ranks) if rank != _NO_MERGE_RANK
        )
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            slots[pos], slots[right] = int(self._merged[rank]), _NONE
            ranks[pos] = ranks[right] = _NO_MERGE_RANK
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < len(word):
                    ranks[left] = self._rank.get(slots[left], slots[next_pos[left]])
                    if ranks[left] != _NO_MERGE_RANK:
                        heapq.heappush(heap, ranks[left] << 32 | left)
        return slots
