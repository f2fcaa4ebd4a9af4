"""A byte-level BPE vocabulary that pre-tokenizes text, merges each word's bytes into token IDs, and decodes IDs."""

import heapq
import json
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from tokenizers import pre_tokenizers

from foldwise.llm.text import code_points, expand_ranges, map_characters
from foldwise.llm.transducer import byte_view

# Words of up to this many bytes use vectorised matrix merging. Longer words are merged individually with a heap.
_MATRIX_BYTES = 128

_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")
_LETTER, _NUMBER, _SIGN, _BLANK = range(4)


def _classify_char(character: str) -> int:
    # Unicode versions disagree on what counts as a letter, so defer to the library that defines the file format.
    pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    examples = {_LETTER: "a", _NUMBER: "1", _SIGN: "!"}
    return next(
        (
            kind
            for kind, c in examples.items()
            if len(pre_tokenizer.pre_tokenize_str(c + character)) == 1
        ),
        _BLANK,
    )


def _byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping used by the tokenizer file.

    Visible Latin-1 bytes represent themselves. The others are assigned consecutive characters starting at U+0100.
    """
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return {
        chr(256 + remapped.index(byte) if byte in remapped else byte): byte
        for byte in range(256)
    }


@dataclass(frozen=True)
class Vocabulary:
    """BPE tables. ``pairs`` holds the sorted merge keys, ``ranks`` their priorities, and ``merged`` the IDs by rank."""

    spellings: pa.BinaryArray
    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    added: dict[str, int]

    @classmethod
    def from_json(cls, tokenizer_json: str) -> "Vocabulary":
        """Parse the contents of a ``tokenizer.json``. Raises ``ValueError`` unless it is plain byte-level BPE."""
        spec = json.loads(tokenizer_json)
        model, pre_tokenizer, added = (
            spec["model"],
            spec.get("pre_tokenizer") or {},
            spec.get("added_tokens", []),
        )
        unsupported_options = [
            spec.get("normalizer"),
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex", True),
            *map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            ),
            *(
                token.get(option)
                for token in added
                for option in ("single_word", "lstrip", "rstrip")
            ),
        ]
        if (
            model.get("type") != "BPE"
            or pre_tokenizer.get("type") != "ByteLevel"
            or any(unsupported_options)
        ):
            raise ValueError(
                "only byte-level BPE without a normalizer or further options is supported"
            )

        alphabet, ids = _byte_alphabet(), model["vocab"]
        added = {token["content"]: token["id"] for token in added}
        bytes_by_id = {
            token_id: bytes(map(alphabet.get, token))
            for token, token_id in ids.items()
            if token not in added
        }
        bytes_by_id |= {token_id: token.encode() for token, token_id in added.items()}
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        pairs = np.array(
            [ids[left] << 32 | ids[right] for left, right in merges], np.int64
        )
        return cls(
            pa.array(
                [
                    bytes_by_id.get(token_id, b"")
                    for token_id in range(max(bytes_by_id) + 2)
                ],
                pa.binary(),
            ),
            np.array([ids[character] for character in alphabet], np.int32),
            np.sort(pairs),
            np.argsort(pairs).astype(np.int32),
            np.array([ids[left + right] for left, right in merges], np.int32),
            added,
        )

    @property
    def blank_id(self) -> int:
        """A sentinel ID outside the vocabulary that decodes to an empty string and is never merged."""
        return len(self.spellings) - 1

    def split(self, texts: list[str]) -> tuple[pa.BinaryArray, np.ndarray]:
        """Pre-tokenize texts, returning the words and the offsets that delimit each text's words.

        A word is an added token, an English contraction, or a run of letters, numbers or symbols with an optional
        leading space. Any remaining whitespace forms separate runs.
        """
        joined = "".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        codes = code_points(joined)
        kinds = map_characters(codes, _classify_char, np.uint8)
        added_starts, added_ends = self._added_spans(texts, text_offsets)
        is_hard_boundary = np.zeros(len(codes) + 1, bool)
        is_hard_boundary[np.concatenate([text_offsets, added_starts, added_ends])] = (
            True
        )

        is_word_start = is_hard_boundary.copy()
        is_word_start[1:-1] |= kinds[1:] != kinds[:-1]
        last_whitespace = np.flatnonzero(
            (kinds[:-1] == _BLANK) & (kinds[1:] != _BLANK) & ~is_hard_boundary[1:-1]
        )
        is_word_start[last_whitespace] = True
        is_word_start[last_whitespace[codes[last_whitespace] == ord(" ")] + 1] = False
        starts, ends = (
            np.array([match.span() for match in _CONTRACTION.finditer(joined)], int)
            .reshape(-1, 2)
            .T
        )
        is_contraction = (
            is_word_start[starts]
            & ~is_hard_boundary[starts + 1]
            & ~is_hard_boundary[ends - 1]
        )
        (
            is_word_start[starts[is_contraction] + 1],
            is_word_start[ends[is_contraction]],
        ) = (False, True)
        is_word_start[
            expand_ranges(added_starts + 1, added_ends - added_starts - 1)[1]
        ] = False

        data = joined.encode()
        boundaries = np.flatnonzero(is_word_start)
        byte_offsets = np.flatnonzero(
            np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80
        )
        buffers = [
            None,
            pa.py_buffer(byte_offsets[boundaries].astype(np.int32)),
            pa.py_buffer(data),
        ]
        return pa.Array.from_buffers(
            pa.binary(), len(boundaries) - 1, buffers
        ), np.searchsorted(boundaries, text_offsets)

    def _added_spans(self, texts: list[str], text_offsets: np.ndarray) -> np.ndarray:
        pattern = re.compile(
            "|".join(map(re.escape, sorted(self.added, key=len, reverse=True)))
            or "(?!)"
        )
        spans = [
            offset + np.array(m.span())
            for offset, text in zip(text_offsets, texts)
            for m in pattern.finditer(text)
        ]
        return np.array(spans, int).reshape(-1, 2).T

    def merge(self, words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Repeatedly merge each word's highest-priority pair (the leftmost on ties) until no merge applies.

        Returns parallel arrays of word indices and token IDs, with token order preserved within each word.
        """
        data, offsets = byte_view(words)
        lengths = np.diff(offsets)
        no_merge_rank = len(self.ranks)
        output_word_idx = [np.zeros(0, int)]
        ids = [np.zeros(0, np.int32)]
        for long_idx in np.flatnonzero(lengths > _MATRIX_BYTES):
            ids.append(
                self._merge_by_heap(
                    self.byte_ids[data[offsets[long_idx] : offsets[long_idx + 1]]]
                )
            )
            output_word_idx.append(np.full(len(ids[-1]), long_idx))

        # Each merge removes one symbol, moving the word to the next narrower matrix. Rows end with ``blank_id``.
        max_width = lengths.max(where=lengths <= _MATRIX_BYTES, initial=0)
        word_idx, symbols, ranks = output_word_idx[0], *np.zeros(
            (2, 0, max_width + 1), np.int32
        )
        for width in range(max_width, 0, -1):
            new_word_idx = np.flatnonzero(lengths == width)
            new_symbols = np.full(
                (len(new_word_idx), width + 1), self.blank_id, np.int32
            )
            new_symbols[:, :-1] = self.byte_ids[
                data[offsets[new_word_idx, None] + np.arange(width)]
            ]
            word_idx = np.concatenate([word_idx, new_word_idx])
            symbols = np.vstack([symbols, new_symbols])
            ranks = np.vstack(
                [ranks, self._rank(new_symbols, np.roll(new_symbols, -1, axis=1))]
            )
            merge_pos = ranks.argmin(axis=1)
            best_ranks = ranks[np.arange(len(word_idx)), merge_pos]
            can_merge = best_ranks < no_merge_rank
            output_word_idx.append(np.repeat(word_idx[~can_merge], width))
            ids.append(symbols[~can_merge, :-1].ravel())
            keep_mask = can_merge[:, None] & (
                np.arange(width + 1) != merge_pos[:, None] + 1
            )
            symbols = symbols[keep_mask].reshape(-1, width)
            ranks = ranks[keep_mask].reshape(-1, width)
            word_idx = word_idx[can_merge]
            merge_pos = merge_pos[can_merge]
            rows = np.arange(can_merge.sum())
            symbols[rows, merge_pos] = self.merged[best_ranks[can_merge]]
            for changed_pos in (np.maximum(merge_pos - 1, 0), merge_pos):
                ranks[rows, changed_pos] = self._rank(
                    symbols[rows, changed_pos], symbols[rows, changed_pos + 1]
                )
        return np.concatenate(output_word_idx), np.concatenate(ids)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        pair_idx = np.searchsorted(self.pairs[:-1], keys)
        return np.where(
            self.pairs[pair_idx] == keys, self.ranks[pair_idx], len(self.ranks)
        )

    def _merge_by_heap(self, byte_ids: np.ndarray) -> np.ndarray:
        symbols = [*byte_ids.tolist(), self.blank_id]
        prev_pos = list(range(-1, len(byte_ids)))
        next_pos = list(range(1, len(symbols) + 1))
        heap = []

        def push_candidate(pos: int) -> None:
            pair = symbols[pos] << 32 | symbols[next_pos[pos]]
            pair_idx = self.pairs.searchsorted(pair)
            if pair_idx < len(self.pairs) and self.pairs.item(pair_idx) == pair:
                heapq.heappush(heap, (self.ranks.item(pair_idx), pos, pair))

        for pos in range(len(byte_ids)):
            push_candidate(pos)
        while heap:
            rank, pos, pair = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if symbols[pos] << 32 | symbols[right_pos] == pair:
                symbols[pos], symbols[right_pos] = self.merged.item(rank), symbols[-1]
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_candidate(pos)
                if pos:
                    push_candidate(prev_pos[pos])
        return np.array(
            [symbol for symbol in symbols if symbol != symbols[-1]], np.int32
        )

    def spell(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token IDs to text. Null and unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        data, offsets = byte_view(
            self.spellings.take(
                np.where(flat_ids < 0, self.blank_id, flat_ids.clip(max=self.blank_id))
            )
        )
        ends = offsets[np.cumsum(ids.value_lengths().fill_null(0).to_numpy())].tolist()
        return pa.array(
            [
                str(data[start:end], "utf-8", "replace")
                for start, end in zip([0, *ends], ends)
            ],
            pa.string(),
        )
