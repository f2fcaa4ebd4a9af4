"""A minimal acyclic transducer from words to ID lists (Mihov and Maurel, 2001), stored as one Arrow table of arcs.

Each arc emits the ID prefix shared by all words reachable through it. The remaining output then depends only on a
word's suffix, so equal suffixes share states. The table is memory-mapped and read in place, so all workers on a machine
share one copy.
"""

from collections.abc import Mapping, Sequence
from itertools import count, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

# An arc's input is end-of-word (0) or a byte (1 to 256). Arcs are sorted by their key, state * N_SYMBOLS + symbol.
N_SYMBOLS = 257

_ARC_SCHEMA = pa.schema(
    {"key": pa.int64(), "target": pa.int32(), "output": pa.list_(pa.int32())}
)


def byte_view(words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-copy views of a binary array's data and offsets buffers."""
    _, offsets, data = words.buffers()
    return np.frombuffer(data or b"", np.uint8), np.frombuffer(
        offsets, np.int32, len(words) + 1, 4 * words.offset
    )


class Transducer:
    """A finite-state transducer that starts in the highest-numbered state and accepts in state 0."""

    def __init__(self, arcs: pa.RecordBatch):
        self.arcs = arcs

    @classmethod
    def compile(cls, entries: Mapping[bytes, Sequence[int]]) -> "Transducer":
        states: dict[tuple, int] = {(): 0}

        def build_state(
            state_entries: list[tuple[bytes, tuple]], depth: int, n_emitted: int
        ) -> int:
            arcs = []
            for byte, branch in groupby(
                state_entries, key=lambda entry: entry[0][depth : depth + 1]
            ):
                branch = list(branch)
                output_prefix = (
                    commonprefix([ids for _, ids in branch])
                    if len(branch) > 1
                    else branch[0][1]
                )
                transition = (
                    (byte[0] + 1, build_state(branch, depth + 1, len(output_prefix)))
                    if byte
                    else (0, 0)
                )
                arcs.append((*transition, output_prefix[n_emitted:]))
            return states.setdefault(tuple(arcs), len(states))

        build_state(sorted((word, tuple(ids)) for word, ids in entries.items()), 0, 0)
        rows = [
            (state * N_SYMBOLS + symbol, *rest)
            for arcs, state in states.items()
            for symbol, *rest in arcs
        ]
        return cls(
            pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_ARC_SCHEMA)))
        )

    @classmethod
    def memory_mapped(cls, path: str) -> "Transducer":
        return cls(pa.ipc.open_file(pa.memory_map(path)).get_batch(0))

    def to_bytes(self) -> bytes:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, _ARC_SCHEMA) as writer:
            writer.write_batch(self.arcs)
        return sink.getvalue().to_pybytes()

    def look_up(
        self, words: pa.BinaryArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up a batch of non-empty words with a vectorised traversal.

        Returns a mask of the words found, the word index of each output ID, and the output IDs in order.
        """
        found = np.zeros(len(words), bool)
        if not len(words) or not len(self.arcs):
            return found, np.zeros(0, int), np.zeros(0, np.int32)
        keys = self.arcs["key"].to_numpy()
        targets = self.arcs["target"].to_numpy()
        data, offsets = byte_view(words)
        word_idx = np.arange(len(words))
        state = np.full(len(words), keys[-1] // N_SYMBOLS)
        visited_arcs = []
        for depth in count():
            positions = offsets[word_idx] + depth
            at_end = positions == offsets[word_idx + 1]
            probe_keys = state * N_SYMBOLS + np.where(
                at_end, 0, data.take(positions, mode="clip").astype(int) + 1
            )
            arc_idx = np.searchsorted(keys, probe_keys)
            has_arc = keys.take(arc_idx, mode="clip") == probe_keys
            found[word_idx[has_arc & at_end]] = True
            visited_arcs.append(np.stack([word_idx[has_arc], arc_idx[has_arc]]))
            word_idx = word_idx[has_arc & ~at_end]
            state = targets[arc_idx[has_arc & ~at_end]].astype(int)
            if not len(word_idx):
                break
        word_idx, arc_idx = np.concatenate(visited_arcs, axis=1)
        outputs = self.arcs["output"].take(arc_idx[found[word_idx]])
        return (
            found,
            np.repeat(word_idx[found[word_idx]], np.diff(outputs.offsets)),
            outputs.flatten().to_numpy(),
        )
