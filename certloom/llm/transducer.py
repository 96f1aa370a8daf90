"""A minimal acyclic finite-state transducer (FST) that maps words to token id sequences.

Each arc consumes one byte and emits ids; a final arc consumes the end-of-word label. Ids are emitted as
soon as they are unambiguous, which lets words with a common suffix share their remaining arcs.

The file is a single little-endian int64 array, searched in place: the start state, the number of arcs,
the sorted arc keys (state * 257 + byte), their target states, their output offsets, and the output ids.
"""

from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from certloom.llm.batches import take_rows, utf8_bytes
from certloom.shipping import register_module_by_value

register_module_by_value(__name__)

_END = 256
_LABELS = 257
_FINAL_STATE = 0

_Arc = tuple[int, tuple[int, ...], int]


def compile_transducer(lexicon: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build and serialize the minimal transducer that maps exactly the words in `lexicon` to their ids."""
    states: dict[tuple[_Arc, ...], int] = {(): _FINAL_STATE}

    def build_state(
        entries: list[tuple[bytes, tuple[int, ...]]], n_consumed: int, n_emitted: int
    ) -> int:
        """Return the state reached after the entries' common byte and id prefixes, reusing equivalent states."""
        arcs = []
        for byte, group in groupby(
            entries, key=lambda entry: entry[0][n_consumed : n_consumed + 1]
        ):
            group = list(group)
            output_prefix = (
                commonprefix([ids for _, ids in group])
                if len(group) > 1
                else group[0][1]
            )
            target = (
                build_state(group, n_consumed + 1, len(output_prefix))
                if byte
                else _FINAL_STATE
            )
            arcs.append((byte[0] if byte else _END, output_prefix[n_emitted:], target))
        return states.setdefault(tuple(sorted(arcs)), len(states))

    start_state = build_state(
        sorted((word, tuple(ids)) for word, ids in lexicon.items()), 0, 0
    )
    keys, targets, offsets, outputs = [], [], [0], []
    for arcs, state in states.items():
        for label, ids, target in arcs:
            keys.append(state * _LABELS + label)
            targets.append(target)
            outputs += ids
            offsets.append(len(outputs))
    return np.array(
        [start_state, len(keys), *keys, *targets, *offsets, *outputs], "<i8"
    ).tobytes()


class Transducer:
    """A compiled transducer, memory-mapped so that all workers on a host share one copy."""

    def __init__(self, path: str):
        data = np.asarray(np.memmap(path, "<i8", "r"))
        self.start, n_arcs = data[:2]
        sections = np.split(data[2:], [n_arcs, 2 * n_arcs, 3 * n_arcs + 1])
        self.keys, self.targets, self.output_offsets, self.outputs = sections

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a mask of known words and their ids as a ragged array. Vectorized over words, one byte per step."""
        data, offsets = utf8_bytes(words)
        labels = np.insert(data.astype(np.int16), offsets[1:], _END)
        offsets = offsets + np.arange(len(offsets))
        traversed_arcs = np.zeros(len(labels), np.int32)
        is_known = np.zeros(len(words), bool)
        active_words = np.arange(len(words))
        positions = offsets[:-1]
        states = np.full(len(words), self.start)
        while len(active_words) and len(self.keys):
            lookup_keys = states * _LABELS + labels[positions]
            arcs = np.searchsorted(self.keys, lookup_keys).clip(max=len(self.keys) - 1)
            has_arc = self.keys[arcs] == lookup_keys
            states = self.targets[arcs]
            traversed_arcs[positions] = arcs
            is_known[active_words[has_arc & (states == _FINAL_STATE)]] = True
            is_active = has_arc & (states != _FINAL_STATE)
            active_words = active_words[is_active]
            positions = positions[is_active] + 1
            states = states[is_active]
        arcs, arc_offsets = take_rows(traversed_arcs, offsets, np.flatnonzero(is_known))
        ids, id_offsets = take_rows(self.outputs, self.output_offsets, arcs)
        return is_known, ids.astype(np.int32), id_offsets[arc_offsets]
