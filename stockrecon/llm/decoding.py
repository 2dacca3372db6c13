"""Turns token ids back into text, as a stream of bytes."""

from __future__ import annotations

import codecs
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# decoded bytes that are turned into text at once
DECODED_BYTES = 1 << 20


def stream_text(data: memoryview, size: int = DECODED_BYTES) -> str:
    """Bytes as text, read in slices by a decoder that keeps unfinished characters between
    them; bytes that are no UTF-8 become replacement characters."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    return "".join([decoder.decode(data[i:i + size], i + size >= len(data)) for i in range(0, len(data), size)])


def text_decoder(strings: dict[int, bytes]) -> Callable[[pa.ListArray], list[pa.Array]]:
    """A function from rows of ids to their texts; null ids give the empty text."""
    known = sorted(strings.items())
    numbers, tokens = np.array([i for i, _ in known]), pa.array([t for _, t in known], pa.large_binary())

    def run(rows: pa.ListArray) -> list[pa.Array]:
        flat = rows.flatten().to_numpy()
        places = np.minimum(np.searchsorted(numbers, flat), len(numbers) - 1)
        if (numbers[places] != flat).any():
            raise ValueError("an id is not in the vocabulary")
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(rows), 0).to_pylist()])
        if not len(flat):
            return [pa.array([""] * len(rows), pa.string())]
        # the tokens taken lie one after the other, so a text is a stretch of their bytes
        found = tokens.take(pa.array(places))
        _, offsets, data = found.buffers()
        at = np.frombuffer(offsets, dtype=np.int64)[found.offset:][ends].tolist()
        view = memoryview(data)
        return [pa.array([stream_text(view[a:b]) for a, b in zip(at, at[1:])], pa.string())]

    return run
