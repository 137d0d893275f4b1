"""Token ids of whole batches of texts, each distinct word encoded only once.

A cut in front of a space that a visible character follows never splits a pre-token, unless the
space stands in the middle of white space. So texts are cut into words there, the distinct words of a
slice of the batch are encoded together, and every text's ids are put together from its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from featuresynth.llm.byte_bpe import PRETOKEN_PATTERN
from featuresynth.llm.words import release_memory

# Characters of text encoded together; a longer text makes a slice of its own.
SLICE_CHARS = 4_000_000

_CUT = "\0"
_WHITE = r"[\s\x0b\x1c-\x1f\x{85}\pZ]"
# A space after white space with no visible character behind it, or the cut mark itself.
_WHOLE_ONLY = rf"{_WHITE} ({_WHITE}|\z)|\x00"


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``starts[i]`` to ``starts[i] + counts[i]``, one after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def _joined_text(words: pa.Array) -> str:
    _, offsets, data = words.buffers()
    bounds = np.frombuffer(offsets, np.int64)[words.offset:words.offset + len(words) + 1]
    return data[bounds[0]:bounds[-1]].to_pybytes().decode() if len(words) else ""


class WordwiseEncoder:
    """Encodes lists of texts by one vocabulary, whose positions are ranks and ids."""

    def __init__(self, vocabulary: list[bytes]):
        import tiktoken

        self._whole = tiktoken.Encoding(
            "ranks", pat_str=PRETOKEN_PATTERN, special_tokens={},
            mergeable_ranks={token: rank for rank, token in enumerate(vocabulary)})
        self._lengths = np.array([len(token) for token in vocabulary], np.int64)

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self._whole.encode_ordinary(text), np.uint32)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words, one word after the other, and the number of ids of each."""
        # Words that start with a space and a visible character keep their ids when joined.
        joined = pc.match_substring_regex(words, r"^ [!-~\p{L}\p{N}]").to_numpy(zero_copy_only=False)
        ids = [self._encode(_joined_text(words.filter(pa.array(joined))))]
        word_ends = np.cumsum(pc.binary_length(words).to_numpy(zero_copy_only=False)[joined])
        ends = np.searchsorted(np.cumsum(self._lengths[ids[0]]), word_ends) + 1
        counts = np.zeros(len(words), np.int64)
        counts[joined] = np.diff(ends, prepend=0)
        starts = np.zeros(len(words), np.int64)
        starts[joined] = ends - counts[joined]
        at = len(ids[0])
        for i in np.flatnonzero(~joined):
            ids.append(self._encode(words[i].as_py()))
            starts[i], counts[i] = at, len(ids[-1])
            at += len(ids[-1])
        return np.concatenate(ids)[ranges(starts, counts)], counts

    def _slice_ids(self, texts: list[str]) -> list[np.ndarray]:
        whole = pc.match_substring_regex(pa.array(texts, pa.large_string()), _WHOLE_ONLY)
        out = [self._encode(t) if w else None for t, w in zip(texts, whole.to_pylist())]
        rest = [i for i, ids in enumerate(out) if ids is None]
        if not rest:
            return out
        marked = pa.array([texts[i].replace(" ", _CUT + " ") for i in rest], pa.large_string())
        words = pc.split_pattern(marked, _CUT)
        distinct = words.flatten().dictionary_encode()
        ids, counts = self._encode_words(distinct.dictionary)
        which = distinct.indices.to_numpy()
        flat = ids[ranges((np.cumsum(counts) - counts)[which], counts[which])]
        word_ends = np.concatenate([[0], np.cumsum(counts[which])])
        text_ends = word_ends[words.offsets.to_numpy()[1:]]
        for i, found in zip(rest, np.split(flat, text_ends[:-1])):
            out[i] = found
        return out

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in order; NULL counts as the empty text."""
        some: list[str] = []
        size = 0
        for text in texts:
            some.append(text.as_py() or "")
            size += len(some[-1])
            if size >= SLICE_CHARS:
                yield from self._slice_ids(some)
                some, size = [], 0
        yield from self._slice_ids(some)
        release_memory()
