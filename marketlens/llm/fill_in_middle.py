"""Rearranging texts so that a model learns to fill in a missing middle.

A text is cut in two places into prefix, middle and suffix, and written with marks before
each part and the middle last.  A whole slice of texts is rearranged at once: the cuts say by
how much each part moves, differences of these shifts are noted where the parts begin, their
running sum gives every byte its shift, and one scatter writes all outputs.  The way back
finds the marks, works out the same shifts and gathers the bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.words import bound_batches, slices

#: Marks before prefix, suffix and middle.
MARKS = ("<P>", "<S>", "<M>")
_MARK_BYTES = np.frombuffer("".join(MARKS).encode(), dtype=np.uint8).reshape(3, 3)
#: Of 100 texts, how many are rearranged, and how many of these begin with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20
FORMS = ("plain", "psm", "spm")
#: Order in which each form writes prefix (0), suffix (1) and middle (2); plain texts have no marks.
_ORDER = np.array([[0, 2, 1], [0, 1, 2], [1, 0, 2]])


def _letters(data: np.ndarray) -> np.ndarray:
    low = data | 32
    return (low >= 97) & (low <= 122)


def token_starts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each token, and the number of tokens before each text.

    A token is a run of ASCII letters or any other single character.
    """
    letter = _letters(data)
    new = (data & 0xC0) != 0x80
    new[1:] &= ~(letter[1:] & letter[:-1])
    inner = bounds[:-1]
    new[inner[inner < len(data)]] = True
    starts = np.flatnonzero(new)
    return starts, np.searchsorted(starts, bounds)


def _holds_mark(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which texts contain one of the marks."""
    held = np.zeros(len(bounds) - 1, dtype=bool)
    for at in _marks(data):
        row = np.searchsorted(bounds, at, "right") - 1
        # A mark that runs over the end of its text is none.
        held[row[at + 3 <= bounds[row + 1]]] = True
    return held


def _marks(data: np.ndarray) -> list[np.ndarray]:
    """Places of each mark."""
    opened = np.flatnonzero(data[:-2] == _MARK_BYTES[0, 0]) if len(data) > 2 else np.zeros(0, int)
    opened = opened[data[opened + 2] == _MARK_BYTES[0, 2]]
    return [opened[data[opened + 1] == mark[1]] for mark in _MARK_BYTES]


def _shifts(parts: np.ndarray, length: int, at: np.ndarray) -> np.ndarray:
    """The shift of every byte, from the first byte (``parts``) of each part and its new place (``at``).

    Parts are in order; of parts that begin at one place, all but the last are empty.
    """
    steps = np.zeros(length + 1, dtype=np.int64)
    shift = (at - parts).ravel()
    np.add.at(steps, parts.ravel(), np.diff(shift, prepend=0))
    return np.cumsum(steps[:-1])


def _places(sizes: np.ndarray, form: np.ndarray, begin: np.ndarray, mark: int) -> np.ndarray:
    """Where prefix, suffix and middle of each text begin in its output, after their marks."""
    order = _ORDER[form]
    own = np.take_along_axis(sizes, order, 1)
    marks = np.where(form > 0, mark, 0)[:, None]
    ends = np.cumsum(own + marks, 1)
    out = np.empty_like(sizes)
    np.put_along_axis(out, order, ends - own + begin[:, None], 1)
    return out


def rearrange(data: np.ndarray, cuts: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Outputs of consecutive texts and their bounds.

    ``cuts`` has the first byte of prefix, middle and suffix, and the end, of each text;
    ``form`` indexes ``FORMS``.
    """
    sizes = np.diff(cuts, axis=1)[:, [0, 2, 1]]
    bounds = np.concatenate([[0], np.cumsum(sizes.sum(1) + 9 * (form > 0))])
    places = _places(sizes, form, bounds[:-1], 3)
    out = np.empty(bounds[-1], dtype=np.uint8)
    out[np.arange(len(data)) + _shifts(cuts[:, :3], len(data), places[:, [0, 2, 1]])] = data
    marked = places[form > 0]
    out[marked[:, :, None] - 3 + np.arange(3)] = _MARK_BYTES
    return out, bounds


def restore(data: np.ndarray, bounds: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts from which ``rearrange`` made these outputs, and their bounds."""
    marked = np.flatnonzero(form > 0)
    begin = np.repeat(bounds[:-1, None], 3, 1)  # of prefix, suffix and middle
    for part, at in enumerate(_marks(data)):
        # Plain texts may hold marks of their own.
        row = np.searchsorted(bounds, at, "right") - 1
        own = (form[row] > 0) & (at + 3 <= bounds[row + 1])
        begin[row[own], part] = at[own] + 3
    order = _ORDER[form[marked]]
    ordered = np.take_along_axis(begin[marked], order, 1)
    ends = np.concatenate([ordered[:, 1:] - 3, bounds[marked + 1][:, None]], 1)
    sizes = np.zeros((len(form), 3), dtype=np.int64)
    sizes[:, 0] = np.diff(bounds)
    own = np.empty_like(ordered)
    np.put_along_axis(own, order, ends - ordered, 1)
    sizes[marked] = own
    restored = np.concatenate([[0], np.cumsum(sizes.sum(1))])
    # Text order is prefix, middle, suffix.
    parts = restored[:-1, None] + np.concatenate([np.zeros((len(form), 1), int), np.cumsum(sizes[:, [0, 2]], 1)], 1)
    shift = _shifts(parts, int(restored[-1]), begin[:, [0, 2, 1]])
    return data[np.arange(restored[-1]) + shift], restored


def _strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]).cast(pa.string())


def _draws(key: Column, seed: int) -> list[Column]:
    """Four unsigned 32-bit numbers from a hash of ``key``, the same in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rearrange every text; returns ``doc_id, n, form, prefix_chars, middle_chars, output`` for each row.

    Cuts fall between tokens (runs of ASCII letters, or single other characters), of which the
    text has ``n``; cuts and form depend on ``seed`` and id alone.  ``form`` is ``psm``, ``spm``
    or ``plain``: texts that stay as they are, among them all that are empty or hold a mark.
    These have no ``prefix_chars`` and ``middle_chars``.  NULL counts as empty; rows without
    an id are cut as if it were empty; repeated rows give equal results; an empty table
    gives an empty one.  Other columns play no part.  A text is never split between tasks, so
    memory follows the longest one.
    """
    rows = bound_batches(docs).select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.array(*_draws(F.col(id_col), seed)).alias("draws"))
    schema = T.StructType([rows.schema["doc_id"], *T.StructType.fromDDL(
        "n long, form string, prefix_chars long, middle_chars long, output string").fields])

    def run(batches):
        for batch, data, bounds in slices(batches, "text"):
            draws = batch.column("draws").flatten().to_numpy().reshape(-1, 4)
            starts, first = token_starts(data, bounds)
            n = np.diff(first)
            plain = (n == 0) | _holds_mark(data, bounds) | (draws[:, 2] % 100 >= REARRANGED)
            form = np.where(plain, 0, np.where(draws[:, 3] % 100 < SUFFIX_FIRST, 2, 1))
            cut = np.sort(draws[:, :2] % (n + 1)[:, None], 1)
            cut[plain] = 0
            # A cut after the last token is at the end of the text.
            at = np.append(starts, len(data))[np.minimum(first[:-1, None] + cut, len(starts))]
            cuts = np.concatenate([bounds[:-1, None], np.minimum(at, bounds[1:, None]), bounds[1:, None]], 1)
            output, ends = rearrange(data, cuts, form)
            chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[cuts]
            yield pa.record_batch([batch.column("doc_id"), pa.array(n), pa.array(np.array(FORMS)[form]),
                                   pa.array(chars[:, 1] - chars[:, 0], mask=plain), pa.array(chars[:, 2] - chars[:, 1], mask=plain),
                                   _strings(output, ends)], schema.names)

    return rows.mapInArrow(run, schema)


def restore_texts(rearranged: DataFrame, output_col: str = "output", form_col: str = "form") -> DataFrame:
    """Add ``restored``, the text from which each output was made, rebuilt from output and form alone.

    NULL outputs count as empty.  A column that is already called ``restored`` is replaced.
    """
    kept = rearranged.drop("restored")
    schema = T.StructType([*kept.schema.fields, T.StructField("restored", T.StringType())])

    def run(batches):
        for batch, data, bounds in slices(batches, output_col):
            form = np.array([FORMS.index(f) for f in batch.column(form_col).to_pylist()], dtype=np.int64)
            yield pa.record_batch([*batch.columns, _strings(*restore(data, bounds, form))], schema.names)

    return bound_batches(kept).mapInArrow(run, schema)
