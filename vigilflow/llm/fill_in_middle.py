"""Fill-in-the-middle training texts: cut a text into prefix, middle and suffix and move the middle to the end.

Cuts fall between lines. One ``fullmatch`` of ``(unit)*`` keeps every repetition
of its group, so the ends of that group are the number of lines and both cut
offsets at once.

Four numbers from a hash of the seed and the document's id decide on the cuts, on
whether the text is changed at all, and on the order of its parts, so a rerun gives
the same texts:

* ``psm``: prefix, suffix, middle, each after its own mark;
* ``spm``: suffix, prefix, middle;
* ``plain``: the text as it was. Texts that are empty or hold a mark always stay plain.

A null text counts as empty and a null id as an id without digits. Rows with equal
ids are cut by the same numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Possessive repetition: a line never needs to be given back, so long texts keep no way back either.
LINES = regex.compile(r"([^\n]*+\n|[^\n]++)*+")

_RESULT = pa.struct([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()),
                     ("output", pa.string())])


@dataclass(frozen=True)
class Marks:
    """The strings that announce prefix, suffix and middle.

    None may end with its own beginning or another's, or a text's last letters
    could complete a mark before the real one.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        marks = (self.prefix, self.suffix, self.middle)
        overlap = any(a[-n:] == b[:n] for a in marks for b in marks for n in range(1, min(len(a), len(b)) + (a != b)))
        within = any(a != b and a in b for a in marks for b in marks)
        if not all(marks) or len(set(marks)) < len(marks) or overlap or within:
            raise ValueError("marks must be three different strings that don't overlap")

    def in_text(self, text: str) -> bool:
        return self.prefix in text or self.suffix in text or self.middle in text


def _numbers(seed: int, key: object) -> tuple[int, int, int, int]:
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    return tuple(int.from_bytes(digest[at:at + 4], "big") for at in (0, 4, 8, 12))


def rearrange(text: str, key: object, seed: int, changed: int, suffix_first: int, marks: Marks) -> dict:
    """The training text of one document; ``changed`` and ``suffix_first`` are percentages."""
    ends = LINES.fullmatch(text).ends(1)
    one, other, change, order = _numbers(seed, key)
    if not text or marks.in_text(text) or change % 100 >= changed:
        return {"n": len(ends), "form": "plain", "prefix_chars": None, "middle_chars": None, "output": text}
    first, second = sorted((one % (len(ends) + 1), other % (len(ends) + 1)))
    cut, end = (ends[lines - 1] if lines else 0 for lines in (first, second))
    prefix, middle, suffix = marks.prefix + text[:cut], marks.middle + text[cut:end], marks.suffix + text[end:]
    form = "spm" if order % 100 < suffix_first else "psm"
    return {"n": len(ends), "form": form, "prefix_chars": cut, "middle_chars": end - cut,
            "output": (suffix + prefix if form == "spm" else prefix + suffix) + middle}


def restore(output: str, form: str, marks: Marks) -> str:
    """The original text of a training text."""
    if form == "plain":
        return output
    first, second = (marks.suffix, marks.prefix) if form == "spm" else (marks.prefix, marks.suffix)
    one, rest = output.removeprefix(first).split(second, 1)
    other, middle = rest.split(marks.middle, 1)
    return other + middle + one if form == "spm" else one + middle + other


def transformed(text: Column, key: Column, seed: int = 0, changed: int = 100, suffix_first: int = 50,
                marks: Marks = Marks()) -> Column:
    """A struct of ``n`` lines, ``form``, ``prefix_chars`` and ``middle_chars`` (null if plain) and the ``output`` text."""

    @F.arrow_udf("struct<n long, form string, prefix_chars long, middle_chars long, output string>")
    def rearranged(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, keys in batches:
            yield pa.array([rearrange(t.as_py() or "", k.as_py(), seed, changed, suffix_first, marks)
                            for t, k in zip(texts, keys, strict=True)], _RESULT)

    return rearranged(text, key)


def restored(output: Column, form: Column, marks: Marks = Marks()) -> Column:
    """The original texts, from the training texts and their forms alone."""

    @F.arrow_udf("string")
    def original(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for outputs, forms in batches:
            yield pa.array([restore(o.as_py(), f.as_py(), marks) for o, f in zip(outputs, forms, strict=True)], pa.string())

    return original(output, form)
