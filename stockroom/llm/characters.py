"""Texts as arrays of code points."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def code_points(text: str) -> np.ndarray:
    """The text in lower case, one code point per character of the original."""
    # Only this letter would become two.
    return np.frombuffer(text.replace("İ", "i").lower().encode("utf-32-le", "surrogatepass"), np.uint32)


def character_table(belongs: Callable[[str], bool]) -> np.ndarray:
    """Whether each code point belongs to a class; built once and sent along, as it takes a while."""
    return np.array([belongs(chr(code)) for code in range(0x110000)])
