"""Layout boxes for fixed-width text, nested without copying and rendered once at the end."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

# Indentation and padding can grow quadratically with page size. If they alone would exceed this many
# characters, each gap is collapsed to a single space.
MAX_PADDING = 1 << 27

_MAYBE_NON_UNIT_WIDTH = re.compile("[^\0-˿]")


@dataclass(slots=True, eq=False)
class Box:
    """Either a leaf with ``text`` repeated on each line, or a container of ``parts`` at (column, line) offsets."""

    width: int = 0
    height: int = 0
    text: str = ""
    parts: list[tuple[int, int, Box]] = field(default_factory=list)

    @classmethod
    def of(cls, text: str, height: int = 1) -> Box:
        """Create a box from a line of text. Combining marks have width 0 and wide East Asian characters width 2."""
        special_chars = (
            _MAYBE_NON_UNIT_WIDTH.findall(text) if not text.isascii() else ()
        )
        extra_width = sum(
            (
                -1
                if unicodedata.combining(char)
                else unicodedata.east_asian_width(char) in "WF"
            )
            for char in special_chars
        )
        return cls(len(text) + extra_width, height, text)

    def place(self, column: int, line: int, part: Box) -> None:
        """Add a completed child box, which must lie right of any content on its lines. Empty boxes are ignored."""
        if part.height:
            self.parts.append((column, line, part))
            self.width, self.height = max(self.width, column + part.width), max(
                self.height, line + part.height
            )

    def _texts(self) -> Iterator[tuple[int, int, Box]]:
        stack = [(0, 0, self)]
        while stack:
            column, line, box = entry = stack.pop()
            if box.text:
                yield entry
            else:
                stack += [
                    (column + column_offset, line + line_offset, part)
                    for column_offset, line_offset, part in reversed(box.parts)
                ]

    def _padding(self) -> int:
        """Return an upper bound on the total number of characters preceding the last text of each line."""
        starts = np.zeros(self.height, np.int64)
        for column, line, box in self._texts():
            np.maximum(
                starts[line : line + box.height],
                column,
                out=starts[line : line + box.height],
            )
        return int(starts.sum())

    def paint(self) -> str:
        """Render the box as a string, with spaces between texts and no trailing padding."""
        aligned = (
            self.width * self.height <= MAX_PADDING or self._padding() <= MAX_PADDING
        )
        lines = [[] for _ in range(self.height)]
        line_ends = [0] * self.height
        for column, top, box in self._texts():
            for line in range(top, top + (box.height if aligned else 1)):
                lines[line].append(
                    " " * (column - line_ends[line] if aligned else bool(lines[line]))
                    + box.text
                )
                line_ends[line] = column + box.width
        return "\n".join(map("".join, lines))
