"""The letters of texts inside a task: their scripts, the words that they form, and their hashed n-grams."""

from collections.abc import Iterator, Sequence

import numpy as np

from kinfold.llm.arrays import lengths_to_offsets, code_points, concat_ranges

# The main Unicode blocks of each script, by first and last code point. All other letters count as one more script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02FF), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0x20000, 0x323AF)],
}

# Script 0 stands for what is no letter, and script 1 for letters outside all ranges.
NUM_SCRIPTS = len(SCRIPT_RANGES) + 2

# A longer run of letters, as in scripts without spaces, counts as several words.
MAX_WORD_LENGTH = 64

# N-grams have up to ORDERS letters, and are hashed into CELLS cells.
NUM_NGRAM_ORDERS = 4
_HASH_BITS = 17
NUM_HASH_BUCKETS = 2**_HASH_BITS

# No code point from here on is a letter.
_CODE_POINT_LIMIT = 0x40000


class Alphabet:
    """The script and the lower case of every code point."""

    def __init__(self):
        everything = np.arange(_CODE_POINT_LIMIT + 1, dtype=np.uint32).view("U1")
        self.scripts = np.ones(len(everything), np.uint8)
        for number, blocks in enumerate(SCRIPT_RANGES.values(), 2):
            for first, last in blocks:
                self.scripts[first : last + 1] = number
        self.scripts *= np.strings.isalpha(everything)
        self.lower = np.strings.lower(everything).view(np.uint32)


class Letters:
    """The letters of some texts, end to end. A word is a run of letters of one script.

    ``word_bounds`` divides the letters into words and ``text_bounds`` the words into texts. A letter's ``places``
    entry, less its text's ``text_offsets`` entry, is where it stands in that text.
    """

    def __init__(self, texts: Sequence[str], alphabet: Alphabet):
        codes = np.minimum(code_points(" ".join(texts)), _CODE_POINT_LIMIT)
        scripts = alphabet.scripts.take(codes)
        self.places = np.flatnonzero(scripts)
        self.scripts, self._codes = scripts[self.places], alphabet.lower.take(
            codes[self.places]
        )
        opens = np.append(np.diff(scripts, prepend=np.uint8(0))[self.places] != 0, True)
        runs = np.flatnonzero(opens)
        cuts = (np.diff(runs) - 1) // MAX_WORD_LENGTH
        opens[np.repeat(runs[:-1], cuts) + concat_ranges(1, cuts) * MAX_WORD_LENGTH] = (
            True
        )
        self.word_bounds = np.flatnonzero(opens)
        self.text_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        self.text_bounds = np.searchsorted(
            self.places[self.word_bounds[:-1]], self.text_offsets
        )

    @classmethod
    def in_windows(
        cls, text: str, alphabet: Alphabet, size: int
    ) -> Iterator[tuple[int, "Letters"]]:
        """The whole words of one text, at most ``size`` characters at a time, and where each window starts."""
        start = 0
        while start < len(text):
            window = text[start : start + size]
            letters = cls([window], alphabet)
            begins, ends = letters.word_spans()
            if len(ends) and ends[-1] == size:
                window = window[: begins[-1]]
                letters = cls([window], alphabet)
            yield start, letters
            start += len(window)

    def word_spans(self) -> np.ndarray:
        """The places at which the words begin, and those after their ends."""
        return np.stack(
            [
                self.places[self.word_bounds[:-1]],
                self.places[self.word_bounds[1:] - 1] + 1,
            ]
        )

    def cells(self) -> Iterator[np.ndarray]:
        """For each order, the cell of the n-gram that ends at each letter. N-grams stay within their word."""
        single = self._codes * np.uint32(2)
        single[self.word_bounds[1:] - 1] += 1
        gram = np.zeros_like(single)
        for order in range(NUM_NGRAM_ORDERS):
            gram = np.roll(gram, 1)
            gram[self.word_bounds[:-1]] = order << 24
            gram = (gram + single) * np.uint32(0x9E3779B1)
            yield gram >> 32 - _HASH_BITS
