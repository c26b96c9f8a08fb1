"""Parameters of the MinHash / LSH near-duplicate detector and its two presets.

``JOB`` reproduces the batch clustering job: alphabetic tokens, word 3-grams,
signed big-endian SHA-1 prefixes, signed remainder then minimum, 10 bands of
3 rows. ``NOTEBOOK`` reproduces the exploratory pair finder: word tokens,
2-grams, unsigned little-endian prefixes, mask before minimum, 16 bands of 2.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class MinHashSettings:
    """How documents become signatures and band keys.

    tokenizer:   'alphabetic' (runs of alphabetic chars and ASCII digits, with a
                 leading empty token after a leading separator) or 'words'
                 (letters, numbers, underscore; never empty).
    ngram_size:  words per shingle.
    min_tokens:  documents with fewer tokens are "short": they get the
                 placeholder signature. Between ``min_tokens`` and
                 ``ngram_size`` a document yields one partial shingle.
    arithmetic:  'signed' (wrap to signed 64 bits, signed remainder, minimum,
                 then low 32 bits) or 'unsigned' (unsigned wrap, modulo, low
                 32 bits, then minimum).
    num_perm:    signature slots.
    bands, rows: band layout; band i covers slots i*rows .. (i+1)*rows - 1.
    short_docs:  'collapse' gives short documents the shared placeholder, so
                 they meet in one bucket per band; 'skip' leaves them out of
                 banding.
    """

    tokenizer: str = "alphabetic"
    ngram_size: int = 3
    min_tokens: int = 3
    arithmetic: str = "signed"
    num_perm: int = 32
    bands: int = 10
    rows: int = 3
    short_docs: str = "collapse"

    def __post_init__(self) -> None:
        if self.tokenizer not in ("alphabetic", "words"):
            raise ValueError(f"unknown tokenizer {self.tokenizer!r}")
        if self.arithmetic not in ("signed", "unsigned"):
            raise ValueError(f"unknown arithmetic {self.arithmetic!r}")
        if self.short_docs not in ("collapse", "skip"):
            raise ValueError(f"unknown short_docs mode {self.short_docs!r}")
        if self.ngram_size < 1:
            raise ValueError("ngram_size must be at least 1")
        if self.min_tokens < 1:
            raise ValueError("min_tokens must be at least 1")
        if self.num_perm < 1 or self.bands < 1 or self.rows < 1:
            raise ValueError("num_perm, bands and rows must be positive")
        if self.bands * self.rows > self.num_perm:
            raise ValueError(
                f"{self.bands} bands of {self.rows} rows need {self.bands * self.rows} slots,"
                f" but signatures have {self.num_perm}"
            )

    @property
    def placeholder(self) -> int:
        """Slot value given to every slot of a short document."""
        return -1 if self.arithmetic == "signed" else (1 << 32) - 1

    @property
    def used_slots(self) -> int:
        return self.bands * self.rows

    def with_(self, **changes) -> MinHashSettings:
        return replace(self, **changes)


def auto_band_layout(num_perm: int, bands: int) -> tuple[int, int]:
    """Derive (bands, rows) when only the band count is given.

    rows = num_perm // bands and every full band of ``rows`` consecutive slots
    is used, so 32 slots asked for 12 bands give 16 bands of 2.
    """
    if bands < 1:
        raise ValueError("bands must be positive")
    rows = num_perm // bands
    if rows == 0:
        raise ValueError(f"{bands} bands cannot be cut from {num_perm} slots")
    return num_perm // rows, rows


JOB = MinHashSettings()

NOTEBOOK = MinHashSettings(
    tokenizer="words",
    ngram_size=2,
    min_tokens=2,
    arithmetic="unsigned",
    num_perm=32,
    bands=16,
    rows=2,
)
