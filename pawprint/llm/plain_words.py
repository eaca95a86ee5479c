"""Words of letters and digits, cut from UTF-8 bytes.

ASCII letters count as lower case, every other ASCII character but a digit separates words,
and characters beyond ASCII belong to words.
"""

from __future__ import annotations

from collections.abc import Iterator

_PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else ord(" ") for b in range(256)).lower()
# Longer texts are cut into words run by run, so that memory doesn't grow with a text.
RUN_BYTES = 1 << 20


def word_runs(text: bytes, overlap: int = 0) -> Iterator[tuple[int, int, list[bytes]]]:
    """The words of a text in runs: the number of the run's first word, how many words it repeats, and the run.

    Each run repeats the last ``overlap`` words of the one before.
    """
    if len(text) <= RUN_BYTES:
        yield 0, 0, text.translate(_PLAIN).split()
        return
    plain, first, repeated, at = text.translate(_PLAIN), 0, [], 0
    while at < len(plain):
        end = plain.find(b" ", at + RUN_BYTES) + 1 or len(plain)
        words = repeated + plain[at:end].split()
        yield first, len(repeated), words
        repeated = words[len(words) - overlap :] if len(words) > overlap else words
        first, at = first + len(words) - len(repeated), end
