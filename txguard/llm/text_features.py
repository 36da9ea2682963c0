"""Dense features of texts: what share of a text is capitals, signs, repeats and so on.

Texts are handled as UTF-8 bytes in blocks, so that whole-array steps do the work.
Null and empty texts have the same features.
"""

from collections.abc import Iterator

import numpy as np

from txguard.llm.shingles import PUNCTUATION, mix

_BLOCK = 1 << 18
_BYTE = np.arange(256)
_UPPER = (_BYTE >= 65) & (_BYTE <= 90)
_LOWER = (_BYTE >= 97) & (_BYTE <= 122)
_DIGIT = (_BYTE >= 48) & (_BYTE <= 57)
_SPACE = np.isin(_BYTE, [0x20, *range(0x09, 0x0E)])
_LETTER = _UPPER | _LOWER | (_BYTE >= 128)
_SIGN = ~(_LETTER | _DIGIT | _SPACE)
#: Byte classes that are counted, each over all bytes of a text.
_CLASSES = np.stack([_UPPER, _DIGIT, _SPACE, _SIGN, _BYTE == 10, np.isin(_BYTE, [33, 63]), np.isin(_BYTE, [44, 46]),
                     np.isin(_BYTE, [124, 92, 47, 95, 60, 62, 123, 125])], axis=1).astype(np.float64)
_FOLD = np.where(_UPPER, _BYTE + 32, _BYTE).astype(np.uint8)

FEATURES = ["capitals", "digits", "spaces", "signs", "line_breaks", "exclamations", "stops", "code_signs",
            "length", "word_length", "repeats", "distinct", "top_word", "signs_in_words", "sign_runs", "words_a_line"]


class Block:
    """Some texts, their bytes and their words (runs of letters and digits, A-Z lower-cased)."""

    def __init__(self, raws: list[bytes]):
        self.starts = np.cumsum([0] + [len(r) + 1 for r in raws])
        self.raw = np.frombuffer(b"\n".join(raws) + b"\n" + bytes(8), dtype=np.uint8)
        self.folded = _FOLD[self.raw]
        gap = np.concatenate([[True], PUNCTUATION[self.raw[:-8]], [True]])
        edge = np.flatnonzero(gap[1:] != gap[:-1])
        self.first, self.last = edge[::2], edge[1::2]
        self.bounds = np.searchsorted(self.first, self.starts)

    def heads(self) -> np.ndarray:
        """The first eight bytes of each word as a number, the first byte lowest; zeros fill short words."""
        code = np.zeros(len(self.first), dtype=np.uint64)
        length = self.last - self.first
        for k in range(8):
            code |= np.where(length > k, self.folded[self.first + k], 0).astype(np.uint64) << np.uint64(8 * k)
        return code

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sums of one value a word, over each text."""
        total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]


def blocks(texts: list[str | None]) -> Iterator[Block]:
    held, size = [], 0
    for text in texts:
        raw = (text or "").encode("utf-8", "surrogatepass")
        if held and size + len(raw) > _BLOCK:
            yield Block(held)
            held, size = [], 0
        held.append(raw)
        size += len(raw) + 1
    if held:
        yield Block(held)


def describe(block: Block) -> np.ndarray:
    """A row of ``FEATURES`` for each text of the block."""
    texts = len(block.starts) - 1
    counts = np.stack([np.bincount(block.raw[a: b - 1], minlength=256)
                       for a, b in zip(block.starts[:-1], block.starts[1:], strict=True)]) @ _CLASSES
    length = np.diff(block.starts) - 1
    words = np.diff(block.bounds)
    spans = block.last - block.first
    heads = mix(block.heads() ^ (spans.astype(np.uint64) << np.uint64(56)))
    same = np.concatenate([[False], heads[1:] == heads[:-1]]) if len(heads) else np.zeros(0, bool)
    kinds, top = np.zeros(texts), np.zeros(texts)
    for i, (a, b) in enumerate(zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist(), strict=True)):
        if b > a:
            own = np.sort(heads[a:b])
            turns = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1], [True]]))
            kinds[i], top[i] = len(turns) - 1, np.diff(turns).max()
    letter, sign = _LETTER[block.raw], _SIGN[block.raw]
    inside = np.flatnonzero(letter[:-2] & (sign | _DIGIT[block.raw])[1:-1] & letter[2:])
    runs = np.flatnonzero(sign[:-1] & sign[1:])
    per_text = lambda at: np.diff(np.searchsorted(at, block.starts))
    some, many = np.maximum(length, 1), np.maximum(words, 1)
    lines = counts[:, 4] + 1
    return np.column_stack([
        counts / some[:, None], np.log1p(length), block.sums(spans) / many, block.sums(same) / many,
        np.log1p(kinds) / np.log1p(many), top / many, per_text(inside) / many, per_text(runs) / many,
        np.log1p(words / lines)])
