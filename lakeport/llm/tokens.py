"""Token ids of whole texts with a public byte-level BPE tokenizer file."""

import os
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Memory for the ids of known words, about, and what a word takes besides its text and ids.
KNOWN_BYTES = 120_000_000
ENTRY = 200
# Words are encoded so many at a time, as the lines of one text.
LINES = 256


class _Words(dict):
    """Ids of words, each with what leads it, as little-endian 32-bit integers."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        # Strings such as <|endoftext|>, which have an id of their own.
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.line_break, self.size = self.encode(["\n"])[0], 0

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(
            texts, add_special_tokens=False)]

    def look_up(self, words: list[str]) -> list[bytes]:
        new = set(words).difference(self)
        # Joined by line breaks, empty lines would run together.
        self[""] = b""
        learnt = self._encoded(list(new - {""}))
        if self.size > KNOWN_BYTES:  # the words met first are the frequent ones, so they stay
            return [self[w] if w in self else learnt[w] for w in words]
        self.update(learnt)
        self.size += sum(len(word) + len(ids) + ENTRY for word, ids in learnt.items())
        return list(map(self.__getitem__, words))

    def _encoded(self, words: list[str]) -> dict[str, bytes]:
        found = {}
        for k in range(0, len(words), LINES):
            lines = words[k:k + LINES]
            ids = self.encode(["\n".join([*lines, ""])])[0]
            coded, start = ids.tobytes(), 0
            for word, end in zip(lines, (np.flatnonzero(ids == self.line_break[0]) * 4).tolist(),
                                 strict=True):
                found[word] = coded[start:end]
                start = end + 4
        return found


@cache
def _words(path: str) -> _Words:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return _Words(path)


def token_ids(texts: pa.Array, tokenizer_path: str) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a batch of texts in a row, and each text's number of ids.

    Equal to encoding every whole text by itself; NULL counts as empty. Byte-level
    BPE never joins text across a single space before a word or a single line
    break, so texts are cut there and every different word is encoded once. Texts
    with other white space beside a cut, or with a special token, are encoded whole.
    """
    known = _words(tokenizer_path)
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.empty(0, "<u4"), np.empty(0, np.int64)
    cut = pc.split_pattern(pc.replace_substring(texts, "\n", " \n"), " ")
    offsets = cut.offsets.to_numpy()
    firsts = offsets[:-1] - offsets[0]
    pieces = cut.flatten().dictionary_encode()
    codes = pieces.indices.to_numpy().astype(np.int64)
    words = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
    bare = [w.removeprefix("\n") for w in words]
    unsafe = np.array([not w or w[0].isspace() or w[-1].isspace() or "\r" in w
                       or any(t in w for t in known.special) for w in bare])
    whole = np.logical_or.reduceat(unsafe[codes], firsts)

    led = known.look_up(["" if u else w if len(w) < len(p) else " " + w
                         for w, p, u in zip(bare, words, unsafe.tolist(), strict=True)])
    line_break = known.line_break.tobytes()
    led = [line_break + b if len(w) < len(p) else b
           for b, w, p in zip(led, bare, words, strict=True)]
    starts = ["" if w else words[c] for w, c in zip(whole.tolist(), codes[firsts].tolist(),
                                                    strict=True)]
    opening = [line_break * s.startswith("\n") + b for s, b in zip(
        starts, known.look_up([s.removeprefix("\n") for s in starts]), strict=True)]
    for k in np.flatnonzero(whole).tolist():
        opening[k] = known.encode([texts[k].as_py()])[0].tobytes()

    codes[firsts] = len(led) + np.arange(len(firsts))
    table = led + opening
    sizes = np.fromiter(map(len, table), np.int64, len(table)) // 4
    begins = np.cumsum(sizes) - sizes
    counts = sizes[codes]
    # A text encoded whole stands in its first piece alone.
    rest = np.repeat(whole, np.diff(np.append(firsts, len(codes))))
    rest[firsts] = False
    counts[rest] = 0
    places = np.repeat(begins[codes] - (np.cumsum(counts) - counts), counts)
    places += np.arange(len(places))
    return np.frombuffer(b"".join(table), "<u4")[places], np.add.reduceat(counts, firsts)


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
