"""Token ids of whole texts by a public tokenizer file, as bytes, with a bounded per-process memory of words.

The tokenizer never joins characters across white space, so a text's ids are
those of its words in order. Words repeat far more often than texts, so each
worker process remembers the ids of the words it has met.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable

import numpy as np

#: Words remembered per worker process; beyond it the memory starts anew.
REMEMBERED_WORDS = 1_000_000

_PUNCTUATION = b"!#$%&*,.:;?|"
#: White space beyond ASCII.
_OTHER_SPACE = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")

_words: dict[str, dict[bytes, bytes]] = {}
_tokenizers: dict = {}


def _tokenizer(path: str):
    if path not in _tokenizers:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        _tokenizers[path] = Tokenizer.from_file(path)
    return _tokenizers[path]


def _encode(path: str, texts: list[str]) -> list[bytes]:
    found = _tokenizer(path).encode_batch_fast(texts, add_special_tokens=False)
    return [np.array(e.ids, dtype="<u4").tobytes() for e in found]


def _encode_words(path: str, words: list[bytes], together: int = 1000) -> dict[bytes, bytes]:
    """Ids per word. Words of letters only are encoded many to a text, as each is one word to the tokenizer too."""
    texts = b" ".join(words).decode().split(" ") if words else []
    known: dict[bytes, bytes] = {}
    other = [i for i, text in enumerate(texts) if not text.isalpha()]
    letters = [i for i, text in enumerate(texts) if text.isalpha()]
    groups = [letters[i : i + together] for i in range(0, len(letters), together)]
    found = _tokenizer(path).encode_batch([" ".join([texts[i] for i in group]) for group in groups], add_special_tokens=False)
    for group, encoding in zip(groups, found, strict=True):
        number = np.array(encoding.word_ids)
        if number[-1] + 1 != len(group):  # a letter that changes into two when lower-cased
            other += group
            continue
        ids = np.array(encoding.ids, dtype="<u4").tobytes()
        ends = (4 * np.searchsorted(number, np.arange(len(group) + 1))).tolist()
        known.update(zip([words[i] for i in group], [ids[a:b] for a, b in zip(ends, ends[1:], strict=False)], strict=True))
    known.update(zip([words[i] for i in other], _encode(path, [texts[i] for i in other]), strict=True))
    return known


def token_bytes(path: str, texts: Iterable[str | None]) -> list[bytes]:
    """Per text: its ids as little-endian unsigned 32-bit integers, without special tokens; NULL has none.

    Fits tokenizers that lower-case, drop white space and treat letters and
    punctuation as separate words.
    """
    known = _words.setdefault(path, {})
    if len(known) > REMEMBERED_WORDS:
        known.clear()
    out: list[bytes] = []
    split: dict[int, list[bytes]] = {}
    for at, text in enumerate(texts):
        text = text or ""
        content = text.encode()
        out.append(b"")
        if b"<|" in content or not text.isascii() and _OTHER_SPACE.search(text):
            out[at] = _encode(path, [text])[0]  # a special token's text, or white space beyond ASCII
        else:
            split[at] = content.lower().split()
    new = set().union(*split.values()) - known.keys()
    # Punctuation that ends a word is a word of its own to the tokenizer.
    cut = {w: w[len(core) :] for w in new if w != (core := w.rstrip(_PUNCTUATION)) and core[-1:].isalpha()}
    missing = (new - cut.keys()) | {w[: -len(end)] for w, end in cut.items()} | set(cut.values())
    known.update(_encode_words(path, list(missing - known.keys())))
    known.update({w: known[w[: -len(end)]] + known[end] for w, end in cut.items()})
    for at, words in split.items():
        out[at] = b"".join(map(known.__getitem__, words))
    return out
