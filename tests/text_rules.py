"""A slow, independent statement of the text rules: plain character scanning, no regex.

Used only by the tests, to check the Spark expressions against whole tables and random text.
"""

from __future__ import annotations

import unicodedata

PUNCTUATION = set("!\"#$%&'()*+,-./:;<=>?@[]^_`{|}~")
MARKS = set(",.!?:;")
BREAKERS = MARKS | {"_"}


def is_word(ch: str) -> bool:
    return ch == "_" or unicodedata.category(ch)[0] in "LN"


def strip_urls(text: str) -> str:
    out = []
    i = 0
    n = len(text)
    while i < n:
        if text.startswith("http://", i) or text.startswith("https://", i):
            j = i
            while j < n and text[j] != "\n":
                j += 1
            while j < n and text[j] in "\r\n":
                j += 1
            i = j
            continue
        out.append(text[i])
        i += 1
    return "".join(out)


def strip_leading_punct(text: str) -> str:
    out = []
    i = 0
    n = len(text)
    while i < n:
        opens = i == 0 or text[i - 1] == " "
        if opens and text[i] in PUNCTUATION:
            j = i
            while j < n and text[j] in PUNCTUATION:
                j += 1
            if j < n and is_word(text[j]):
                i = j
                continue
            last_underscore = max((k for k in range(i + 1, j) if text[k] == "_"), default=None)
            if last_underscore is not None:
                i = last_underscore
                continue
        out.append(text[i])
        i += 1
    return "".join(out)


def clean(text: str | None) -> str | None:
    if text is None:
        return None
    text = strip_urls(text.lower())
    text = text.replace("\n", " ").replace("\t", " ")
    return strip_leading_punct(text)


def tokens(text: str | None) -> list[str]:
    cleaned = clean(text)
    if cleaned is None:
        return []
    out = []
    i = 0
    n = len(cleaned)
    while i < n:
        ch = cleaned[i]
        if ch in MARKS:
            out.append(ch)
            i += 1
        elif is_word(ch):
            j = i
            while j < n and is_word(cleaned[j]):
                j += 1
            if j + 1 < n and cleaned[j] in PUNCTUATION and is_word(cleaned[j + 1]):
                k = j + 1
                while k < n and is_word(cleaned[k]):
                    k += 1
                out.append(cleaned[i:k])
                i = k
            else:
                out.append(cleaned[i:j])
                i = j
        else:
            i += 1
    return out


def unigrams(toks: list[str]) -> list[str]:
    return [t for t in toks if t not in BREAKERS]


def ngrams(toks: list[str], n: int) -> list[str]:
    return ["_".join(toks[i:i + n]) for i in range(len(toks) - n + 1)
            if not any(t in BREAKERS for t in toks[i:i + n])]


def bag(text: str | None) -> list[str]:
    t = tokens(text)
    return unigrams(t) + ngrams(t, 2) + ngrams(t, 3)
