"""Detect secrets in text with regex rules for known formats and a token-efficiency heuristic.

A BPE vocabulary has long tokens for natural text but none for random strings. Words and names
average three or more characters per token, while a random key averages fewer than two.
"""

import base64
import re
from collections.abc import Iterator
from functools import lru_cache, partial

import tiktoken
from pyspark.sql import DataFrame

from foldersift.llm.spans import Span, with_spans

BASE_RULES = {
    "assign": re.compile(
        r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        re.ASCII | re.IGNORECASE,
    ),
    "access": re.compile(r"(AKIA[A-Z0-9]{14,})"),
    "hex": re.compile(r"([0-9a-f]{16,})"),
}
BASE_KINDS = tuple(BASE_RULES)
KINDS = (*BASE_KINDS, "random")

MIN_ASSIGNED_CHARS = 12

_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
_PREFILTER_PATTERN = r"[:=]|AKIA|[0-9a-f]{16}|[A-Za-z0-9+/_-]{20}"

# Known false positives: strings that may tokenize poorly but are not secrets.
_ALLOWLIST_PATTERN = re.compile(
    r"""
      (?:0x)?(?:[0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{64}|[0-9A-Fa-f]{128})   # digest
    | (?:md5|sha[0-9]+)-.+                                                          # named digest
    | .*[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}.*                      # UUID
    | [0-7][0-9A-HJKMNP-TV-Z]{25}                                                   # ULID
    | [A-Z]{0,4}[0-9/_+TZ-]+                                                        # number, time
    | (?:[/_+-]*+(?:[A-Z]?[a-z]++|[A-Z]++)?+[0-9]*+(?:[/_+-]++|\Z))++               # words, path
    | [a-z]*+(?:[A-Z]{1,5}[a-z]{2,}+[0-9]{0,4}+[/_-]?)++[A-Z]{0,4}                  # camel case
    """,
    re.VERBOSE,
)
_ALLOWLIST_CONTEXT_PATTERN = re.compile(
    r"(?:base64,|\b(?:checksum|commit|digest|etag|hash|md5|sha-?[0-9]+|uuid)\W{1,4})\Z",
    re.I,
)
_CONTEXT_CHARS = 16
_MIN_DISTINCT_CHARS = 8

# The pre-tokenization pattern used to train byte-level vocabularies of the GPT-2 family.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# BPE merging is quadratic in the length of a run, so long strings are tokenized in chunks.
_PART_CHARS = 1024


def find_secrets(
    docs: DataFrame, ranks_file: str, max_chars_per_token: float = 1.9
) -> DataFrame:
    """Return ``docs`` with a ``spans`` column locating the secrets in each ``text``.

    A span's score is its value's characters per token under the tiktoken vocabulary in
    ``ranks_file``, which must be readable on every executor. The base kinds are always reported:
    ``assign`` (name and value), ``access`` and ``hex``. Any other run of 20 or more key characters
    is ``random`` if it scores at most ``max_chars_per_token`` and is not a digest or identifier.

    Rows are processed independently without a shuffle, so duplicates and null ids are preserved.
    Null and empty texts have no spans, and long texts are scanned in full. An existing ``spans``
    column is replaced, all other columns are kept, and empty input gives an empty result.
    """
    detector = partial(
        secret_spans, ranks_file=ranks_file, max_chars_per_token=max_chars_per_token
    )
    return with_spans(docs, detector, _PREFILTER_PATTERN)


def secret_spans(
    text: str, ranks_file: str, max_chars_per_token: float = 1.9
) -> Iterator[Span]:
    unmatched_mask = bytearray(b"\1") * len(text)
    for kind, rule in BASE_RULES.items():
        for match in rule.finditer(text):
            if len(match[1]) >= MIN_ASSIGNED_CHARS:
                start, end = match.span()
                unmatched_mask[start:end] = bytes(end - start)
                yield Span(
                    start, end, kind, chars_per_token(match[1], ranks_file), True
                )
    for match in _CANDIDATE.finditer(text):
        start, end = match.span()
        if any(unmatched_mask[start:end]) and not _is_false_positive(match):
            score = chars_per_token(match[0], ranks_file)
            if score <= max_chars_per_token:
                yield Span(start, end, "random", score, False)


def chars_per_token(value: str, ranks_file: str) -> float:
    encode = _load_encoding(ranks_file).encode_ordinary
    chunks = (
        value[start : start + _PART_CHARS]
        for start in range(0, len(value), _PART_CHARS)
    )
    return len(value) / sum(len(encode(chunk)) for chunk in chunks)


def _is_false_positive(match: re.Match) -> bool:
    context_start = max(match.start() - _CONTEXT_CHARS, 0)
    context_match = _ALLOWLIST_CONTEXT_PATTERN.search(
        match.string, context_start, match.start()
    )
    low_entropy = len(set(match[0])) < _MIN_DISTINCT_CHARS
    return bool(
        context_match
        or low_entropy
        or _ALLOWLIST_PATTERN.fullmatch(match[0].rstrip("="))
    )


@lru_cache(maxsize=2)
def _load_encoding(ranks_file: str) -> tiktoken.Encoding:
    with open(ranks_file, "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    return tiktoken.Encoding(
        ranks_file,
        pat_str=_PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
