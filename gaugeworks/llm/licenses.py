"""Detect licence notices by aligning text against templates with the patience diff algorithm."""

import re
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Sequence
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.llm.frames import text_or_empty
from gaugeworks.llm.license_texts import COMMON_LICENSES, LicenseTemplate

_WORD_PATTERN = re.compile(r"[^\W_]+")
_NOTICES_SCHEMA = "array<struct<license: string, coverage: double, n_words: long, start: long, end: long>>"
_NOTICE_ARROW_TYPE = pa.struct(
    [("license", pa.string()), ("coverage", pa.float64())]
    + [(name, pa.int64()) for name in ("n_words", "start", "end")]
)


class Notice(NamedTuple):
    """A text span matching `n_words` words of a template; `coverage` is the fraction matched."""

    license: str
    coverage: float
    n_words: int
    start: int
    end: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = COMMON_LICENSES,
    min_coverage: float = 0.8,
    text_col: str = "text",
) -> DataFrame:
    """Add a `notices` column listing every licence notice in the full text, ordered by position.

    Each notice has its `license`, the fraction (`coverage`) and count (`n_words`) of template words
    matched in order, and its `[start, end)` span in code points. Matching ignores case, punctuation
    and line breaks, and inserted words may lengthen a notice by 50%. Overlaps are resolved by the
    highest count of matched minus missed words, then the shorter span, then template order.

    A null or empty text has no notices. Rows are processed independently, without a shuffle.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must lie above 0 and not above 1.")
    matchers = [_TemplateMatcher(template, min_coverage) for template in templates]

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_find_notices(text, matchers) for text in texts.to_pylist()],
            pa.list_(_NOTICE_ARROW_TYPE),
        )

    text = F.make_valid_utf8(text_or_empty(text_col))
    return docs.withColumn("notices", F.arrow_udf(scan, _NOTICES_SCHEMA)(text))


def patience_alignment(
    text: Sequence[str], template: Sequence[str]
) -> list[tuple[int, int]]:
    """Align two word sequences and return the matching position pairs in ascending order.

    Words that occur exactly once in each are candidate anchors, and their longest increasing
    subsequence is kept. Each gap between anchors is aligned the same way, since more words are
    unique within it. A gap without anchors falls back to matching equal words at its ends.
    """
    pairs = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        text_start, text_end, template_start, template_end = gaps.pop()
        template_positions = _unique_word_positions(
            template, template_start, template_end
        )
        text_positions = _unique_word_positions(text, text_start, text_end).items()
        anchors = _longest_increasing_subsequence(
            [
                (pos, template_positions[w])
                for w, pos in text_positions
                if w in template_positions
            ]
        )
        if not anchors and text_start < text_end and template_start < template_end:
            if text[text_start] == template[template_start]:
                anchors = [(text_start, template_start)]
            elif text[text_end - 1] == template[template_end - 1]:
                anchors = [(text_end - 1, template_end - 1)]
        if anchors:
            pairs += anchors
            boundaries = [
                (text_start - 1, template_start - 1),
                *anchors,
                (text_end, template_end),
            ]
            new_gaps = (
                (a + 1, b, c + 1, d)
                for (a, c), (b, d) in zip(boundaries, boundaries[1:])
            )
            gaps += [(a, b, c, d) for a, b, c, d in new_gaps if a < b and c < d]
    return sorted(pairs)


def _unique_word_positions(
    words: Sequence[str], start: int, end: int
) -> dict[str, int]:
    counts = Counter(words[start:end])
    return {words[pos]: pos for pos in range(start, end) if counts[words[pos]] == 1}


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops, chains = [], [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile + 1 : pile + 2] = [(pair, chains[pile])]
    longest, node = [], chains[-1]
    while node:
        pair, node = node
        longest.append(pair)
    return longest[::-1]


def _tokenize(text: str) -> list[str]:
    return " ".join(_WORD_PATTERN.findall(text)).lower().split()


class _TemplateMatcher:
    """Matcher for one template, with cheap prefilters that skip most texts and positions."""

    def __init__(self, template: LicenseTemplate, min_coverage: float):
        self.license = template.license
        self.words = _tokenize(template.text)
        self.key_words, self.counts = set(_tokenize(template.key_words)), Counter(
            self.words
        )
        if not self.words or not self.key_words <= set(self.words):
            raise ValueError(
                f"The template of {self.license} is empty or lacks a key word."
            )
        self.needed = ceil(round(min_coverage * len(self.words), 9))
        self.openers = set(self.words[: len(self.words) - self.needed + 1])
        self.width = len(self.words) * 3 // 2 + 2

    def may_match(self, distinct_words: set[str]) -> bool:
        return (
            self.key_words <= distinct_words
            and sum(w in distinct_words for w in self.words) >= self.needed
        )

    def matches(self, words: list[str]) -> Iterator[Notice]:
        """Yield matches using a sliding window, so anchor words stay unique at any text length."""
        start = 0
        while start < len(words):
            notice = (
                self._match_at(words, start) if words[start] in self.openers else None
            )
            if notice:
                yield notice
            is_verbatim = (
                notice
                and notice.n_words == len(self.words) == notice.end - notice.start
            )
            start = notice.end if is_verbatim else start + 1

    def _match_at(self, words: list[str], start: int) -> Notice | None:
        window = words[start : start + self.width]
        if not self.key_words.issubset(window):
            return None
        if (self.counts & Counter(window)).total() < self.needed:
            return None
        # Trailing text can repeat a notice's words and cause bad anchors, so also try without it.
        short_window = window[: len(self.words)]
        full_window = window
        pairs = max(
            (
                patience_alignment(candidate, self.words)
                for candidate in (short_window, full_window)
            ),
            key=len,
        )
        if len(pairs) < self.needed or not self.key_words <= {
            window[pos] for pos, _ in pairs
        }:
            return None
        span = start + pairs[0][0], start + pairs[-1][0] + 1
        return Notice(self.license, len(pairs) / len(self.words), len(pairs), *span)


def _find_notices(text: str, matchers: list[_TemplateMatcher]) -> list[Notice]:
    words = _tokenize(text)
    distinct_words = set(words)
    candidates = [
        (
            len(matcher.words) - 2 * notice.n_words,
            notice.end - notice.start,
            template_idx,
            notice,
        )
        for template_idx, matcher in enumerate(matchers)
        if matcher.may_match(distinct_words)
        for notice in matcher.matches(words)
    ]
    if not candidates:
        return []
    spans = [match.span() for match in _WORD_PATTERN.finditer(text)]
    notices, is_covered = [], bytearray(len(words))
    for _, length, _, notice in sorted(candidates):
        if not any(is_covered[notice.start : notice.end]):
            is_covered[notice.start : notice.end] = b"\1" * length
            with_char_offsets = notice._replace(
                start=spans[notice.start][0], end=spans[notice.end - 1][1]
            )
            insort(notices, with_char_offsets, key=lambda n: n.start)
    return notices
