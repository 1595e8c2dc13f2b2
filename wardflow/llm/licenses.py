"""Detect license notices using conditional compression.

For each keyword match, every template gets a surrounding window of about its own size. The window
is compressed once on its own and once with the template as a raw Zstandard dictionary. A template
that occurs in the window reduces the compressed size, even if rewrapped or lightly reworded.

Templates are ranked by bytes saved, which puts a full notice ahead of the shorter ones it contains.
Compression barely distinguishes "version 2" from "version 3" or detects an added "not", so
candidates are verified word by word, in rank order, until one matches exactly. The best verified
match is reported with its differences. There is no minimum threshold on bytes saved.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from difflib import SequenceMatcher
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from wardflow.llm.corpus import select_texts
from wardflow.llm.license_texts import TEMPLATES, LicenseTemplate
from wardflow.llm.tasks import rows_to_columns, map_slices

# Keywords that may indicate a license notice. Every template must contain at least one.
LICENSE_KEYWORD_PATTERN = (
    r"licen[sc]e|copyright|rights\W+reserved|permission|redistribut|public\W+domain"
    r"|creative\W+commons|cc\W+by|cc0"
)

# Words that distinguish licenses or change their meaning. Version numbers are also significant.
_SIGNIFICANT_WORDS = frozenset(
    "not no never nor neither without except only lesser library affero nc nd sa noncommercial "
    "noderivatives noderivs sharealike commercial".split()
)
_NEGATIONS = frozenset({"not", "never", "longer"})
_SPELLING_VARIANTS = {"licence": "license", "licenced": "licensed"}
# Captures a number (without any "version" prefix) or a word.
_WORD = re.compile(
    r"(?:v(?:ersion)?\W{0,3})?(\d+(?:\.\d+)*)|([^\W\d_]+)", re.IGNORECASE
)

_FINDINGS_SCHEMA = (
    "doc_id long, license string, verdict string, start long, end long, saved_bytes long, "
    "similarity double, missing_words string, added_words string"
)
_MIN_COVERAGE = 0.9
_MIN_SIMILARITY = 0.7
# Below the minimum coverage, a notice counts as shortened if one passage matches at least this
# many words and half of the template.
_MIN_SHORTENED_WORDS = 15
_MAX_INSERTION_WORDS = 8
# Character allowance per word, including indentation and comment markers.
_CHARACTERS_PER_WORD = 14
# A sentence begins after a full stop or a blank line, or with a line that starts with a capital.
_SENTENCE_BREAK = re.compile(r"[.!?;]\W*\s|\n\W*\n|\n\W*(?=[A-Z])")


@dataclass(frozen=True)
class Finding:
    """A license notice at character range ``[start, end)`` and its differences from the template.

    The ``verdict`` is "exact", "reworded", or "altered" if a difference may change the terms.
    """

    license: str
    verdict: str
    start: int
    end: int
    saved_bytes: int
    similarity: float
    missing_words: str
    added_words: str


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    cues: str = LICENSE_KEYWORD_PATTERN,
) -> DataFrame:
    """Return ``doc_id`` and the ``Finding`` fields for each license notice anywhere in a text.

    A row with no notice, including null or empty text, produces one row with null finding fields.
    Rows are scanned independently with no shuffle, so duplicate rows and null ids pass through.
    If several templates match a passage, the one with the most matching and fewest differing words
    is chosen, with ties broken by compression rank. Empty input returns no rows.
    """
    templates = tuple(templates)
    _get_scanner(templates, cues)

    def scan_batch(batch: pa.RecordBatch) -> dict:
        scanner, rows = _get_scanner(templates, cues), []
        has_keyword = pc.match_substring_regex(
            batch["text"], cues, ignore_case=True
        ).to_pylist()
        for i, doc_id in enumerate(batch["doc_id"].to_pylist()):
            findings = scanner.scan(batch["text"][i].as_py()) if has_keyword[i] else []
            rows += [(doc_id, *astuple(finding)) for finding in findings] or [
                (doc_id, *[None] * 8)
            ]
        return rows_to_columns(rows, _FINDINGS_SCHEMA)

    return map_slices(select_texts(docs), scan_batch, _FINDINGS_SCHEMA)


class _Word(NamedTuple):
    text: str
    start: int
    end: int


def _words(text: str, start: int = 0, end: int | None = None) -> list[_Word]:
    words = []
    for match in _WORD.finditer(text, start, len(text) if end is None else end):
        word = match[1].removesuffix(".0") if match[1] else match[2].lower()
        words.append(_Word(_SPELLING_VARIANTS.get(word, word), *match.span()))
    return words


def _encode_words(words: Sequence[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    # Pad the dictionary because Zstandard does not search its last bytes for matches.
    raw_dict = zstandard.ZstdCompressionDict(
        dictionary + bytes(8), zstandard.DICT_TYPE_RAWCONTENT
    )
    # Negative levels leave literals uncompressed, so any savings come from dictionary matches.
    params = zstandard.ZstdCompressionParameters.from_level(-1, min_match=4)
    return zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=params)


class _Match(NamedTuple):
    """A template match at ``[start, end)``, with its ``shared`` word count and differences."""

    start: int
    end: int
    shared: int
    missing: list[str]
    added: list[str]

    @property
    def merit(self) -> int:
        return 2 * self.shared - len(self.missing) - len(self.added)

    @property
    def similarity(self) -> float:
        return 2 * self.shared / (2 * self.shared + len(self.missing) + len(self.added))

    @property
    def is_shortened(self) -> bool:
        return self.shared < _MIN_COVERAGE * (self.shared + len(self.missing))

    def verdict(self, negations: Sequence[str]) -> str:
        significant = (_SIGNIFICANT_WORDS | _NEGATIONS) & {
            *self.missing,
            *self.added,
            *negations,
        }
        if (
            significant
            or self.is_shortened
            or any(word[0].isdigit() for word in self.missing)
        ):
            return "altered"
        return "reworded" if self.missing or self.added else "exact"


class _CompiledTemplate:
    """A template prepared for dictionary compression and word-by-word comparison.

    ``reach`` is its window size in words: before the keyword, and from the keyword onward.
    """

    def __init__(self, template: LicenseTemplate, keyword_pattern: re.Pattern) -> None:
        words = _words(template.text)
        self.license = template.license
        self.words = [word.text for word in words]
        self.compressor = _build_compressor(_encode_words(self.words))
        keyword_indices = [
            _word_index_at(match.start(), words)
            for match in keyword_pattern.finditer(template.text)
        ]
        margin = _MAX_INSERTION_WORDS + len(words) // 4
        self.reach = (
            keyword_indices[-1] + margin,
            len(words) - keyword_indices[0] + margin,
        )
        min_shortened_words = max(_MIN_SHORTENED_WORDS, len(words) / 2)
        self._fewest_shared = min(_MIN_COVERAGE * len(words), min_shortened_words)

    def compare(self, window: list[_Word]) -> _Match | None:
        """Align the template with the window and return the match, or None if too dissimilar."""
        tokens = [word.text for word in window]
        if sum(map(set(tokens).__contains__, self.words)) < self._fewest_shared:
            return None
        passages: list[list] = []
        for run in SequenceMatcher(
            None, self.words, tokens, False
        ).get_matching_blocks()[:-1]:
            prev_run = passages[-1][-1] if passages else None
            if prev_run and run.b - prev_run.b - prev_run.size <= _MAX_INSERTION_WORDS:
                passages[-1].append(run)
            else:
                passages.append([run])
        runs = max(passages, key=lambda passage: sum(run.size for run in passage))
        start, end = runs[0].b, runs[-1].b + runs[-1].size
        template_indices = {
            run.a + offset for run in runs for offset in range(run.size)
        }
        window_indices = {run.b + offset for run in runs for offset in range(run.size)}
        missing = [
            word for i, word in enumerate(self.words) if i not in template_indices
        ]
        added = [tokens[i] for i in range(start, end) if i not in window_indices]
        match = _Match(
            window[start].start,
            window[end - 1].end,
            len(template_indices),
            missing,
            added,
        )
        if match.is_shortened:
            is_similar = match.shared >= max(self._fewest_shared, 4 * len(added))
        else:
            is_similar = match.similarity >= _MIN_SIMILARITY
        return match if is_similar else None


class _Candidate(NamedTuple):
    saved: int
    wording: _CompiledTemplate
    block: list[_Word]


class LicenseScanner:
    """Scans one text at a time, using windows whose size is independent of the text length."""

    def __init__(self, templates: Sequence[LicenseTemplate], cues: str) -> None:
        self._cue = re.compile(cues, re.IGNORECASE | re.ASCII)
        if not templates or not all(
            self._cue.search(template.text) for template in templates
        ):
            raise ValueError(
                "scanning needs templates, and each of them needs a cue word"
            )
        self._wordings = [
            _CompiledTemplate(template, self._cue) for template in templates
        ]
        self._plain = _build_compressor(b"")
        self._reaches = {template.reach for template in self._wordings}
        self._margins = [
            _CHARACTERS_PER_WORD * max(sizes) for sizes in zip(*self._reaches)
        ]

    def scan(self, text: str) -> list[Finding]:
        findings, last_end = [], 0
        for offset in (match.start() for match in self._cue.finditer(text)):
            if offset >= last_end:
                words = _words(
                    text,
                    max(offset - self._margins[0], last_end),
                    offset + self._margins[1],
                )
                verified = self._confirmed(
                    self._ranked(words, _word_index_at(offset, words)), offset
                )
                if best := max(verified, key=lambda pair: pair[1].merit, default=None):
                    findings.append(
                        _build_finding(
                            *best, _negations_before(best[1].start, words, text)
                        )
                    )
                    last_end = findings[-1].end
        return findings

    def _ranked(self, words: list[_Word], keyword_index: int) -> list[_Candidate]:
        """Return each template with its window around the keyword, by descending bytes saved."""
        windows = {}
        for before, after in self._reaches:
            window = words[max(keyword_index - before, 0) : keyword_index + after]
            # Padding stops Zstandard from storing the block uncompressed when the gain is too small.
            content = _encode_words([word.text for word in window]) + b"\xff" * 256
            windows[before, after] = window, content, len(self._plain.compress(content))
        candidates = []
        for template in self._wordings:
            window, content, baseline_size = windows[template.reach]
            saved_bytes = baseline_size - len(template.compressor.compress(content))
            candidates.append(_Candidate(saved_bytes, template, window))
        return sorted(candidates, key=lambda candidate: -candidate.saved)

    def _confirmed(
        self, ranked: list[_Candidate], offset: int
    ) -> Iterator[tuple[_Candidate, _Match]]:
        """Yield candidates whose match spans ``offset``, stopping after the first exact match."""
        for candidate in ranked:
            match = candidate.wording.compare(candidate.block)
            if match and match.start <= offset < match.end:
                yield candidate, match
                if not (match.missing or match.added):
                    return


def _word_index_at(offset: int, words: list[_Word]) -> int:
    return bisect_right(words, offset, key=lambda word: word.end)


def _negations_before(start: int, words: list[_Word], text: str) -> list[str]:
    """Return the negations that precede character offset ``start`` in the same sentence."""
    breaks = _SENTENCE_BREAK.finditer(text, words[0].start, start + 1)
    sentence_start = max((match.end() for match in breaks), default=0)
    preceding_words = (
        word.text for word in words if sentence_start <= word.start < start
    )
    return [word for word in preceding_words if word in _NEGATIONS]


def _build_finding(
    candidate: _Candidate, match: _Match, negations: list[str]
) -> Finding:
    return Finding(
        candidate.wording.license,
        match.verdict(negations),
        match.start,
        match.end,
        candidate.saved,
        match.similarity,
        " ".join(match.missing),
        " ".join(negations + match.added),
    )


@lru_cache(maxsize=1)
def _get_scanner(templates: tuple[LicenseTemplate, ...], cues: str) -> LicenseScanner:
    return LicenseScanner(templates, cues)
