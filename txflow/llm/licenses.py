"""License detection using dictionary compression.

Text that contains a license compresses better when the compressor is primed with that license.
Each template is used as a raw zstandard dictionary. The templates that save the most bytes are
then verified against the text with a word-level diff.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_schema

from txflow.llm.batches import merge_ranges
from txflow.llm.documents import select_id_and_text
from txflow.llm.license_templates import (
    KEYWORD_PATTERN,
    DECISIVE_WORDS,
    LICENSE_NAME_WORDS,
    TEMPLATES,
    LicenseTemplate,
)

_WORD = re.compile(r"[^\W_]+")
_KEYWORD_CONTEXT_LENGTH = 160
_MAX_INSERTION_WORDS = 12
_MIN_STEP = 128
# Matches a sentence that places a condition on the software or mentions warranty or liability.
_ADDITIONAL_TERM = re.compile(
    r"[\W\d]*+(?=[^.]*\b(?:warrant|liab)|(?=[^.]*\bsoftware\b)"
    r"[^.]*\b(?:shall|must|may\W+(?:not|only)|cannot|prohibited)\b)[^.]*[^\W_]",
    re.I,
)
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_BTOPT,
    "min_match": 3,
    "search_log": 5,
}
_FINDINGS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "license": pa.string(),
        "wording": pa.string(),
        "bytes_saved": pa.int64(),
        "missing_words": pa.list_(pa.string()),
        "added_words": pa.list_(pa.string()),
    }
)


class _Finding(NamedTuple):
    start: int
    end: int
    license: str
    wording: str
    bytes_saved: int
    missing_words: list[str]
    added_words: list[str]
    has_terms: bool

    def agreement(self) -> int:
        return (
            self.end - self.start - 2 * len(self.added_words) - len(self.missing_words)
        )


def scan_licenses(
    documents: DataFrame,
    *,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    keyword_pattern: str = KEYWORD_PATTERN,
    max_candidates: int = 6,
    min_coverage: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per license match: ``doc_id``, ``start``, ``end``, ``license`` and details.

    The text around case-insensitive matches of `keyword_pattern` forms the blocks to scan. For each
    block, the top `max_candidates` templates by weighted ``bytes_saved`` are diffed against it,
    ignoring case and punctuation. A template matches if at least `min_coverage` of its words appear
    in order, including the license name. The closest match is selected, with ties broken by
    compression rank, and the rest of the block is rescanned.

    ``wording`` is ``exact``, ``edited`` if there are ``missing_words`` or ``added_words``, or
    ``altered`` if any of those is a number or a meaning-changing word such as "not". Sentences
    directly after the license terms that place a condition on the software or mention warranty or
    liability count as added words and mark the match as ``altered``. Offsets are half-open
    character ranges.

    Texts are not truncated, and null or empty texts produce no findings. Duplicate rows and null
    IDs are preserved. Other columns are ignored. Empty input produces empty output. No shuffle is
    required.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _LicenseScanner(
            templates, keyword_pattern, max_candidates, min_coverage
        )
        for batch in batches:
            filtered_batch = batch.filter(
                pc.match_substring_regex(
                    batch["text"], keyword_pattern, ignore_case=True
                )
            )
            findings = [
                {"doc_id": doc_id.as_py(), **finding._asdict()}
                for doc_id, text in zip(
                    filtered_batch["doc_id"], filtered_batch["text"]
                )
                for finding in scanner.scan(text.as_py())
            ]
            yield pa.RecordBatch.from_pylist(findings, _FINDINGS_SCHEMA)

    texts_df = select_id_and_text(documents, id_col, text_col).withColumn(
        "text", make_valid_utf8("text")
    )
    return texts_df.mapInArrow(scan_partition, from_arrow_schema(_FINDINGS_SCHEMA))


class _LicenseScanner:
    """Per-task scanner that holds a dictionary compressor for each template."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        keyword_pattern: str,
        max_candidates: int,
        min_coverage: float,
    ):
        self._cues = re.compile(keyword_pattern, re.I)
        self._finalists = max_candidates
        self._coverage = min_coverage
        self._templates = templates
        self._words = [
            _WORD.findall(template.wording.lower()) for template in templates
        ]
        self._counts = [Counter(words) for words in self._words]
        self._plain = _build_compressor([])
        self._primed = [_build_compressor(words) for words in self._words]
        self._most_saved = np.maximum(
            [
                self._bytes_saved(words, [compressor])[0]
                for words, compressor in zip(self._words, self._primed)
            ],
            1,
        )

    def scan(self, text: str) -> Iterator[_Finding]:
        """Yield the license findings in `text`, ordered by position."""
        findings = list(self._matches(text))
        for finding, limit in zip(
            findings,
            [*(next_finding.start for next_finding in findings[1:]), len(text)],
        ):
            end = finding.end
            while finding.has_terms and (
                term_match := _ADDITIONAL_TERM.match(text, end, limit)
            ):
                end = term_match.end()
            if end > finding.end:
                added_words = finding.added_words + _WORD.findall(
                    text[finding.end : end].lower()
                )
                finding = finding._replace(
                    end=end, wording="altered", added_words=added_words
                )
            yield finding

    def _matches(self, text: str) -> Iterator[_Finding]:
        keyword_spans = np.array(
            [match.span() for match in self._cues.finditer(text)], int
        ).reshape(-1, 2)
        starts = np.maximum(keyword_spans[:, 0] - _KEYWORD_CONTEXT_LENGTH, 0)
        ends = keyword_spans[:, 1] + _KEYWORD_CONTEXT_LENGTH
        for start, end in zip(*merge_ranges(starts, ends)):
            word_matches = list(_WORD.finditer(text, start, end))
            for finding in self._scan_block(
                [match[0].lower() for match in word_matches]
            ):
                first_word = word_matches[finding.start]
                last_word = word_matches[finding.end - 1]
                yield finding._replace(start=first_word.start(), end=last_word.end())

    def _scan_block(self, words: list[str]) -> Iterator[_Finding]:
        """Scan a block in overlapping windows to keep the runtime linear in its length."""
        word_counts = Counter(words)
        long_template_ids = (
            i
            for i, template_words in enumerate(self._words)
            if len(template_words) > _MIN_STEP
        )
        lengths = (
            len(self._words[i])
            for i in long_template_ids
            if self._may_cover(word_counts, i)
        )
        start, step = 0, max(lengths, default=_MIN_STEP)
        while start < len(words):
            end = start + 3 * step
            cutoff = end if end >= len(words) else start + step
            findings = [
                f for f in self._scan_stretch(words, start, end) if f.start < cutoff
            ]
            yield from findings
            start = max([cutoff, *(finding.end for finding in findings)])

    def _scan_stretch(self, words: list[str], start: int, end: int) -> list[_Finding]:
        findings, pending_ranges = [], [(start, end)]
        while pending_ranges:
            start, end = pending_ranges.pop()
            if best := self._best(words[start:end]):
                findings.append(
                    best._replace(start=start + best.start, end=start + best.end)
                )
                pending_ranges += [(start, start + best.start), (start + best.end, end)]
        return sorted(findings)

    def _best(self, words: list[str]) -> _Finding | None:
        """Return the best verified match among the top-ranked templates, or None.

        Templates are ranked by bytes saved, weighted by the ratio of that saving to the template's
        saving on its own text.
        """
        word_counts = Counter(words)
        candidate_ids = [
            i for i in range(len(self._words)) if self._may_cover(word_counts, i)
        ]
        bytes_saved = np.maximum(
            self._bytes_saved(words, [self._primed[i] for i in candidate_ids]), 0
        )
        ranking = np.argsort(
            -bytes_saved * bytes_saved / self._most_saved[candidate_ids], kind="stable"
        )
        top_indices = (i for i in ranking[: self._finalists] if bytes_saved[i])
        findings = (
            self._confirm(words, candidate_ids[i], int(bytes_saved[i]))
            for i in top_indices
        )
        return max(filter(None, findings), key=_Finding.agreement, default=None)

    def _may_cover(self, word_counts: Counter, template_id: int) -> bool:
        """Return whether the bag-of-words overlap with a template meets the minimum coverage."""
        template_counts = self._counts[template_id]
        overlap = sum(
            min(template_counts[word], word_counts[word])
            for word in template_counts.keys() & word_counts.keys()
        )
        return overlap >= self._coverage * len(self._words[template_id])

    def _bytes_saved(self, words: list[str], compressors: list) -> np.ndarray:
        block = _encode_words(words)
        sizes = np.array(
            [len(compressor.compress(block)) for compressor in compressors], int
        )
        return len(self._plain.compress(block)) - sizes

    def _confirm(
        self, words: list[str], template_id: int, bytes_saved: int
    ) -> _Finding | None:
        template_words = self._words[template_id]
        runs = _aligned_runs(template_words, words)
        template_positions = {
            template_start + offset
            for template_start, _, size in runs
            for offset in range(size)
        }
        text_positions = {
            text_start + offset
            for _, text_start, size in runs
            for offset in range(size)
        }
        if not runs or len(template_positions) < self._coverage * len(template_words):
            return None
        name_words = LICENSE_NAME_WORDS.intersection(template_words)
        if name_words and name_words.isdisjoint(words[i] for i in text_positions):
            return None
        start = min(text_positions)
        end = max(text_positions) + 1
        missing_words = [
            word for i, word in enumerate(template_words) if i not in template_positions
        ]
        added_words = [words[i] for i in range(start, end) if i not in text_positions]
        if len(added_words) > len(text_positions):
            return None
        changes_meaning = any(
            word in DECISIVE_WORDS or word.isdigit()
            for word in missing_words + added_words
        )
        match_type = (
            "altered"
            if changes_meaning
            else "edited" if missing_words or added_words else "exact"
        )
        spdx_id, _, has_terms = self._templates[template_id]
        return _Finding(
            start,
            end,
            spdx_id,
            match_type,
            bytes_saved,
            missing_words,
            added_words,
            has_terms,
        )


def _aligned_runs(
    template_words: list[str], words: list[str]
) -> list[tuple[int, int, int]]:
    """Split the matching runs at long insertions and return the group with the most words."""
    groups, prev_end = [[]], 0
    for run in SequenceMatcher(
        None, template_words, words, autojunk=False
    ).get_matching_blocks()[:-1]:
        if run.b - prev_end > _MAX_INSERTION_WORDS:
            groups.append([])
        groups[-1].append(run)
        prev_end = run.b + run.size
    return max(groups, key=lambda runs: sum(run.size for run in runs))


def _encode_words(words: list[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


def _build_compressor(dictionary_words: list[str]) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        _encode_words(dictionary_words), zstandard.DICT_TYPE_RAWCONTENT
    )
    parameters = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
