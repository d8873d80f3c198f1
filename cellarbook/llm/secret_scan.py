"""Detect and mask credentials in text.

All rules are compiled into a single deterministic finite automaton (DFA), so a scan costs one table lookup per byte
regardless of the number of rules. The DFA scans in reverse to mark every offset at which a match starts. Only the
matches themselves are rescanned, to find their end offsets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length

from cellarbook.llm.automaton import SEPARATOR, compile_matcher, compile_start_finder
from cellarbook.llm.batches import with_text_derived_columns, compute_offsets
from cellarbook.llm.selection import unpack_row, pack_row

DEFAULT_MASK = "[SECRET]"

_SPAN = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "secret_start": pa.int32(),
        "end": pa.int32(),
    }
)


@dataclass(frozen=True)
class Rule:
    """A detection rule: the non-sensitive prefix pattern ``lead``, followed by the pattern ``secret``.

    A rule's matches are leftmost-longest and non-overlapping. Matches whose secret is shorter than ``min_length``
    characters are dropped afterwards.
    """

    kind: str
    secret: str
    min_length: int = 1
    lead: str = ""


# Password and key assignments, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        min_length=6,
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# The base rules plus other well-known credential formats.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule("web_token", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", min_length=30),
    Rule(
        "service_token",
        r"(gh[pousr]_|xox[abprs]-|[sr]k_live_)[A-Za-z0-9-]+",
        min_length=24,
    ),
    Rule("bearer", r"[A-Za-z0-9+/_.=-]+", min_length=20, lead=r"Bearer\x20+"),
    Rule("url_password", r"[^\s/:@]+@", min_length=4, lead=r"://[\w.-]+:"),
)


def find_secrets(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add a ``secrets`` array of ``kind, start, secret_start, end`` structs, sorted by start and then rule order.

    Offsets are zero-based code points, and ends are exclusive. Matches of different rules may overlap. Null or empty
    text has no matches, and texts are never truncated. Duplicate rows are preserved. Other columns pass through,
    including nulls; an existing ``secrets`` column is replaced.
    """
    scanner = Scanner(rules)
    return with_text_derived_columns(
        documents,
        {"secrets": pa.list_(_SPAN)},
        lambda: lambda texts: [scanner.spans(texts)],
    )


def mask_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, mask: str = DEFAULT_MASK
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, keeping its prefix. Overlapping or adjacent secrets are merged.

    All rows and columns are preserved, and ``n_chars``, if present, is recomputed for the masked text. Rows without
    secrets are unchanged, including those with null text.
    """
    scanner = Scanner(rules)

    def mask_batch(texts: list[bytes]) -> list[list[bytes | None]]:
        text_matches = zip(texts, scanner.matches(texts))
        return [
            [
                _mask_matches(text, matches, mask.encode()) if matches else None
                for text, matches in text_matches
            ]
        ]

    updates = {"text": coalesce(col("masked").cast("string"), "text")}
    if "n_chars" in documents.columns:
        updates["n_chars"] = coalesce(
            length(col("masked").cast("string")), "row.n_chars"
        )
    masked_df = with_text_derived_columns(
        pack_row(documents, "text"), {"masked": pa.binary()}, lambda: mask_batch
    )
    return unpack_row(masked_df.withColumns(updates), *updates)


@dataclass(frozen=True, order=True)
class Match:
    """A match of the rule at index ``rule``. Offsets are in bytes."""

    start: int
    rule: int
    secret_start: int
    end: int


class Scanner:
    """Scans text for secrets using automata compiled from a list of rules."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = tuple(rules)
        patterns = [f"(?:{rule.lead})(?:{rule.secret})" for rule in rules]
        self._start_finder = compile_start_finder(patterns)
        if self._start_finder.accepts[self._start_finder.start].any():
            raise ValueError("A rule must not match the empty text")
        self._matchers = [compile_matcher(pattern) for pattern in patterns]
        self._leads = [compile_matcher(rule.lead) for rule in rules]

    def matches(self, texts: list[bytes]) -> list[list[Match]]:
        """Return the sorted matches for each text."""
        finder = self._start_finder
        text_offsets = compute_offsets(texts) + np.arange(len(texts) + 1)
        states = finder.states(np.frombuffer(SEPARATOR.join(texts)[::-1], np.uint8))[
            ::-1
        ]
        starts = np.flatnonzero(finder.accepts.any(axis=1)[states])
        split_indices = np.searchsorted(starts, text_offsets)

        matches_by_text: list[list[Match]] = [[] for _ in texts]
        for i in np.flatnonzero(np.diff(split_indices)):
            match_starts = starts[split_indices[i] : split_indices[i + 1]]
            for rule_index, accepted in enumerate(
                finder.accepts[states[match_starts]].T
            ):
                matches_by_text[i] += self._leftmost_matches(
                    texts[i],
                    rule_index,
                    (match_starts[accepted] - text_offsets[i]).tolist(),
                )
        return [sorted(matches) for matches in matches_by_text]

    def spans(self, texts: list[bytes]) -> list[list[tuple[str, int, int, int]]]:
        """Return each text's matches as ``(kind, start, secret_start, end)`` tuples with code point offsets."""
        return [
            self._in_code_points(*pair) if pair[1] else []
            for pair in zip(texts, self.matches(texts))
        ]

    def _leftmost_matches(
        self, text: bytes, rule_index: int, starts: list[int]
    ) -> Iterator[Match]:
        end = 0
        for start in starts:
            if start >= end:
                end = self._matchers[rule_index].longest_match(text, start, len(text))
                secret_start = self._leads[rule_index].longest_match(
                    text, start, end - 1
                )
                if (
                    len(text[secret_start:end].decode(errors="replace"))
                    >= self._rules[rule_index].min_length
                ):
                    yield Match(start, rule_index, secret_start, end)

    def _in_code_points(
        self, text: bytes, matches: list[Match]
    ) -> list[tuple[str, int, int, int]]:
        continuation_bytes = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 0b10)
        offsets = np.array(
            [(match.start, match.secret_start, match.end) for match in matches]
        )
        offsets -= np.searchsorted(continuation_bytes, offsets)
        return [
            (self._rules[match.rule].kind, *span)
            for match, span in zip(matches, offsets.tolist())
        ]


def _mask_matches(text: bytes, matches: list[Match], mask: bytes) -> bytes:
    unmasked_parts, position = [], 0
    for start, end in sorted((match.secret_start, match.end) for match in matches):
        if start > position or not unmasked_parts:
            unmasked_parts.append(text[position:start])
        position = max(position, end)
    return mask.join([*unmasked_parts, text[position:]])
