"""Allow or block URLs with glob rules, matched using the bit-parallel Shift-And algorithm.

Each rule is a bit vector with one bit per pattern prefix, and the vectors of all rules are packed
into 64-bit words. A shift, an AND with the character's mask and a few ORs advance every rule by one
character. These operations are vectorised over a batch of URLs.
"""

import posixpath
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, Self
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, regexp_extract, translate

from txwatch.functions.columns import evaluate_once
from txwatch.llm.arrays import offsets
from txwatch.llm.frames import apply_arrow_udf, text_of

Verdict = Literal["allow", "block"]

# Percent-encoded letters, digits and `-._~`, which are equivalent to their decoded form (RFC 3986).
UNRESERVED_ESCAPE_PATTERN = (
    "%(?:[46][1-9A-Fa-f]|[57][0-9Aa]|3[0-9]|2[DEde]|5[Ff]|7[Ee])"
)

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Separator between host and path. Neither can contain it, and no wildcard matches it.
_BOUNDARY = "#"
# Number of 64-bit state words that a task processes per batch.
_STATE_WORDS = 1 << 18
_RESULT_SCHEMA = "struct<rule: string, fallback_rule: string, verdict: string>"


@dataclass(frozen=True)
class Rule:
    """Matches URLs on `host` or its subdomains whose path starts with `path`.

    In both patterns, `*` matches any sequence of characters and `?` matches a single character.
    """

    verdict: Verdict
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block") or _BOUNDARY in self.name:
            raise ValueError(f"Not a rule: {self.verdict} {self.name}")

    @classmethod
    def parse(cls, line: str) -> Self:
        """Parse a rule from a line such as `block *.example.com/ads/`."""
        verdict, pattern = line.split()
        host, slash, path = pattern.partition("/")
        return cls(verdict, host, slash + path)

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        """The full-URL pattern in the format that `GlobAutomaton` expects."""
        return f"*{_build_match_string(_ascii_lower(self.host), self.path)}*"


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`; empty if none."""
    host = regexp_extract(text_of(url), _HOST_AND_PATH, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Extract the path, up to `?` or `#`; empty if the URL is null or has no `://`."""
    return regexp_extract(text_of(url), _HOST_AND_PATH, 2)


def extract_section(url: Column | str) -> Column:
    """Extract the path's top-level directory, such as `/blog/`; empty if there is none."""
    return regexp_extract(extract_path(url), "^/[^/]*/", 0)


def canonicalize(host: str, path: str) -> tuple[str, str]:
    """Return the canonical host and path, so that equivalent URLs cannot bypass a rule.

    Decodes percent-encoded unreserved characters. Strips userinfo, port and trailing dots from the
    host. Collapses repeated slashes and resolves `.` and `..` in the path, which defaults to `/`.
    """
    host, path = (
        re.sub(UNRESERVED_ESCAPE_PATTERN, lambda m: unquote(m[0]), part)
        for part in (host, path)
    )
    host = re.sub(r":[0-9]*\Z", "", host.rpartition("@")[2]).rstrip(".")
    resolved = posixpath.normpath(f"/{path.lstrip('/')}").rstrip("/")
    is_directory = not resolved or path.endswith(("/", "/.", "/.."))
    return _ascii_lower(host), f"{resolved}/" if is_directory else resolved


def apply_url_rules(
    pages: DataFrame,
    rules: Sequence[Rule],
    *,
    fallback: Sequence[Rule] = (),
    default: Verdict = "allow",
    as_written: bool = False,
    url_column: str = "url",
) -> DataFrame:
    """Add each URL's `host`, `path`, matching `rule` or `fallback_rule`, and `verdict`.

    The longest matching rule takes precedence. Ties go to block rules, then to the first listed.
    If none of `rules` matches, `fallback` is evaluated the same way, and then `default` applies.
    Existing columns with these names are overwritten. All rows and other columns are preserved.

    Rules are matched against the canonical URL (see `canonicalize`). With `as_written`, `rules`
    are matched against the raw `host` and `path`, so they can distinguish ports and
    percent-encodings. The `fallback` rules always use the canonical URL.
    """

    def sort_by_priority(tier: Sequence[Rule]) -> list[Rule]:
        return sorted(tier, key=lambda rule: (-len(rule.name), rule.verdict != "block"))

    rules, fallback = sort_by_priority(rules), sort_by_priority(fallback)
    matcher, fallback_matcher = (
        GlobAutomaton([r.glob for r in tier]) for tier in (rules, fallback)
    )
    outcomes = pa.array(
        [
            *((rule.name, None, rule.verdict) for rule in rules),
            *((None, rule.name, rule.verdict) for rule in fallback),
            (None, None, default),
        ],
        pa.struct(dict.fromkeys(["rule", "fallback_rule", "verdict"], pa.string())),
    )

    def evaluate_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        urls = list(zip(hosts.to_pylist(), paths.to_pylist(), strict=True))
        canonical_urls = [_build_match_string(*canonicalize(*url)) for url in urls]
        rule_idx = matcher.first_match(
            [_build_match_string(*url) for url in urls]
            if as_written
            else canonical_urls
        )
        unmatched = np.flatnonzero(rule_idx == len(rules))
        rule_idx[unmatched] += fallback_matcher.first_match(
            [canonical_urls[i] for i in unmatched]
        )
        return outcomes.take(rule_idx)

    outcome = apply_arrow_udf(evaluate_rules, _RESULT_SCHEMA, col("host"), col("path"))
    return (
        pages.withColumns(
            {"host": extract_host(url_column), "path": extract_path(url_column)}
        )
        .withColumn("rule", evaluate_once(outcome))
        .withColumns({field.name: col("rule")[field.name] for field in outcomes.type})
    )


def _build_match_string(host: str, path: str) -> str:
    """Join host and path, adding a leading dot so one pattern matches a host and its subdomains."""
    return f".{host}{_BOUNDARY}{path}"


def _ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


class GlobAutomaton:
    """Matches entire strings against multiple glob patterns at once.

    Each glob has a start bit and one bit per symbol except `*`, which is a self-loop on the
    preceding bit. Masks never include start bits, so shifts cannot carry over into the next glob.
    """

    def __init__(self, globs: Sequence[str]) -> None:
        parsed = [re.findall(r"(?s)(^|[^*])(\**)", glob) for glob in globs]
        start_bits = offsets([len(tokens) for tokens in parsed])
        self._final_bits = start_bits[1:] - 1
        self._alphabet = np.unique(
            [ord(c) for c in "".join(globs) + _BOUNDARY if c not in "*?"]
        )
        n_words = start_bits[-1] // 64 + 1
        # The last row covers all characters outside the alphabet.
        self._masks = np.zeros((len(self._alphabet) + 1, n_words), np.uint64)
        self._loops = np.zeros_like(self._masks)
        self._start = np.zeros(n_words, np.uint64)
        wildcard_rows = np.arange(len(self._masks)) != self._rows(_BOUNDARY)
        for position, (symbol, stars) in enumerate(
            token for tokens in parsed for token in tokens
        ):
            word = position // 64
            bit = np.uint64(1 << position % 64)
            if not symbol:
                self._start[word] |= bit
            else:
                self._masks[
                    wildcard_rows if symbol == "?" else self._rows(symbol), word
                ] |= bit
            if stars:
                self._loops[wildcard_rows, word] |= bit

    def first_match(self, texts: Sequence[str]) -> np.ndarray:
        """Return the index of each text's first matching glob, or the glob count if none match."""
        batch_size = max(1, _STATE_WORDS // len(self._start))
        batches = (
            texts[start : start + batch_size]
            for start in range(0, len(texts), batch_size)
        )
        return np.concatenate([np.zeros(0, np.int64), *map(self._first_match, batches)])

    def _first_match(self, texts: Sequence[str]) -> np.ndarray:
        lengths = np.array([len(text) for text in texts])
        rows = self._rows("".join(texts))
        # Sort by descending length so that texts with characters remaining always form a prefix.
        order = np.argsort(-lengths)
        starts = offsets(lengths)[order]
        states = np.tile(self._start, (len(texts), 1))
        for position, n_active in enumerate(
            len(texts) - np.cumsum(np.bincount(lengths))[:-1]
        ):
            active = states[:n_active]
            row = rows[starts[:n_active] + position]
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> 63
            active[:] = shifted & self._masks[row] | active & self._loops[row]
        word, bit = np.divmod(self._final_bits, 64)
        has_matched = states[:, word] >> bit.astype(np.uint64) & 1
        glob_idx = np.empty(len(texts), np.int64)
        glob_idx[order] = np.column_stack(
            [has_matched > 0, np.ones(len(glob_idx), bool)]
        ).argmax(axis=1)
        return glob_idx

    def _rows(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        row = np.searchsorted(self._alphabet, code_points).clip(
            max=len(self._alphabet) - 1
        )
        return np.where(self._alphabet[row] == code_points, row, len(self._alphabet))
