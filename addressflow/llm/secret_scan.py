"""Detect credentials in text using regex rules and formats inferred from labelled credentials.

The rules match assignments such as ``token = ...``, access keys and long hexadecimal strings.
Matches of the first two are known credentials, so they serve as labelled data. Automata trained on
them then score every candidate, which finds likely credentials that have no identifying key name,
including inside URLs and longer identifiers.

A candidate starts with its format's prefix or, if there is none, after any non-alphanumeric
character, and ends before such a character. Its length is within the range of the format's
examples, or longer if no boundary falls in that range.
"""

import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from addressflow.llm.automata import END, Automaton
from addressflow.llm.batches import text_or_empty, map_to_struct, text_slices
from addressflow.llm.characters import code_points
from addressflow.llm.selection import sample_by_hash
from addressflow.session import stage

MAX_EXAMPLES, MAX_CHARACTERS = 2_000, 2_000_000
# Minimum log-likelihood ratio in bits, of any format against background text, to report a token.
MIN_BITS = 16.0

# Rule name -> (pattern whose last group captures the secret, minimum length of that group).
RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
INFERRED = "format"

_KINDS = [*RULES, INFERRED]
_LABELLING_RULES = ("assign", "access")
# These characters can be part of a credential or separate it from the surrounding text.
_DELIMITERS = "+/_-.="
# The automata operate on character classes; characters within a class are equally likely.
_CLASSES = (
    string.digits,
    string.ascii_lowercase[:6],
    string.ascii_lowercase[6:],
    string.ascii_uppercase[:6],
    string.ascii_uppercase[6:],
    *_DELIMITERS,
)
_TOKEN_CHARACTERS = "".join(_CLASSES)
_TOKEN = re.compile(f"[{re.escape(_TOKEN_CHARACTERS)}]+")
_AS_CLASS = {ord(char): members[0] for members in _CLASSES for char in members}
_BITS_IN_CLASS = {members[0]: math.log2(len(members)) for members in _CLASSES}
# The background model uses bigrams of these codes, where 0 is any non-token character.
_CODES = np.array(
    [_TOKEN_CHARACTERS.find(chr(codepoint)) + 1 for codepoint in range(128)], np.int16
)
_N_CODES = len(_TOKEN_CHARACTERS) + 1
_IS_BOUNDARY = np.array([not char.isalnum() for char in f" {_TOKEN_CHARACTERS}"])


class CredentialFormat:
    """A format learned from ``examples``: a literal ``prefix`` followed by a ``body`` automaton."""

    def __init__(self, prefix: str, examples: list[str]):
        self.prefix = prefix
        self.lengths = range(min(map(len, examples)), max(map(len, examples)) + 1)
        self.body = Automaton(
            example[len(prefix) :].translate(_AS_CLASS) for example in examples
        )
        missing_arc = (-math.inf, 0)
        classes = f" {_TOKEN_CHARACTERS}".translate(_AS_CLASS)
        transitions = np.array(
            [[arcs.get(c, missing_arc) for c in classes] for arcs in self.body.arcs]
        )
        self._bits = transitions[..., 0] - [_BITS_IN_CLASS.get(c, 0) for c in classes]
        self._targets = transitions[..., 1].astype(int)
        self._end_bits = np.array(
            [arcs.get(END, missing_arc)[0] for arcs in self.body.arcs]
        )

    def log_probability(self, token: str) -> float:
        """Return the log-probability of ``token`` in bits, or -inf if it doesn't match the format."""
        if not token.startswith(self.prefix):
            return -math.inf
        classes = token[len(self.prefix) :].translate(_AS_CLASS)
        return self.body.log_probability(classes) - sum(
            _BITS_IN_CLASS.get(c, 0) for c in classes
        )

    def candidates(self, codes: np.ndarray, borders: np.ndarray) -> Iterator[tuple]:
        """Yield candidate starts, ends and log-probabilities for encoded text.

        ``borders`` holds the positions of boundary characters. Candidates advance in lockstep, and
        each is dropped as soon as the automaton has no transition for it.
        """
        starts = np.append(0, borders[:-1] + 1)
        for offset, code in enumerate(_CODES[list(map(ord, self.prefix))]):
            starts = (
                starts[codes[starts + offset] == code]
                if offset
                else np.flatnonzero(codes == code)
            )
        separators = borders[codes[borders] == 0]
        starts = starts[
            separators[np.searchsorted(separators, starts)] - starts
            >= self.lengths.start
        ]

        ends = borders[np.searchsorted(borders, starts + self.lengths.start)]
        is_long = ends - starts >= self.lengths.stop
        long_tokens = (
            _decode_characters(codes[start:end])
            for start, end in zip(starts[is_long], ends[is_long])
        )
        yield starts[is_long], ends[is_long], np.array(
            [*map(self.log_probability, long_tokens)]
        )

        starts, length = starts[~is_long], len(self.prefix)
        states, bits = np.zeros(len(starts), int), np.zeros(len(starts))
        while len(starts) and length < self.lengths.stop:
            next_codes = codes[starts + length]
            if length in self.lengths:
                at_boundary = _IS_BOUNDARY[next_codes]
                yield starts[at_boundary], starts[at_boundary] + length, (
                    bits + self._end_bits[states]
                )[at_boundary]
            bits, states = (
                bits + self._bits[states, next_codes],
                self._targets[states, next_codes],
            )
            starts, states, bits = (
                values[bits > -math.inf] for values in (starts, states, bits)
            )
            length += 1


def infer_formats(credentials: Iterable[str]) -> list[CredentialFormat]:
    """Infer one format per frequent prefix, and one per log-scale length bucket for the rest."""
    matches = (
        match for credential in credentials for match in _TOKEN.findall(credential)
    )
    tokens = sorted({match.rstrip(".") for match in matches} - {""})
    prefix_counts = Counter(token[:3] for token in tokens)
    groups = defaultdict(list)
    for token in tokens:
        is_frequent = prefix_counts[token[:3]] >= max(5, len(tokens) / 100)
        groups[
            (token[:3], 0) if is_frequent else ("", len(token).bit_length() // 2)
        ].append(token)
    return [
        CredentialFormat(prefix and commonprefix(examples), examples)
        for (prefix, _), examples in groups.items()
    ]


class SecretScanner:
    """Scores tokens under ``formats`` against a character-bigram model of background text."""

    def __init__(
        self,
        formats: list[CredentialFormat],
        bigram_counts: np.ndarray,
        min_bits: float = MIN_BITS,
    ):
        counts = bigram_counts.reshape(_N_CODES, _N_CODES)
        # Smooth towards the unigram distribution, which dominates after rare characters.
        unigram_counts = counts.sum(axis=0) + 0.5
        smoothed = counts + _N_CODES * unigram_counts / unigram_counts.sum()
        self._pair_bits = np.log2(
            smoothed / smoothed.sum(axis=1, keepdims=True)
        ).ravel()
        self.formats, self._min_bits = formats, min_bits

    @staticmethod
    def fit(
        docs: DataFrame,
        credentials: DataFrame | None = None,
        max_examples: int = MAX_EXAMPLES,
        max_characters: int = MAX_CHARACTERS,
    ) -> "SecretScanner":
        """Fit the background model and collect rule-labelled credentials in one scan of ``text``.

        ``credentials`` can supply more examples in a ``secret`` column. Formats are inferred from
        the ``max_examples`` distinct credentials with the smallest hashes, dropping the longest if
        the total exceeds ``max_characters``. Supplied and detected credentials are sampled apart,
        so a large corpus cannot crowd out the supplied ones. With neither, only the rules apply.
        """
        texts = docs.select(text_or_empty("text"))
        corpus_stats = texts.mapInArrow(
            _gather_evidence, "secret STRING, pair INT, n BIGINT"
        )
        corpus_stats = stage(
            corpus_stats.groupBy("secret", "pair").agg(F.sum("n").alias("n"))
        )
        bigrams, counts = (
            corpus_stats.filter("pair IS NOT NULL")
            .select("pair", "n")
            .toArrow()
            .columns
        )
        bigram_counts = np.bincount(bigrams.to_numpy(), counts.to_numpy(), _N_CODES**2)
        formats = infer_formats(
            _sample_secrets(corpus_stats, max_examples, max_characters)
        )
        if credentials is not None:
            formats += infer_formats(
                _sample_secrets(credentials, max_examples, max_characters)
            )
        return SecretScanner(formats, bigram_counts)

    def spans(self, column: str = "text", with_names: bool = False) -> Column:
        """Return each text's secrets as ``(kind, start, end)``, in code points, end exclusive.

        Spans are sorted by start, then kind. All rule matches are included and may overlap. A
        candidate is added with kind ``format`` unless a rule match covers it or a higher-scoring
        candidate overlaps it. Null or empty text has no spans; duplicate rows get the same spans.

        An assignment's span covers its value, or also its key name if ``with_names`` is set.
        """
        schema = "spans ARRAY<STRUCT<kind STRING, start BIGINT, end BIGINT>>"
        result = map_to_struct(
            lambda texts: [self.scan(texts, with_names)], text_or_empty(column), schema
        )
        return result["spans"]

    def scan(
        self, texts: pa.Array, with_names: bool = False
    ) -> list[list[tuple[str, int, int]]]:
        """Return the secret spans for each text in a batch."""
        spans = [[] for _ in range(len(texts))]
        bigrams, offsets = _character_pairs(texts)
        # Its running maximum is the furthest end of any rule match starting at or before a position.
        rule_ends = np.zeros(len(bigrams), np.int64)
        for row, kind, match in _rule_matches(texts, RULES):
            start, end = match.span(0 if with_names else 1)
            spans[row].append((kind, start, end))
            np.maximum.at(rule_ends, offsets[row] + start, offsets[row] + end)
        is_covered = np.zeros(len(bigrams), bool)
        for start, end in self._likely_spans(bigrams, np.maximum.accumulate(rule_ends)):
            if not is_covered[start:end].any():
                is_covered[start:end], row = (
                    True,
                    np.searchsorted(offsets, start, "right") - 1,
                )
                spans[row].append(
                    (INFERRED, int(start - offsets[row]), int(end - offsets[row]))
                )
        return [
            sorted(row, key=lambda span: (span[1], _KINDS.index(span[0])))
            for row in spans
        ]

    def ordinary_bits(self, token: str) -> float:
        """Return the log-probability of ``token`` as a standalone word under the background model."""
        return self._pair_bits[_character_pairs(pa.array([token]))[0]].sum()

    def _likely_spans(
        self, bigrams: np.ndarray, max_rule_ends: np.ndarray
    ) -> list[tuple[int, int]]:
        """Return candidates that meet the threshold and no rule match covers, highest score first."""
        codes = bigrams // _N_CODES
        cumulative_bits = np.cumsum(self._pair_bits[bigrams])
        borders, scored_spans = np.flatnonzero(_IS_BOUNDARY[codes]), []
        for starts, ends, bits in (
            c for f in self.formats for c in f.candidates(codes, borders)
        ):
            boundary_bits = (
                self._pair_bits[codes[starts] * _N_CODES]
                + self._pair_bits[codes[ends - 1]]
            )
            log_ratios = (
                bits
                - boundary_bits
                - (cumulative_bits[ends - 1] - cumulative_bits[starts])
            )
            is_accepted = (log_ratios >= self._min_bits) & (
                max_rule_ends[starts] < ends
            )
            scored_spans += zip(
                -log_ratios[is_accepted], starts[is_accepted], ends[is_accepted]
            )
        return [(start, end) for _, start, end in sorted(scored_spans)]


def _sample_secrets(secrets: DataFrame, n: int, max_characters: int) -> list[str]:
    sample = sample_by_hash(secrets.select("secret").dropna().distinct(), "secret", n)
    cumulative_length = expr(
        "sum(length(secret)) OVER (ORDER BY length(secret), secret)"
    )
    capped_sample = sample.withColumn("total", cumulative_length).filter(
        col("total") <= max_characters
    )
    return capped_sample.toArrow()["secret"].to_pylist()


def _decode_characters(codes: np.ndarray) -> str:
    return (
        np.frombuffer(f" {_TOKEN_CHARACTERS}".encode(), np.uint8)[codes]
        .tobytes()
        .decode()
    )


def _rule_matches(
    texts: pa.Array, kinds: Iterable[str]
) -> Iterator[tuple[int, str, re.Match]]:
    for kind in kinds:
        pattern, min_length = RULES[kind]
        # Prefilter with Arrow's regex engine: it is much faster, but only reports which texts match.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
                if len(match[1]) >= min_length:
                    yield row, kind, match


def _character_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bigram code ending at each character and end-of-text marker, and text offsets."""
    codepoints, offsets = code_points(texts)
    codes = np.insert(_CODES.take(codepoints, mode="clip"), offsets[1:], 0)
    return codes * _N_CODES + np.roll(codes, 1), offsets + np.arange(len(offsets))


def _gather_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"secret": pa.string(), "pair": pa.int32(), "n": pa.int64()})
    counts = np.zeros(_N_CODES**2, np.int64)
    for batch in text_slices(batches):
        counts += np.bincount(_character_pairs(batch["text"])[0], minlength=len(counts))
        secrets = {
            match[1] for *_, match in _rule_matches(batch["text"], _LABELLING_RULES)
        }
        yield pa.RecordBatch.from_pylist(
            [{"secret": secret} for secret in secrets], schema
        )
    bigram_rows = [
        {"pair": bigram, "n": counts[bigram]} for bigram in np.flatnonzero(counts)
    ]
    yield pa.RecordBatch.from_pylist(bigram_rows, schema)
