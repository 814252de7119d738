"""Credential detection, including multi-part credentials, using only built-in DataFrame functions.

A username, a host or a random 40-character string is harmless on its own. It is reported only when a complementary
part occurs nearby in the same scope: a paragraph, an INI section or a YAML document.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    floor,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from firstbill.llm.tables import row_key
from firstbill.sources.workspace import store

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """A rule that extracts ``group`` from the leftmost non-overlapping matches of a Java regex.

    The group must end where the match ends, and values shorter than ``min_length`` are dropped. A ``weak`` candidate
    is reported only near a complementary part. ``marks`` is an optional substring prefilter: every match must contain
    one of them, so the regex is skipped for texts that contain none.
    """

    kind: str
    role: str | None
    pattern: str
    group: int = 0
    min_length: int = 1
    weak: bool = False
    marks: tuple[str, ...] = ()

    def occurs_in(self, text: Column) -> Column:
        return reduce(
            or_, map(text.contains, self.marks), lit(not self.marks)
        ) & text.rlike(self.pattern)


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_PATTERN = r"""([^\s"',;&<>]+)"""


def _build_setting_pattern(*names: str) -> str:
    return rf"(?i)(?<![a-z])(?:{'|'.join(names)}){_ASSIGNMENT_OPERATOR}"


_SIGNS, _URL = (":", "="), ("://",)
_ASSIGNMENT_PATTERN = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)"
STRONG_DETECTORS = (
    Detector(
        "assign", SECRET, _ASSIGNMENT_PATTERN, group=2, min_length=6, marks=_SIGNS
    ),
    Detector("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}", marks=("AKIA",)),
    Detector("hex", SECRET, r"[0-9a-f]{24,}"),
)
_HOST_PATTERN = _build_setting_pattern("host(?:name)?", "server", "endpoint")
_LOGIN_PATTERN = _build_setting_pattern(
    "user(?:_?name| id)?",
    "uid",
    "login",
    "account(?:_?name)?",
    "(?:client|app|key|account)_?s?id",
)
_PASSPHRASE_PATTERN = _build_setting_pattern(
    "pwd", "pass(?:word|wd|phrase)?", "(?:access|account|secret|private)_?key"
)
_RANDOM_KEY_PATTERN = r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=]))(?=.{0,39}[a-z])(?=.{0,39}[A-Z]).{40}"
WEAK_DETECTORS = (
    Detector(
        "login",
        IDENTIFIER,
        _LOGIN_PATTERN + _VALUE_PATTERN,
        group=1,
        min_length=2,
        weak=True,
        marks=_SIGNS,
    ),
    Detector(
        "url_user",
        IDENTIFIER,
        r"://([^\s:/@]++)(?=:[^\s/@]++@)",
        group=1,
        weak=True,
        marks=_URL,
    ),
    Detector(
        "passphrase",
        SECRET,
        _PASSPHRASE_PATTERN + _VALUE_PATTERN,
        group=1,
        min_length=3,
        weak=True,
        marks=_SIGNS,
    ),
    Detector(
        "url_password",
        SECRET,
        r"://[^\s:/@]*+:([^\s/@]++)(?=@)",
        group=1,
        weak=True,
        marks=_URL,
    ),
    Detector("random_key", SECRET, _RANDOM_KEY_PATTERN, weak=True),
    Detector(
        "url_host",
        ENDPOINT,
        r"://(?:[^\s/@]*+@)?([\w.-]*\w(?::\d+)?)",
        group=1,
        weak=True,
        marks=_URL,
    ),
    Detector(
        "host",
        ENDPOINT,
        _HOST_PATTERN + r"([\w.-]++)(?!://)",
        group=1,
        weak=True,
        marks=_SIGNS,
    ),
)
# A blank line, a [section] line or a --- line.
_SCOPE_BREAK = Detector(
    "scope", None, r"\n(?=[\x20\t]*+(?:\[[^\[\]\n]++\]|---)?[\x20\t\r]*+\n)"
)


def _match_lengths(text: Column, detector: Detector, rank: int) -> Column:
    """Return each match's length with and without the preceding gap, and the length of its captured value."""
    pattern = lit(detector.pattern)
    segments = arrays_zip(
        split(text, detector.pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("match"),
        regexp_extract_all(text, pattern, detector.group).alias("value"),
    )

    def measure_segment(segment: Column, ordinal: Column) -> Column:
        advance = (length(segment["gap"]) + length(segment["match"])).alias("advance")
        lengths = length(segment["match"]).alias("match_length"), length(
            segment["value"]
        ).alias("length")
        return struct(
            lit(rank).alias("rank"), ordinal.alias("ordinal"), advance, *lengths
        )

    return when(
        detector.occurs_in(text), transform(segments, measure_segment)
    ).otherwise(array())


def _find_candidates(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return each candidate's offsets and scope. The scan emits only lengths, so no text is shuffled or stored."""
    text = col("text").cast("string")
    candidates = concat(
        *(
            _match_lengths(text, detector, rank)
            for rank, detector in enumerate(detectors)
        )
    )
    # Wrap the candidates in a generator so that the filter doesn't evaluate the regexes a second time.
    matched_docs = docs.select(
        "doc_id", "text", explode(array(candidates)).alias("found")
    ).filter(size("found") > 0)
    with_scope_breaks = concat(
        "found", _match_lengths(text, _SCOPE_BREAK, len(detectors))
    )
    # Compute the key first: in the same select as the generator, it would copy and hash the full text per match.
    keyed_docs = matched_docs.withColumn("row", row_key())
    matches = (
        keyed_docs.select("row", inline(with_scope_breaks))
        .dropna(subset="length")
        .distinct()
    )

    def get_detector_field(name: str) -> Column:
        return lit(
            [getattr(detector, name) for detector in (*detectors, _SCOPE_BREAK)]
        )[col("rank")]

    end = F.sum("advance").over(Window.partitionBy("row", "rank").orderBy("ordinal"))
    detector_columns = {
        name: get_detector_field(name) for name in ("kind", "role", "weak")
    }
    offset_columns = {
        "match_start": end - col("match_length"),
        "start": end - col("length"),
        "end": end,
    }
    with_offsets = matches.repartition("row").withColumns(
        offset_columns | detector_columns
    )
    preceding_window = (
        Window.partitionBy("row")
        .orderBy("start", "weak", "rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_scopes = with_offsets.filter(
        col("length") >= get_detector_field("min_length")
    ).withColumns(
        {
            "scope": count_if(isnull("role")).over(preceding_window),
            "covered": zeroifnull(F.max("end").over(preceding_window)),
        }
    )
    # A weak candidate that starts inside another would report the same text twice, or link it to itself.
    is_redundant = col("weak") & (col("start") < col("covered"))
    return with_scopes.filter(isnotnull("role") & ~is_redundant).select(
        "row", "scope", *offset_columns, "rank", *detector_columns
    )


def _link_nearby_candidates(candidates: DataFrame, reach: int) -> DataFrame:
    """Add ``linked_to``: the complementary roles within ``reach`` of each candidate in the same scope.

    The range join runs as an equi-join on bins of width ``reach``. A candidate's padded span is longer than a bin, so
    it overlaps one of the bin's candidates if and only if it overlaps their bounding interval. Joining to one
    interval per bin and role avoids generating candidate pairs.
    """

    def explode_bins(start: Column, end: Column) -> Column:
        return explode(sequence(floor(start / reach), floor(end / reach))).alias("cell")

    bin_bounds = (
        candidates.select("*", explode_bins(col("start"), col("end")))
        .groupBy("row", "scope", "cell", col("role").alias("other_role"))
        .agg(F.min("start").alias("other_start"), F.max("end").alias("other_end"))
    )
    padded_start = col("start") - reach
    padded_end = col("end") + reach
    is_complementary = (col("role") == SECRET) != (col("other_role") == SECRET)
    is_nearby = (col("other_start") <= padded_end) & (col("other_end") >= padded_start)
    linked_roles = sort_array(
        collect_set(when(is_complementary & is_nearby, col("other_role")))
    )
    joined = candidates.select("*", explode_bins(padded_start, padded_end)).join(
        bin_bounds, ["row", "scope", "cell"]
    )
    return joined.groupBy(*candidates.columns).agg(linked_roles.alias("linked_to"))


def find_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = STRONG_DETECTORS + WEAK_DETECTORS,
    reach: int = 256,
) -> DataFrame:
    """Return ``doc_id`` and ``secrets`` for each row of ``docs``, with secrets sorted by start, then detector order.

    Each secret has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, a ``role``, and the roles it is
    ``linked_to``. ``match_start`` is the start of the full match, which includes the key name in an assignment.
    A secret is linked to an identifier or an endpoint at most ``reach`` code points away. Strong matches are always
    reported, weak ones only if they are linked.

    Null and empty texts have no secrets, and long texts are not truncated. Rows with null or duplicate ids each get
    the result for their own text. Other columns are ignored, and empty input returns no rows.
    """
    findings = _link_nearby_candidates(
        store(_find_candidates(docs, detectors)), reach
    ).filter(~col("weak") | (size("linked_to") > 0))
    secret = struct("kind", "start", "end", "role", "linked_to", "match_start").alias(
        "secret"
    )
    sorted_secrets = sort_array(collect_list(struct("start", "rank", secret)))["secret"]
    secrets_by_row = store(findings.groupBy("row").agg(sorted_secrets.alias("secrets")))
    joined = docs.select(row_key().alias("row")).join(secrets_by_row, "row", "left")
    return joined.select("row.doc_id", coalesce("secrets", array()).alias("secrets"))
