"""Credential detection and redaction using only built-in Spark functions.

A credential has up to three parts: an identifier, a secret and the endpoint that accepts them.
Strong parts are recognizable on their own. Weak parts, such as a short password or a username, are
usually false positives in isolation. An interval join links each secret to nearby identifiers and
endpoints in the same scope, and a weak part is reported only if it is linked.

Offsets are zero-based code point positions with exclusive ends. Null text is treated as empty. Each
row is evaluated on its own full text, even if its ID is null or duplicated. Empty input gives empty
output, and other columns pass through unless an output column has the same name. Texts that cannot
contain a reported part (the vast majority) are never shuffled.
"""

from __future__ import annotations

from functools import reduce
from itertools import starmap
from operator import or_
from string import digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigatlas.llm.rows import document_key, unpack_rows
from sigatlas.llm.text import null_to_empty, replace_spans, unpack_with_text
from sigatlas.operators.joins import lookup
from sigatlas.sources.staging import stage

MAX_LINK_DISTANCE = 200
MASK = "[REDACTED]"


class Detector(NamedTuple):
    """A regex rule using leftmost, non-overlapping matches. `group` captures the part ending each.

    Every match contains one of the `cues`, substrings that are much cheaper to check than the regex.
    """

    kind: str
    role: str
    pattern: str
    group: int = 0
    min_length: int = 1
    weak: bool = True
    cues: tuple[str, ...] = (":", "=")


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_HOST_PATTERN = r"[A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]{1,5})?"

# Patterns for credential parts. Parts with the same start offset are reported in this order.
DETECTORS = (
    Detector(
        "assign",
        "secret",
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
        weak=False,
    ),
    Detector(
        "access",
        "identifier",
        r"AKIA[A-Z0-9]+",
        min_length=18,
        weak=False,
        cues=("AKIA",),
    ),
    Detector("hex", "secret", r"[0-9a-f]{16,}", weak=False, cues=("",)),
    Detector(
        "password",
        "secret",
        rf"""(?i)(?:pass(?:word|wd|phrase)?|pwd|secret|token){_ASSIGNMENT_PATTERN}([^\s"',;\[<]{{4,}})""",
        group=1,
    ),
    Detector(
        "opaque",
        "secret",
        r"(?<![\w+/-])(?=[\w+/-]{24})(?=[\w+/-]*[0-9])(?=[\w+/-]*[a-z])(?=[\w+/-]*[A-Z])"
        r"(?<![.%])[\w+][\w+/-]++={0,2}",
        cues=tuple(digits),
    ),
    Detector("url_password", "secret", r"://[^\s:/@]*+:([^\s/@\[]++)(?=@)", group=1),
    Detector("url_user", "identifier", r"://([^\s:/@\[]++)(?=:[^\s/@]++@)", group=1),
    Detector(
        "user",
        "identifier",
        rf"(?i)(?:user(?:_?name)?|login|account|(?:user|client|app|key)_?id){_ASSIGNMENT_PATTERN}([\w.@+-]{{3,}})",
        group=1,
    ),
    Detector("url_host", "endpoint", rf"://(?:[^\s/@]*+@)?({_HOST_PATTERN})", group=1),
    Detector(
        "host",
        "endpoint",
        rf"(?i)(?:host(?:name)?|server){_ASSIGNMENT_PATTERN}(?!\w++://)({_HOST_PATTERN})",
        1,
    ),
    Detector(
        "socket", "endpoint", r"(?<![\w.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}:[0-9]{2,5}"
    ),
)
# A scope ends at a blank line, a line of three dashes, or a `[section]` heading.
_SCOPE_END = Detector(
    "scope",
    "scope",
    r"\n[\x20\t]*+(?:---|\[[\w\x20.-]++\])?[\x20\t\r]*+(?=\n)",
    cues=("\n",),
)
_PARTS_SCHEMA = (
    "array<struct<start:int,end:int,kind:string,role:string,weak:boolean,linked:boolean,"
    "identified:boolean,match_start:int>>"
)
# Secret kinds detected by format alone, and the nearby preceding keywords that confirm them.
_BARE_KINDS = ("hex", "opaque")
_KEYWORD_PATTERN = (
    r"(?i)(?:auth(?:orization)?|bearer|credential|key|pass(?:word|wd)|secret|token)s?\b"
)
_MAX_KEYWORD_DISTANCE = 32


def _has_cue(text: Column, detector: Detector) -> Column:
    return reduce(or_, map(text.contains, detector.cues))


def _may_contain_credentials() -> Column:
    """Check whether the text has a secret or a strong part, which any finding requires."""
    prefilter_detectors = (
        detector
        for detector in DETECTORS
        if detector.role == "secret" or not detector.weak
    )
    text = null_to_empty("row.text")
    return reduce(
        or_,
        (
            _has_cue(text, detector) & text.rlike(detector.pattern)
            for detector in prefilter_detectors
        ),
    )


def _matches(rank: int, detector: Detector) -> Column:
    """Return each match's offset increment, its length, and the length of its captured part."""
    pattern = F.lit(detector.pattern)
    segments = F.arrays_zip(
        F.split("text", pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("match"),
        F.regexp_extract_all("text", pattern, detector.group).alias("part"),
    )
    matches = F.filter(segments, lambda segment: segment["match"].isNotNull())
    return F.transform(
        F.when(_has_cue(F.col("text"), detector), matches).otherwise(F.array()),
        lambda segment, index: F.struct(
            F.lit(rank).alias("rank"),
            index.alias("number"),
            (F.length(segment["gap"]) + F.length(segment["match"])).alias("advance"),
            F.length(segment["part"]).alias("length"),
            F.length(segment["match"]).alias("match_length"),
        ),
    )


def _extract_candidates(texts: DataFrame) -> DataFrame:
    """Return one row per `key` and candidate part in its `text`, with the part's `scope`."""
    detectors = (*DETECTORS, _SCOPE_END)

    def get_detector_field(name: str) -> Column:
        return F.lit([getattr(detector, name) for detector in detectors])[F.col("rank")]

    matches = texts.select(
        "key", F.inline(F.concat(*starmap(_matches, enumerate(detectors))))
    )
    end = (
        F.sum("advance")
        .over(Window.partitionBy("key", "rank").orderBy("number"))
        .cast("int")
    )
    with_offsets = matches.distinct().repartition("key").withColumn("end", end)
    parts = with_offsets.filter(
        F.col("length") >= get_detector_field("min_length")
    ).select(
        "key",
        "rank",
        (F.col("end") - F.col("length")).alias("start"),
        "end",
        (F.col("end") - F.col("match_length")).alias("match_start"),
        *(get_detector_field(name).alias(name) for name in ("kind", "role", "weak")),
    )
    scope = F.count_if(F.col("role") == "scope").over(
        Window.partitionBy("key").orderBy("start")
    )
    role_window = Window.partitionBy("key", "role").orderBy("start", "rank")
    max_previous_end = F.max("end").over(
        role_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    # A weak part is redundant if it is contained in an earlier part with the same role.
    is_new = ~F.col("weak") | (F.col("end") > F.coalesce(max_previous_end, F.lit(0)))
    scoped = parts.withColumns({"scope": scope, "is_new": is_new})
    return scoped.filter(F.col("is_new") & (F.col("role") != "scope")).drop("is_new")


def _find_linked_parts(parts: DataFrame, reach: int) -> DataFrame:
    """Return the secrets within `reach` characters of a non-secret part in the same scope, and vice
    versa. A part is `identified` if it is linked to an identifier.

    The interval join uses bins about `reach` wide. The number of parts per bin is bounded, so the
    cost stays linear even for a text made up entirely of credentials.
    """

    def explode_bins(margin: int) -> Column:
        start = F.col("start") - margin
        end = F.col("end") + margin
        return F.explode(
            F.sequence(*(F.floor(offset / (reach + 1)) for offset in (start, end)))
        )

    is_secret = F.col("role") == "secret"
    left = parts.select(
        "*", (~is_secret).alias("is_secret"), explode_bins(reach).alias("bin")
    )
    other = F.struct("start", "end", "role").alias("other")
    right = parts.select(
        "key",
        "scope",
        is_secret.alias("is_secret"),
        explode_bins(0).alias("bin"),
        other,
    )
    gap = F.greatest(
        F.col("other.start") - F.col("end"), F.col("start") - F.col("other.end")
    )
    linked_pairs = left.join(right, ["key", "scope", "is_secret", "bin"]).filter(
        gap.between(0, reach)
    )
    identified = F.bool_or(F.col("other.role") == "identifier").alias("identified")
    return linked_pairs.groupBy("key", "rank", "start").agg(
        F.lit(True).alias("linked"), identified
    )


def _with_credential_parts(docs: DataFrame, reach: int) -> DataFrame:
    """Return each document packed into a `row` struct, along with its reported `parts`."""
    packed = docs.select(F.struct("*").alias("row"), document_key())
    candidate_docs = stage(packed.filter(_may_contain_credentials()))
    candidate_parts = stage(
        _extract_candidates(candidate_docs.select("key", "row.text"))
    )
    reported = (
        candidate_parts.join(
            _find_linked_parts(candidate_parts, reach), ["key", "rank", "start"], "left"
        )
        .fillna({"linked": False, "identified": False})
        .filter(~F.col("weak") | F.col("linked"))
    )
    fields = (
        "start",
        "end",
        "kind",
        "role",
        "weak",
        "linked",
        "identified",
        "match_start",
    )
    part = F.struct(*fields).alias("part")
    sorted_parts = F.sort_array(F.collect_list(F.struct("start", "rank", part)))["part"]
    parts_by_key = stage(reported.groupBy("key").agg(sorted_parts.alias("parts")))

    empty_parts = F.array().cast(_PARTS_SCHEMA)
    scanned = lookup(candidate_docs, parts_by_key, "key", "left").select(
        "row", F.coalesce("parts", empty_parts)
    )
    return (
        packed.filter(~_may_contain_credentials())
        .select("row", empty_parts.alias("parts"))
        .union(scanned)
    )


def find_credentials(docs: DataFrame, reach: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Add a `parts` column with the `start`, `end`, `kind` and `role` of each reported part, in text
    order. Flags indicate whether it is `weak`, `linked` to another part within `reach` characters,
    and `identified` (linked to an identifier). `match_start` is the offset of the full match,
    including any prefix such as `token = `."""
    return unpack_rows(_with_credential_parts(docs, reach), parts=F.col("parts"))


def redact_credentials(
    docs: DataFrame, reach: int = MAX_LINK_DISTANCE, mask: str = MASK
) -> DataFrame:
    """Replace each contiguous span of secrets and access keys with `mask`, keeping all rows.

    Hosts and usernames are preserved. So are hashes, long numbers and other strings that only look
    like secrets, unless they are linked to an identifier or follow a keyword such as "key".
    """

    def should_redact(part: Column) -> Column:
        context_start = F.greatest(part["start"] - _MAX_KEYWORD_DISTANCE, F.lit(0))
        context = F.array_join(
            F.slice("characters", context_start + 1, part["start"] - context_start), ""
        )
        is_confirmed = (
            ~part["kind"].isin(*_BARE_KINDS)
            | part["identified"]
            | context.rlike(_KEYWORD_PATTERN)
        )
        return F.when(part["role"] == "secret", is_confirmed).otherwise(~part["weak"])

    characters = F.when(F.size("parts") > 0, F.split("row.text", ""))
    scanned = _with_credential_parts(docs, reach).withColumn("characters", characters)
    scanned = scanned.withColumn("masked", F.filter("parts", should_redact))
    redacted = replace_spans(F.col("characters"), F.col("masked"), mask)
    return unpack_with_text(scanned, F.when(F.size("masked") > 0, redacted))
