"""Detect and redact secrets using only built-in Spark functions, without a shuffle.

Three regexes match known secret formats. Any other long token is interpreted in the smallest
encoding alphabet that contains all of its characters and given three randomness tests: chi-squared
uniformity over the alphabet, runs of character classes, and serial correlation. A token that
matches no encoding, such as a key in a path or after a prefix, is split into subtokens that do.

The norm of the three z-scores measures distance from randomness. It is about 1.6 for a random key
of any length, but grows with the square root of the length for names, paths and words. This gives
each token a p-value under the null hypothesis of ordinary text; short tokens rarely reach
significance. The Benjamini-Hochberg (1995) procedure then selects secrets from all of a document's
tokens, so a long document needs stronger evidence for a single finding.
"""

from collections import Counter
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamewatch.llm.expressions import let, running_totals, array_sum

# Known secret formats: (regex, capture group of the secret value, minimum value length).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM_KIND = "random"
SECRET_KINDS = (*SECRET_PATTERNS, RANDOM_KIND)

# Alphabets used to encode keys, smallest first.
ENCODING_ALPHABETS = (
    digits + "abcdef",
    digits + "ABCDEF",
    ascii_uppercase + "234567",
    digits + ascii_lowercase,
    digits + ascii_uppercase,
    digits + ascii_uppercase + ascii_lowercase,
    ascii_uppercase + ascii_lowercase + digits + "+/",
    ascii_uppercase + ascii_lowercase + digits + "-_",
)

# Matches 16 or more consecutive characters of a class, excluding plain numbers and words.
_TOKEN_PATTERN_TEMPLATE = (
    "(?<!{0})(?={0}{{16}})(?!(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)(?!{0})){0}++"
)
_TOKEN_PATTERN = _TOKEN_PATTERN_TEMPLATE.format("[A-Za-z0-9+/_-]")

# No encoding mixes "+/" with "_-". A key may use either pair, or neither.
_SUBTOKEN_PATTERNS = [
    _TOKEN_PATTERN_TEMPLATE.format(f"[A-Za-z0-9{extra_chars}]")
    for extra_chars in ("+/", "_-", "")
]

# Only 0.1% of random tokens exceed this distance (chi distribution, 3 degrees of freedom).
_MAX_RANDOM_DISTANCE = 4.03

# Approximate lower bound on distance / sqrt(length) for ordinary text tokens.
_TEXT_DISTANCE = 1.0

_SPANS_TYPE = "array<struct<start:int,rank:int,end:int,value:string>>"


def scan_secrets(docs: DataFrame, false_discovery_rate: float = 0.01) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start``, ``end`` and ``value_start`` of each finding.

    Positions are zero-based code point offsets into ``text``, with an exclusive end. An assignment
    starts at its keyword, and any other finding at its value. Findings are sorted by start, then
    by ``SECRET_KINDS`` order. Known-format findings may overlap, and a random token is included
    unless the previous finding covers it. Overlapping random subtokens are merged into one finding.
    Rows are scanned independently, null text has no findings, and an existing ``secrets`` column
    is overwritten.
    """
    return docs.withColumn("secrets", _detect_secrets(false_discovery_rate))


def redact_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.01, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each value that ``scan_secrets`` detects in ``text`` with ``mask``.

    ``n_chars``, if present, is recomputed for redacted rows. Everything else, including null text,
    is unchanged.
    """

    def build_row(text: Column) -> Column:
        row = F.struct("*").withField("text", F.coalesce(text, "text"))
        if "n_chars" not in docs.columns:
            return row
        return row.withField("n_chars", F.coalesce(F.length(text), "n_chars"))

    redacted = let(
        _detect_secrets(false_discovery_rate),
        lambda findings: _mask_spans(F.col("text"), findings, mask),
    )
    return docs.select(F.inline(F.transform(F.array(redacted), build_row)))


def _detect_secrets(false_discovery_rate: float) -> Column:
    text = F.coalesce("text", F.lit(""))
    pattern_findings = F.concat(
        *[_match_spans(text, kind, *spec) for kind, spec in SECRET_PATTERNS.items()]
    )
    pattern_findings = F.transform(
        pattern_findings,
        lambda x: _finding_struct(
            x["start"], x["rank"], x["end"], x["end"] - F.length(x["value"])
        ),
    )
    tokens = F.flatten(
        F.transform(_match_spans(text, RANDOM_KIND, _TOKEN_PATTERN), _candidate_spans)
    )
    random_findings = let(
        let(tokens, lambda x: _benjamini_hochberg(x, false_discovery_rate)), _merged
    )
    return F.transform(
        let(
            F.sort_array(F.concat(pattern_findings, random_findings)),
            _drop_covered_tokens,
        ),
        lambda span: F.struct(
            F.lit(list(SECRET_KINDS))[span["rank"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            span["value_start"].alias("value_start"),
        ),
    )


def _finding_struct(
    start: Column, rank: Column, end: Column, value_start: Column
) -> Column:
    return F.struct(
        start.alias("start"),
        rank.alias("rank"),
        end.alias("end"),
        value_start.alias("value_start"),
    )


def _candidate_spans(token: Column) -> Column:
    """Return the token's span if it matches an encoding, otherwise its distinct subtoken spans."""
    value, offset = token["value"], token["start"]

    def to_absolute_span(subtoken: Column) -> Column:
        shifted = subtoken.withField("start", subtoken["start"] + offset)
        return shifted.withField("end", subtoken["end"] + offset)

    subtokens = F.array_distinct(
        F.concat(
            *[
                _match_spans(value, RANDOM_KIND, pattern)
                for pattern in _SUBTOKEN_PATTERNS
            ]
        )
    )
    is_mixed = value.rlike("[+/]") & value.rlike("[_-]")
    return F.when(is_mixed, F.transform(subtokens, to_absolute_span)).otherwise(
        F.array(token)
    )


def _merged(random: Column) -> Column:
    """Merge each group of overlapping random token spans into one finding."""

    def merge_intervals(bounds: Column) -> Column:
        starts, ends = bounds[0], bounds[1]
        return F.zip_with(
            F.filter(
                starts, lambda start, i: start >= F.coalesce(F.get(ends, i - 1), start)
            ),
            F.filter(ends, lambda end, i: end <= F.coalesce(F.get(starts, i + 1), end)),
            lambda start, end: _finding_struct(
                start, F.lit(SECRET_KINDS.index(RANDOM_KIND)), end, start
            ),
        )

    return let(
        F.array(F.sort_array(random["start"]), F.sort_array(random["end"])),
        merge_intervals,
    )


def _mask_spans(text: Column, secrets: Column, mask: str) -> Column:
    """Replace each span covered by ``secrets`` with ``mask``, or return null if there are none."""

    def mask_chars(chars: Column) -> Column:
        # With starts and ends sorted separately, no secret lies between an end and the next start.
        gaps = F.zip_with(
            F.concat(F.array(F.lit(0)), F.sort_array(secrets["end"])),
            F.concat(F.sort_array(secrets["value_start"]), F.array(F.size(chars) + 1)),
            lambda start, end: F.when(
                (end > start) | (start == 0),
                F.array_join(F.slice(chars, start + 1, end - start), ""),
            ),
        )
        return F.array_join(gaps, mask)

    return F.when(F.size(secrets) > 0, let(F.split(text, ""), mask_chars))


def randomness_scores(token: Column) -> Column:
    """Return the ``uniformity``, ``runs`` and ``serial`` z-scores of a token.

    The token must have at least two characters. Returns null if no encoding contains all of them.
    """
    matching_encodings = F.filter(
        F.array(*map(_encoding_profile, ENCODING_ALPHABETS)),
        lambda profile: F.btrim(token, profile["alphabet"]) == "",
    )

    def score_with_encoding(encoding: Column) -> Column:
        symbols = F.transform(
            F.split(token, ""), lambda c: F.position(c, encoding["alphabet"]) - 1
        )
        return F.when(
            encoding.isNotNull(),
            let(symbols, lambda x: _run_randomness_tests(x, encoding)),
        )

    return let(F.get(matching_encodings, 0), score_with_encoding)


def _encoding_profile(alphabet: str) -> Column:
    """Build a struct of the alphabet, each symbol's character class, and class probabilities.

    ``two_alike`` and ``three_alike`` are the probabilities that two or three random symbols share
    a class.
    """
    classes = [c.isdigit() + 2 * c.isupper() + 3 * c.islower() for c in alphabet]
    class_probs = [count / len(alphabet) for count in Counter(classes).values()]
    return F.struct(
        F.lit(alphabet).alias("alphabet"),
        F.split(F.lit("".join(map(str, classes))), "").alias("classes"),
        F.lit(sum(p**2 for p in class_probs)).alias("two_alike"),
        F.lit(sum(p**3 for p in class_probs)).alias("three_alike"),
    )


def _run_randomness_tests(symbols: Column, encoding: Column) -> Column:
    length = F.size(symbols).cast("double")
    base = F.length(encoding["alphabet"])
    classes = encoding["classes"]
    p_pair = encoding["two_alike"]
    p_triple = encoding["three_alike"]

    def sum_adjacent_pairs(term_fn) -> Column:
        n_pairs = F.size(symbols) - 1
        terms = F.zip_with(
            F.slice(symbols, 1, n_pairs), F.slice(symbols, 2, n_pairs), term_fn
        )
        return array_sum(terms, "double")

    squared_counts = F.transform(
        F.array_distinct(symbols),
        lambda a: F.pow(F.size(F.filter(symbols, lambda b: a == b)), 2),
    )
    chi_squared = array_sum(squared_counts, "double") * base / length - length
    uniformity = (chi_squared - (base - 1)) / F.sqrt(2 * (base - 1) * (1 - 1 / length))

    transitions = sum_adjacent_pairs(
        lambda a, b: (classes[a] != classes[b]).cast("double")
    )
    variance = (length - 1) * p_pair * (1 - p_pair) + 2 * (length - 2) * (
        p_triple - p_pair * p_pair
    )
    runs = (transitions - (length - 1) * (1 - p_pair)) / F.sqrt(variance)

    mean = (base - 1) / 2
    product_sum = sum_adjacent_pairs(lambda a, b: (a - mean) * (b - mean))
    serial = product_sum / ((base * base - 1) / 12) / F.sqrt(length - 1)
    return F.struct(
        uniformity.alias("uniformity"), runs.alias("runs"), serial.alias("serial")
    )


def _p_value(token: Column) -> Column:
    """Return the probability that ordinary text looks as random as ``token``.

    Returns 1 if the token fails the randomness tests.
    """

    def distance_to_p_value(distance: Column) -> Column:
        z = distance - _TEXT_DISTANCE * F.sqrt(F.length(token))
        # Logistic approximation of the normal CDF (Bowling et al., 2009).
        normal_cdf = 1 / (1 + F.exp(-1.5976 * z - 0.07056 * F.pow(z, 3)))
        return F.when(distance <= _MAX_RANDOM_DISTANCE, normal_cdf).otherwise(1.0)

    def compute_distance(scores: Column) -> Column:
        return reduce(F.hypot, [scores["uniformity"], scores["runs"], scores["serial"]])

    return let(let(randomness_scores(token), compute_distance), distance_to_p_value)


def _benjamini_hochberg(tokens: Column, fdr: Column) -> Column:
    """Sort tokens by p-value and return those up to the last with ``p <= fdr * rank / n``."""

    def select_significant(ranked: Column) -> Column:
        passing_ranks = F.transform(
            ranked, lambda x, i: F.when(x["p"] * F.size(ranked) <= fdr * (i + 1), i + 1)
        )
        return F.slice(
            ranked["span"], 1, F.coalesce(F.array_max(passing_ranks), F.lit(0))
        )

    scored_tokens = F.transform(
        tokens,
        lambda span: F.struct(_p_value(span["value"]).alias("p"), span.alias("span")),
    )
    return let(F.sort_array(scored_tokens), select_significant)


def _match_spans(
    text: Column, kind: str, pattern: str, group: int = 0, min_length: int = 1
) -> Column:
    """Return the spans of regex matches whose value has at least ``min_length`` characters.

    The value is the capture ``group``, which must be at the end of the match.
    """

    def locate_matches(matches: Column) -> Column:
        # Spark does not return match offsets, so derive them from the match and gap lengths.
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        segment_lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.zip_with(
            matches,
            let(segment_lengths, running_totals),
            lambda match, end: F.struct(
                (end - F.length(match)).alias("start"),
                F.lit(SECRET_KINDS.index(kind)).alias("rank"),
                end.alias("end"),
                (F.regexp_extract(match, pattern, group) if group else match).alias(
                    "value"
                ),
            ),
        )
        valid_spans = F.filter(
            spans, lambda span: F.length(span["value"]) >= min_length
        )
        return F.when(F.size(matches) > 0, valid_spans).otherwise(
            F.array().cast(_SPANS_TYPE)
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _drop_covered_tokens(ordered: Column) -> Column:
    """Drop random tokens that are fully contained in the preceding span."""

    def should_keep(span: Column, index: Column) -> Column:
        previous_end = F.coalesce(F.get(ordered, index - 1)["end"], F.lit(0))
        return (span["rank"] < SECRET_KINDS.index(RANDOM_KIND)) | (
            span["end"] > previous_end
        )

    return F.filter(ordered, should_keep)
