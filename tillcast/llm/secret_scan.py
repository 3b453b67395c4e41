"""Secret detection and redaction using regex rules and two character-level Markov models.

One model describes random strings and the other ordinary identifiers. A long token is flagged if
it is much more likely under the first. Training is an aggregation, and scanning is a column
expression that needs neither a shuffle nor Python on the executors.
"""

import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    base64,
    col,
    concat,
    concat_ws,
    exists,
    explode,
    floor,
    get,
    greatest,
    initcap,
    instr,
    lit,
    log2,
    pmod,
    regexp_extract,
    regexp_extract_all,
    replace,
    right,
    rpad,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tillcast.llm.corpus import sample_by_hash, text_or_empty

# Regex rules: credential assignments, cloud access key ids, and long hexadecimal strings.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 6
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
LONG_HEX_PATTERN = "[0-9a-f]{24,}"
RULE_KINDS = ("assign", "access", "hex")
KINDS = (*RULE_KINDS, "random")

# Candidate tokens scored by the Markov models, and their character classes.
CANDIDATE_PATTERN = "[A-Za-z0-9+/_-]{16,}"
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
ALPHABET = "".join(CHARACTER_CLASSES)

# Common source code words, so the identifier model is not trained on corpus prose alone.
CODE_WORDS = (
    "account add application array base buffer build cache check class client config connection "
    "context controller count create data default delete document error event exception factory "
    "field file find format function get group handler header helper image index input item key "
    "length list load manager map max message model name node number object option output parse "
    "path point project property query read request response result server service session set "
    "size source start state stream string system table test time type update user value version "
    "view window worker write"
)

PLACEHOLDER = "[SECRET]"
CHUNK_CHARACTERS = 1024


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratios for all `ALPHABET` bigrams, and the threshold on a token's mean ratio."""

    ratios: tuple[float, ...]
    threshold: float = 0.5


def fit_secret_model(samples: DataFrame, threshold: float = 0.5) -> SecretModel:
    """Train both models from labelled `samples` (`token`, `is_random`); nulls are ignored."""
    bigrams = samples.select(
        "is_random", explode(_transitions(col("token"))).alias("pair")
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, bigram, count in (
        bigrams.dropna().groupBy("is_random", "pair").count().collect()
    ):
        first, second = divmod(bigram, len(ALPHABET))
        counts[bool(is_random)][ALPHABET[first], ALPHABET[second]] = count
    probs = zip(
        _transition_probabilities(counts[True]),
        _transition_probabilities(counts[False]),
    )
    return SecretModel(
        tuple(math.log(p_random / p_ident) for p_random, p_ident in probs), threshold
    )


def default_samples(
    docs: DataFrame, max_documents: int = 200, num_samples: int = 3000
) -> DataFrame:
    """Generate labelled training samples for an unlabelled corpus.

    Positives are `num_samples` digests in common key encodings. Negatives are identifiers in common
    naming styles, built from `CODE_WORDS` and the words of at most `max_documents` documents.
    """
    ids = docs.sparkSession.range(num_samples, numPartitions=1)
    digest = sha2(col("id").cast("string"), 256)
    encoded = translate(base64(unhex(digest)), "=", "")
    alnum = translate(encoded, "+/", "")
    encodings = array(
        digest, encoded, translate(encoded, "+/", "-_"), alnum, upper(alnum)
    )
    positives = ids.select(_choose_by_hash(encodings, col("id")).alias("token"))

    hashed_docs = docs.select("text", xxhash64("doc_id").alias("draw"))
    doc_words = regexp_extract_all("text", lit(r"\b[A-Za-z][a-z]{1,14}\b"), 0)
    triples = _let(doc_words, _word_triples)
    doc_triples = sample_by_hash(hashed_docs, max_documents).select(
        explode(triples).alias("words")
    )
    vocabulary = split(lit(CODE_WORDS), " ")
    sampled_words = (
        _choose_by_hash(vocabulary, xxhash64("id", lit(i))) for i in range(3)
    )
    all_triples = doc_triples.unionByName(
        ids.select(array(*sampled_words).alias("words"))
    )
    negatives = all_triples.select(_make_identifier(col("words")).alias("token"))
    return positives.withColumn("is_random", lit(True)).unionByName(
        negatives.withColumn("is_random", lit(False))
    )


def scan_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Return `doc_id` and the secret `spans` in the full text of each row, including duplicates.

    A span has `kind`, `start`, `end` (exclusive) and `value_start`, where the secret itself begins
    within an assignment. Offsets are in code points. Spans are sorted by start, then `KINDS` order.
    Rule spans may overlap; a model span is dropped if a single rule span contains it. Null and
    empty texts have no spans, null ids are preserved, and empty input produces empty output.
    """
    return docs.select("doc_id", secret_spans(text_or_empty(), model).alias("spans"))


def redact_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Replace each run of secret characters in `text` with a placeholder.

    All rows and columns are preserved. Null texts and texts without secrets are unchanged.
    """
    text = col("text").cast("string")

    def redact(spans: Column) -> Column:
        return when(size(spans) > 0, _redact_spans(text, spans)).otherwise(text)

    return docs.withColumn("text", _let(secret_spans(text_or_empty(), model), redact))


def secret_spans(text: Column, model: SecretModel) -> Column:
    """Build the `spans` expression described in `scan_secrets`. `text` must not be null."""

    def get_assigned_length(match: Column) -> Column:
        length = F.length(regexp_extract(match, ASSIGNMENT_PATTERN, 2))
        return when(length >= MIN_ASSIGNED_LENGTH, length)

    def find_random_spans(ratios: Column) -> Column:
        def get_random_length(match: Column) -> Column:
            bigrams = _transitions(match)
            total = aggregate(
                bigrams, lit(0.0), lambda acc, bigram: acc + ratios[bigram]
            )
            return when(
                total / (F.length(match) - 1) >= model.threshold, F.length(match)
            )

        return _find_match_spans(text, "random", CANDIDATE_PATTERN, get_random_length)

    def prefilter(condition: Column) -> Column:
        return when(condition, text).otherwise("")

    def drop_redundant_spans(spans: Column) -> Column:
        def null_if_redundant(span: Column, max_prev_end: Column) -> Column:
            fields = (
                span[name].alias(name)
                for name in ("kind", "start", "end", "value_start")
            )
            return when(
                (span.kind != "random") | (span.end > max_prev_end), struct(*fields)
            )

        return array_compact(
            zip_with(spans, _max_previous_ends(spans), null_if_redundant)
        )

    all_spans = concat(
        _find_match_spans(
            prefilter(text.contains("=") | text.contains(":")),
            "assign",
            ASSIGNMENT_PATTERN,
            get_assigned_length,
        ),
        _find_match_spans(
            prefilter(text.contains("AKIA")), "access", ACCESS_KEY_PATTERN, F.length
        ),
        _find_match_spans(text, "hex", LONG_HEX_PATTERN, F.length),
        _let(
            split(lit(",".join(map(repr, model.ratios))), ",").cast("array<double>"),
            find_random_spans,
        ),
    )
    return _let(sort_array(all_spans), drop_redundant_spans)


def _find_match_spans(
    text: Column, kind: str, pattern: str, secret_length: Callable[[Column], Column]
) -> Column:
    """Return spans of the leftmost non-overlapping matches whose `secret_length` is not null.

    Spark does not return match offsets, so they come from a prefix sum of match and gap lengths.
    """

    def build_span(match: Column, end: Column) -> Column:
        return struct(
            (end - F.length(match)).alias("start"),
            lit(KINDS.index(kind)).alias("rank"),
            lit(kind).alias("kind"),
            end.alias("end"),
            (end - secret_length(match)).alias("value_start"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = zip_with(matches, _prefix_scan(lengths, lambda a, b: a + b), build_span)
        has_secret = exists(matches, lambda match: secret_length(match).isNotNull())
        secrets = F.filter(spans, lambda span: span.value_start.isNotNull())
        return when(has_secret, secrets).otherwise(array())

    return _let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _redact_spans(text: Column, spans: Column) -> Column:
    """Redact the spans' values. The text is chunked because substring cost grows with the offset."""

    def slice_chunks(chunks: Column, start: Column, end: Column) -> Column:
        indices = sequence(
            *((offset / CHUNK_CHARACTERS).cast("int") for offset in (start, end))
        )
        chunk_text = array_join(transform(indices, lambda i: get(chunks, i)), "")
        return substring(chunk_text, start % CHUNK_CHARACTERS + 1, end - start)

    def build_text(chunks: Column, value_spans: Column) -> Column:
        def build_part(span: Column, max_prev_end: Column) -> Column:
            gap = slice_chunks(chunks, greatest(max_prev_end, lit(0)), span.start)
            return when(span.start > max_prev_end, concat(gap, lit(PLACEHOLDER)))

        parts = zip_with(value_spans, _max_previous_ends(value_spans), build_part)
        return concat(
            array_join(parts, ""), substr(text, array_max(value_spans.end) + 1)
        )

    value_spans = sort_array(
        transform(
            spans, lambda s: struct(s.value_start.alias("start"), s.end.alias("end"))
        )
    )
    chunked = regexp_extract_all(text, lit(f"(?s).{{{CHUNK_CHARACTERS}}}+|.++"), 0)
    return _let(
        chunked,
        lambda chunks: _let(value_spans, lambda ordered: build_text(chunks, ordered)),
    )


def _max_previous_ends(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, or -1 for the first."""
    ends = F.slice(concat(array(lit(-1)), spans.end), 1, size(spans))
    return _prefix_scan(ends, greatest)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive integer prefix scan. Doubling keeps it fast on texts with many secrets."""

    def scan_step(acc: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(items: Column) -> Column:
        powers = sequence(lit(0), floor(log2(size(items) + 1)))
        return aggregate(powers, items, scan_step)

    return _let(values.cast("array<int>"), scan)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once even when reused in nested lambdas."""
    return transform(array(value), body)[0]


def _transitions(token: Column) -> Column:
    """Return a token's bigram indices, skipping bigrams with a character outside `ALPHABET`."""

    def encode_bigrams(codes: Column) -> Column:
        def encode_pair(first: Column, second: Column) -> Column:
            return when((first >= 0) & (second >= 0), first * len(ALPHABET) + second)

        return array_compact(
            zip_with(codes, F.slice(codes, 2, size(codes)), encode_pair)
        )

    codes = transform(split(token, ""), lambda char: instr(lit(ALPHABET), char) - 1)
    return _let(codes, encode_bigrams)


def _transition_probabilities(counts: Counter) -> list[float]:
    """Estimate transition probabilities by averaging character-level and class-level estimates.

    Bigrams not seen in training back off to the estimate for their character classes.
    """
    char_to_class = {
        character: members for members in CHARACTER_CLASSES for character in members
    }
    char_totals = Counter()
    class_counts = Counter()
    class_totals = Counter()
    for (first, second), count in counts.items():
        char_totals[first] += count
        class_counts[char_to_class[first], char_to_class[second]] += count
        class_totals[char_to_class[first]] += count
    probs = []
    for first, second in product(ALPHABET, repeat=2):
        source = char_to_class[first]
        target = char_to_class[second]
        prior = (
            (class_counts[source, target] + 1)
            / (class_totals[source] + len(CHARACTER_CLASSES))
            / len(target)
        )
        probs.append(
            (prior + (counts[first, second] + prior) / (char_totals[first] + 1)) / 2
        )
    return probs


def _word_triples(words: Column) -> Column:
    def build_triple(word: Column, i: Column) -> Column:
        return when(i % 3 == 2, array(words[i - 2], words[i - 1], word))

    return array_compact(transform(words, build_triple))


def _make_identifier(words: Column) -> Column:
    """Format three words as an identifier or separator-padded heading, choosing a style by hash."""
    seed = xxhash64(words)
    number = pmod(xxhash64(seed), lit(10**8)).cast("string")
    pascal_case = replace(initcap(array_join(words, " ")), lit(" "))
    styles = array(
        array_join(words, ""),
        array_join(words, "_"),
        array_join(words, "/"),
        upper(array_join(words, "_")),
        pascal_case,
        concat(pascal_case, right(number, lit(2))),
        concat_ws("-", words, number, right(number, lit(4))),
        rpad(
            words[0],
            24,
            _choose_by_hash(lit(list(CHARACTER_CLASSES[-1])), xxhash64(seed)),
        ),
    )
    return _choose_by_hash(styles, seed)


def _choose_by_hash(choices: Column, hash_value: Column) -> Column:
    return _let(choices, lambda items: items[pmod(hash_value, size(items)).cast("int")])
