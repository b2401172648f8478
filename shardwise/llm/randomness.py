"""Distinguish random strings, such as keys, from ordinary long tokens using only column expressions.

A token's encoding is the one with the smallest alphabet that contains all its symbols. Four tests
run against that alphabet: chi-squared on symbols, chi-squared on character classes, runs above and
below the alphabet's midpoint, and serial correlation.

The tests have little statistical power on short tokens, so passing them is weak evidence. The
statistics are therefore also summed and tested against the opposite hypothesis: that the token is
as far from uniform as natural language. That p-value can only be small for a sufficiently long
token, and it is the one used for false discovery rate control.
"""

from collections.abc import Callable
from functools import reduce
from operator import add
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_sort,
    btrim,
    cbrt,
    coalesce,
    exp,
    get,
    greatest,
    instr,
    least,
    lit,
    log,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    substring,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from shardwise.llm.expressions import let

# Alphabets of common encodings, smallest first.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper base36": digits + ascii_uppercase,
    "base62": ascii_uppercase + ascii_lowercase + digits,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}

_CHARACTER_CLASSES = ("[A-Z]", "[a-z]", "[^A-Za-z]")
_WORD_OR_NUMBER = "^(?:[A-Z]*+[a-z]*+|[0-9]++)$"
# Fraction of truly random tokens that each test rejects.
_SIGNIFICANCE_LEVEL = 0.002
# Minimum chi-squared contribution per symbol of natural language. English is about three.
_LANGUAGE_EFFECT_SIZE = 2.5


def assess(token: Column) -> Column:
    """Return a struct of the token's p-values, which are null for words, numbers or mixed encodings.

    ``uniform``, ``classes``, ``runs`` and ``serial`` are small if the token is not random.
    ``ordinary`` is small if it is too uniform for natural language, and 1 if it fails any test.
    """
    matching_alphabets = F.filter(
        lit(list(ENCODINGS.values())), lambda alphabet: btrim(token, alphabet) == ""
    )
    encoding = when(~token.rlike(_WORD_OR_NUMBER), get(matching_alphabets, 0))
    return let(encoding, lambda alphabet: _p_values(token, alphabet))


def flag_random_tokens(tokens: Column, false_discovery_rate: float) -> Column:
    """Return a boolean array marking which tokens are classified as random.

    Uses the Benjamini-Hochberg procedure with each p-value weighted by the logarithm of its
    token's length (Genovese et al., 2006), since a longer token is more likely to be a key.
    """
    num_tokens = size(tokens)
    total_weight = aggregate(
        tokens, lit(0.0), lambda acc, token: acc + _token_weight(token)
    )

    def compute_weighted_p_values(mean_weight: Column) -> Column:
        return transform(
            tokens,
            lambda token: assess(token)["ordinary"]
            * mean_weight
            / _token_weight(token),
        )

    def apply_benjamini_hochberg(p_values: Column) -> Column:
        below_threshold = F.filter(
            array_sort(p_values),
            lambda p, i: p <= false_discovery_rate * (i + 1) / num_tokens,
        )
        return let(
            array_max(below_threshold),
            lambda cutoff: transform(
                p_values, lambda p: coalesce(p <= cutoff, lit(False))
            ),
        )

    return let(
        let(try_divide(total_weight, num_tokens), compute_weighted_p_values),
        apply_benjamini_hochberg,
    )


def _token_weight(token: Column) -> Column:
    return log(F.length(token) + 2)


def _p_values(token: Column, alphabet: Column) -> Column:
    alphabet_size = F.length(alphabet)

    def compute_statistics(values: Column) -> Column:
        return struct(
            _symbol_statistic(token, alphabet, size(values)).alias("uniform"),
            _class_statistic(token, alphabet, size(values)).alias("classes"),
            _runs_statistic(values, alphabet_size).alias("runs"),
            _serial_statistic(values, alphabet_size).alias("serial"),
        )

    def to_p_values(stats: Column) -> Column:
        dof_by_test = {
            "uniform": alphabet_size - 1,
            "classes": lit(2),
            "runs": lit(1),
            "serial": lit(1),
        }
        p_values = {
            name: 1 - _chi_squared_cdf(stats[name], dof)
            for name, dof in dof_by_test.items()
        }
        combined_stat = stats["uniform"] + stats["runs"] + stats["serial"]
        language_p_value = _chi_squared_cdf(
            combined_stat, alphabet_size + 1, _LANGUAGE_EFFECT_SIZE * F.length(token)
        )
        any_test_failed = least(*p_values.values()) < _SIGNIFICANCE_LEVEL
        return struct(
            *(p.alias(name) for name, p in p_values.items()),
            when(any_test_failed, 1.0).otherwise(language_p_value).alias("ordinary"),
        )

    def to_alphabet_indices(symbols: Column) -> Column:
        return transform(
            sequence(lit(1), F.length(symbols)),
            lambda pos: instr(alphabet, substring(symbols, pos, 1).cast("string")) - 1,
        )

    values = let(token.cast("binary"), to_alphabet_indices)
    return when(alphabet.isNotNull(), let(let(values, compute_statistics), to_p_values))


def _symbol_statistic(token: Column, alphabet: Column, length: Column) -> Column:
    def add_squared_count(acc: Column, symbol: Column) -> Column:
        return acc + F.pow(length - octet_length(replace(token, symbol)), 2)

    sum_of_squares = aggregate(split(alphabet, ""), lit(0.0), add_squared_count)
    return sum_of_squares * F.length(alphabet) / length - length


def _class_statistic(token: Column, alphabet: Column, length: Column) -> Column:
    def compute_term(class_pattern: str) -> Column:
        expected = length * (
            regexp_count(alphabet, lit(class_pattern)) / F.length(alphabet)
        )
        observed = length - F.length(regexp_replace(token, class_pattern, ""))
        return zeroifnull(try_divide(F.pow(observed - expected, 2), expected))

    return reduce(add, map(compute_term, _CHARACTER_CLASSES))


def _runs_statistic(values: Column, alphabet_size: Column) -> Column:
    """Compute the runs statistic. Random symbols switch alphabet halves with probability 0.5."""
    num_pairs = size(values) - 1
    num_crossings = _sum_over_steps(
        values,
        lambda a, b: ((a < alphabet_size / 2) != (b < alphabet_size / 2)).cast("int"),
    )
    return try_divide(F.pow(2 * num_crossings - num_pairs, 2), num_pairs)


def _serial_statistic(values: Column, alphabet_size: Column) -> Column:
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size * alphabet_size - 1) / 12
    sum_of_products = _sum_over_steps(values, lambda a, b: (a - mean) * (b - mean))
    return try_divide(F.pow(sum_of_products / variance, 2), size(values) - 1)


def _sum_over_steps(
    values: Column, pair_fn: Callable[[Column, Column], Column]
) -> Column:
    def add_pair(acc: Column, i: Column) -> Column:
        return acc + zeroifnull(pair_fn(get(values, i - 1), get(values, i)))

    return aggregate(sequence(lit(1), size(values)), lit(0.0), add_pair)


def _chi_squared_cdf(
    x: Column, dof: Column, noncentrality: Column | float = 0.0
) -> Column:
    """Approximate the CDF using a cube-root transform and a logistic fit of the normal CDF."""
    mean = dof + noncentrality
    variance = 2 * (mean + noncentrality) / (9 * mean * mean)
    z_score = (cbrt(greatest(x, lit(0.0)) / mean) - 1 + variance) / sqrt(variance)
    return let(z_score, lambda z: 1 / (1 + exp(-1.5976 * z - 0.070566 * z * z * z)))
