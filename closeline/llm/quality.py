"""Quality filtering with two fixed base rules and a decision list learned from labelled documents.

Statistics and filter results are row-level Spark SQL expressions, so they need no Python UDFs and no shuffle.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closeline.llm import decision_lists
from closeline.llm.decision_lists import Rule
from closeline.llm.rows import unique_column_name

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_TRAINING_ROWS = 20_000

_SPACE = r"\x20\x09-\x0D"
_SYMBOLS = "#*$%&|<>"
_TEMP_COLUMNS = ("words", "lines", "keys", "windows")
_POSITION_BITS = 31


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add counts computed over the full `text`, all 0 if it is null. Words are split on ASCII whitespace.

    - `n_words` and `word_chars`: the number of words and their total length in code points;
    - `n_symbols`: characters in `#*$%&|<>`;
    - `n_lines` and `n_dup_lines`: non-blank lines, and those that duplicate an earlier line;
    - `n_repeat_words`: words covered by a trigram that occurs more than once in the text.
    """
    temp_cols = words_col, lines_col, keys_col, trigrams_col = [
        unique_column_name(documents, name) for name in _TEMP_COLUMNS
    ]
    text = F.coalesce("text", F.lit(""))
    tokenized = documents.withColumns(
        {
            words_col: F.array_remove(F.split(text, f"[{_SPACE}]"), ""),
            lines_col: F.filter(
                F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]")
            ),
        }
    )
    tokenized = tokenized.withColumn(
        keys_col, _window_keys(F.col(words_col))
    ).withColumn(trigrams_col, _candidate_windows(F.col(words_col), F.col(keys_col)))
    counts = {
        "n_words": F.size(words_col),
        "word_chars": F.length(F.array_join(words_col, "")),
        "n_symbols": _count_chars(text, _SYMBOLS),
        "n_lines": F.size(lines_col),
        "n_dup_lines": F.size(lines_col) - F.size(F.array_distinct(lines_col)),
        "n_repeat_words": _count_repeated_words(F.col(trigrams_col)),
    }
    return tokenized.withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    ).drop(*temp_cols)


def features() -> dict[str, Column]:
    """Return feature expressions over the output of `with_statistics`. Only features used by a rule are computed."""

    def safe_ratio(numerator: Column, denominator_col: str) -> Column:
        return numerator / F.greatest(denominator_col, F.lit(1))

    text = F.coalesce("text", F.lit(""))
    return {
        "symbols_per_word": safe_ratio(F.col("n_symbols"), "n_words"),
        "repeated_word_share": safe_ratio(F.col("n_repeat_words"), "n_words"),
        "repeated_line_share": safe_ratio(F.col("n_dup_lines"), "n_lines"),
        "capital_share": safe_ratio(_count_chars(text, r"\p{Lu}"), "word_chars"),
        "digit_share": safe_ratio(_count_chars(text, "0-9"), "word_chars"),
        "chars_per_word": safe_ratio(F.col("word_chars"), "n_words"),
        "words_per_line": safe_ratio(F.col("n_words"), "n_lines"),
        "n_words": F.col("n_words").cast("double"),
    }


def learn_rules(
    documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> list[Rule]:
    """Learn rules from `labels` (`doc_id`, `quality` 0 or 1) to reject low-quality documents that pass the base rules.

    Rules are fitted in memory on the statistics of a deterministic random sample of at most `max_rows`
    labelled documents. Null ids and labels are ignored, and conflicting labels resolve to the lower one.
    Returns no rules unless both classes are present.
    """
    sample = (
        labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id")
        .agg((F.min("quality") == 0).alias("poor"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    feature_exprs = features()
    labelled = with_statistics(
        documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    ).select(
        F.xxhash64("doc_id", "text").alias("draw"),
        _fails_base_rules().alias("base_failed"),
        "poor",
        *[expr.alias(name) for name, expr in feature_exprs.items()],
    )
    # Repartition so that statistics are computed in parallel rather than all in the final task.
    rows = labelled.repartition("draw").orderBy("draw").take(max_rows)
    rows = [row for row in rows if not row.base_failed]
    feature_values = {
        name: np.array([row[name] for row in rows], float) for name in feature_exprs
    }
    return decision_lists.fit_rules(
        feature_values, np.array([row.poor for row in rows], bool)
    )


def apply_quality_rules(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the counts from `with_statistics` and the filter result columns:

    - `base_failed`: the text has fewer than 50 words, or more than half of them are repeated;
    - `rejected_by`: the first matching rule in `rules`, or null;
    - `kept`: the document passes the base rules and matches none of `rules`.

    Null or empty texts have no words and fail; texts are never truncated. Rows are evaluated
    independently, so duplicate rows and null ids pass through. Other columns are preserved unless
    they share a name with an output column. Empty input returns no rows.
    """
    result_cols = {
        "base_failed": _fails_base_rules(),
        "rejected_by": decision_lists.first_match(rules, features()),
    }
    evaluated = with_statistics(documents).withColumns(result_cols)
    return evaluated.withColumn("kept", ~F.col("base_failed") & F.isnull("rejected_by"))


def _fails_base_rules() -> Column:
    return F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    )


def _count_chars(text: Column, char_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))


def _window_keys(words: Column) -> Column:
    """Return sorted keys, one per word trigram, with its hash in the high bits and its position in the low bits."""

    def pack_key(word: Column, pos: Column) -> Column:
        return F.shiftleft(
            F.xxhash64(word, words[pos + 1], words[pos + 2]), _POSITION_BITS
        ).bitwiseOR(pos)

    return F.sort_array(
        F.transform(
            F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), pack_key
        )
    )


def _candidate_windows(words: Column, keys: Column) -> Column:
    """Return the few trigrams that share a hash, sorted by text so that exact comparison can rule out collisions."""

    def lookup_trigram(key: Column) -> Column:
        pos = key.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", words[pos], words[pos + 1], words[pos + 2]).alias("words"),
            pos.alias("at"),
        )

    return F.sort_array(
        F.transform(
            _adjacent_duplicates(keys, lambda key: F.shiftright(key, _POSITION_BITS)),
            lookup_trigram,
        )
    )


def _count_repeated_words(trigrams: Column) -> Column:
    starts = _adjacent_duplicates(trigrams, lambda trigram: trigram["words"])["at"]
    return F.size(
        F.array_distinct(
            F.flatten(F.transform(starts, lambda pos: F.array(pos, pos + 1, pos + 2)))
        )
    )


def _adjacent_duplicates(
    sorted_array: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array that have the same `key_fn` value as an adjacent element."""

    def is_duplicate(element: Column, index: Column) -> Column:
        return (key_fn(element) == key_fn(F.get(sorted_array, index - 1))) | (
            key_fn(element) == key_fn(F.get(sorted_array, index + 1))
        )

    return F.filter(sorted_array, is_duplicate)
