"""Document quality rules, stored as a results table of text metrics and failure bitmasks.

The text is scanned once to build the results. Filtering by policy, comparing policies and running
rule ablations are then bitwise operations on that table. Everything runs in Spark SQL.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.columns import split_words


@dataclass(frozen=True)
class Rule:
    """A SQL predicate on the text metrics. Never reassign a ``bit``: stored results rely on it."""

    bit: int
    name: str
    fails_if: str


RULES = (
    Rule(0, "too_short", "n_words < 50"),
    Rule(1, "repetitive", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "too_long", "n_words > 100000"),
    Rule(3, "odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words"),
    Rule(4, "many_symbols", "100 * n_symbols > 10 * n_words"),
    Rule(5, "repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule(6, "shouting", "100 * n_capitals > 50 * n_letters"),
    Rule(7, "few_letters", "100 * n_letters < 60 * word_chars"),
    Rule(8, "bullet_list", "100 * n_bullet_lines > 90 * n_lines"),
    Rule(9, "teasers", "100 * n_ellipsis_lines > 30 * n_lines"),
    Rule(10, "filler_text", "has_filler"),
    Rule(11, "abusive", "n_insults >= 2 AND 200 * n_insults > n_words"),
)

TermsByLanguage = Mapping[str, Sequence[str]]

# Common toxic terms by language. A single match is inconclusive, so the rule checks term density.
TOXIC_TERMS: TermsByLanguage = {
    "en": (
        "asshole bastard bitch clown cretin disgusting dumb fool idiot idiots imbecile jerk loser "
        "losers moron morons pathetic scum scumbag stupid trash vermin worthless"
    ).split(),
    "de": (
        "abschaum arschloch blöd depp drecksack dumm dummkopf ekelhaft erbärmlich gesindel idioten "
        "mistkerl schlampe schwachkopf trottel ungeziefer versager vollidiot wertlos widerlich"
    ).split(),
    "es": (
        "asquerosa asqueroso bastardo cabrón cretino escoria estúpida estúpido gilipollas idiota "
        "idiotas imbécil imbéciles patética patético payaso pendejo perdedor puta tonta tonto"
    ).split(),
    "fr": (
        "abruti abrutis bouffon connard connasse crétin crétins débile dégoûtant enfoiré idiote "
        "imbécile imbéciles minable ordure pathétique racaille salaud salope stupide vermine"
    ).split(),
}

# Minimum lift (toxic vs. non-toxic document frequency) and log-likelihood ratio of a learned term.
MIN_TERM_LIFT = 10
MIN_TERM_SUPPORT = 10


@dataclass(frozen=True)
class Policy:
    """A versioned bitmask of the rules that a document must pass."""

    version: str
    mask: int

    @classmethod
    def of(
        cls, version: str, rule_names: Iterable[str], rules: Sequence[Rule] = RULES
    ) -> Policy:
        bit_by_name = {rule.name: rule.bit for rule in rules}
        return cls(version, sum(1 << bit_by_name[name] for name in set(rule_names)))

    def keeps(self) -> Column:
        """Return a predicate for passing rows. It raises if a row predates one of the rules."""
        all_checked = F.col("checked_rules").bitwiseAND(self.mask) == self.mask
        error = F.raise_error(
            f"policy {self.version} has rules that the ledger never checked"
        )
        passes = F.col("failed_rules").bitwiseAND(self.mask) == 0
        return F.when(all_checked, passes).otherwise(error)


BASE_POLICY = Policy.of("1-base", ["too_short", "repetitive"])
STANDARD_POLICY = Policy.of(
    "2-standard", [rule.name for rule in RULES if rule.name != "too_long"]
)
STRICT_POLICY = Policy.of("3-strict", [rule.name for rule in RULES])


def compute_rule_results(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    id_column: str = "doc_id",
    text_column: str = "text",
    insults: TermsByLanguage = TOXIC_TERMS,
    language_column: str = "lang",
) -> DataFrame:
    """Return ``doc_id``, text metrics, ``failed_rules`` and ``checked_rules`` for each input row.

    Words are split on ASCII whitespace, and blank lines are not counted.
    ``n_repeat_words`` counts the words covered by trigrams that occur more than once.
    ``n_insults`` counts single-word matches against the ``insults`` lists for the document's
    language and "en", since English terms appear in all languages. If the language is missing or
    not listed, every list applies.

    Null or empty text scores 0 on every metric and so fails as too short. Text is never truncated.
    Duplicate rows and null ids are preserved; other columns are dropped.
    """
    metrics = _compute_text_metrics(
        F.col(text_column), _get_language(docs, language_column), insults
    )
    return _evaluate_rules(docs, F.col(id_column).alias("doc_id"), metrics, rules)


def filter_by_policy(
    docs: DataFrame,
    policy: Policy = STANDARD_POLICY,
    rules: Sequence[Rule] = RULES,
    text_column: str = "text",
    insults: TermsByLanguage = TOXIC_TERMS,
    language_column: str = "lang",
) -> DataFrame:
    """Return the rows that pass the policy, with all columns, in one scan without a shuffle."""
    metrics = _compute_text_metrics(
        F.col(text_column), _get_language(docs, language_column), insults
    )
    rule_results = _evaluate_rules(docs, F.struct("*").alias("doc"), metrics, rules)
    return rule_results.filter(policy.keeps()).select("doc.*")


def learn_toxic_terms(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: TermsByLanguage = TOXIC_TERMS,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> TermsByLanguage:
    """Return ``seed_terms`` plus the words associated with toxic documents in each language.

    ``labels`` has the id column and ``toxic`` (0 or 1). It is broadcast in full to avoid shuffling
    the text. No terms are learned for a language unless it has both toxic and non-toxic examples.
    """
    valid_labels = labels.select(
        F.col(id_column).alias("id"), F.col("toxic").cast("int")
    ).dropna()
    labelled = docs.select(
        F.col(id_column).alias("id"),
        _get_language(docs, language_column).alias("language"),
        F.col(text_column).alias("text"),
    ).join(F.broadcast(valid_labels), "id")
    aggs = F.sum("toxic"), F.sum(1 - F.col("toxic"))
    totals = (
        labelled.groupBy("language").agg(*aggs).toDF("language", "all_bad", "all_good")
    )
    words = labelled.withColumn(
        "word", F.explode(F.array_distinct(_split_on_non_letters(F.lower("text"))))
    )
    counts = (
        words.groupBy("language", "word")
        .agg(*aggs)
        .toDF("language", "word", "bad", "good")
    )

    n_toxic, n_clean, total_toxic, total_clean = map(
        F.col, ["bad", "good", "all_bad", "all_good"]
    )
    doc_frequency = (n_toxic + n_clean) / (total_toxic + total_clean)
    llr = sum(
        F.when(
            observed > 0, observed * F.log(observed / (doc_frequency * total))
        ).otherwise(0)
        for observed, total in [(n_toxic, total_toxic), (n_clean, total_clean)]
    )
    toxic_terms = counts.join(F.broadcast(totals), "language").filter(
        (n_toxic * total_clean >= MIN_TERM_LIFT * n_clean * total_toxic)
        & (llr >= MIN_TERM_SUPPORT)
    )
    learned = dict(
        toxic_terms.groupBy("language").agg(F.collect_list("word")).collect()
    )
    languages = sorted({*seed_terms, *learned})
    return {
        lang: sorted({*seed_terms.get(lang, ()), *learned.get(lang, ())})
        for lang in languages
    }


def compute_rule_ablations(
    rule_results: DataFrame,
    policy: Policy = STANDARD_POLICY,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Measure the effect of removing each rule from the policy. Empty input returns no rows.

    ``failed_docs`` counts the documents that fail the rule. ``regained_docs`` and
    ``regained_words`` count what would be retained if it were removed. ``implied_rules`` is the
    bitmask of the rules that fail whenever this one does.
    """
    mask_counts = rule_results.groupBy(
        F.col("failed_rules").bitwiseAND(policy.mask).alias("failed")
    ).agg(F.count("*").alias("docs"), F.sum("n_words").alias("words"))
    rule_structs = [
        F.struct(
            F.lit(rule.name).alias("rule"),
            F.lit(1 << rule.bit).cast("long").alias("mask"),
        )
        for rule in rules
        if policy.mask >> rule.bit & 1
    ]
    fails_rule = F.col("failed").bitwiseAND(F.col("mask")) != 0
    is_only_failure = F.col("failed") == F.col("mask")
    return (
        mask_counts.select("*", F.inline(F.array(*rule_structs)))
        .groupBy("rule")
        .agg(
            F.sum(F.when(fails_rule, F.col("docs")).otherwise(0)).alias("failed_docs"),
            F.sum(F.when(is_only_failure, F.col("docs")).otherwise(0)).alias(
                "regained_docs"
            ),
            F.sum(F.when(is_only_failure, F.col("words")).otherwise(0)).alias(
                "regained_words"
            ),
            F.bit_and(F.when(fails_rule, F.col("failed"))).alias("implied_rules"),
        )
    )


def compare_policies(rule_results: DataFrame, old: Policy, new: Policy) -> DataFrame:
    """Aggregate document counts, word counts and failed rules by outcome under two policies."""
    pass_flags = old.keeps().alias("kept_before"), new.keeps().alias("kept_after")
    return rule_results.groupBy(*pass_flags).agg(
        F.count("*").alias("docs"),
        F.sum("n_words").alias("words"),
        F.bit_or("failed_rules").alias("failed_rules"),
    )


def _evaluate_rules(
    docs: DataFrame, passthrough: Column, metrics: Column, rules: Sequence[Rule]
) -> DataFrame:
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not all(0 <= bit < 63 for bit in bits):
        raise ValueError("each rule needs a bit of its own from 0 to 62")
    # The generator stops predicate pushdown from inlining the metrics into each filter condition.
    metric_columns = F.inline_outer(F.array(metrics))
    failure_bits = [
        F.when(F.expr(rule.fails_if), 1 << rule.bit).otherwise(0) for rule in rules
    ]
    return docs.select(passthrough, metric_columns).select(
        "*",
        sum(failure_bits, F.lit(0).cast("long")).alias("failed_rules"),
        F.lit(sum(1 << bit for bit in bits)).cast("long").alias("checked_rules"),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once, even inside array functions."""
    return F.transform(F.array(value), func)[0]


def _get_language(docs: DataFrame, column: str) -> Column:
    """Return each document's language, or an empty string if it is null or the column is absent."""
    language = F.col(column) if column in docs.columns else F.lit(None)
    return F.coalesce(language.cast("string"), F.lit(""))


def _split_on_non_letters(text: Column) -> Column:
    return F.split(text, r"[^\p{L}\p{M}]+")


def _count_toxic_terms(
    tokens: Column, language: Column, insults: TermsByLanguage
) -> Column:
    def count_matches(languages: Iterable[str]) -> Column:
        terms = sorted(
            {term.lower() for lang in languages for term in insults.get(lang, ())}
        )
        return F.size(F.filter(tokens, lambda token: F.lower(token).isin(terms)))

    by_language = [
        F.when(language == lang, count_matches([lang, "en"]))
        for lang in insults
        if lang
    ]
    return F.coalesce(*by_language, count_matches(insults))


def _compute_text_metrics(
    text: Column, language: Column, insults: TermsByLanguage
) -> Column:
    text = F.coalesce(text, F.lit(""))

    def count_characters(pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))

    def build_metrics(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        tokens = parts["letter_runs"]

        def count_lines(condition: Callable[[Column], Column]) -> Column:
            return F.size(
                F.filter(lines, lambda line: condition(F.trim(line, F.lit(" \t\r"))))
            )

        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_characters("[#*$%&|<>]+"),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_letters": F.length(F.concat_ws("", tokens)),
            "n_capitals": count_characters(r"\p{Lu}+"),
            "n_bullet_lines": count_lines(
                lambda line: line.substr(1, 1).isin(*"-*•‣▪")
            ),
            "n_ellipsis_lines": count_lines(
                lambda line: line.endswith("...") | line.endswith("…")
            ),
            "n_insults": _count_toxic_terms(tokens, language, insults),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            (text.contains("Lorem ipsum") | text.contains("lorem ipsum")).alias(
                "has_filler"
            ),
        )

    parts = F.struct(
        split_words(text).alias("words"),
        F.filter(
            F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
        ).alias("lines"),
        _split_on_non_letters(text).alias("letter_runs"),
    )
    return _evaluate_once(parts, build_metrics)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Each trigram's hash (high bits) and position (low bits) are packed into a long and sorted to
    find candidate duplicates. Only those few are compared as strings, so hash collisions do not
    affect the result.
    """

    def pack_trigram(word: Column, pos: Column) -> Column:
        return (
            F.shiftleft(F.hash(word, words[pos + 1], words[pos + 2]).cast("long"), 32)
            + pos
        )

    def unpack_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", F.slice(words, pos + 1, 3)).alias("window"),
            pos.alias("at"),
        )

    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    candidates = _find_duplicates_by_key(
        F.transform(first_words, pack_trigram), lambda n: F.shiftright(n, 32)
    )
    duplicates = _find_duplicates_by_key(
        F.transform(candidates, unpack_trigram), lambda entry: entry["window"]
    )
    covered_positions = F.transform(
        duplicates["at"], lambda pos: F.array(pos, pos + 1, pos + 2)
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items whose key occurs more than once. Items must sort by their key first."""

    def select_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return key(item).isin(
                key(F.get(sorted_items, i - 1)), key(F.get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return _evaluate_once(F.sort_array(items), select_duplicates)
