"""Quality rules for whole documents, in DataFrame functions alone.

Two plain rules come first: too few words, and too many words in repeated passages. Documents that
pass are compared with their language, if its common words are known; others stay. Two histograms, of character classes and of common words,
are held against the mean histograms of each language by their Jensen-Shannon distance; text whose
two distances are large together is rejected. Short histograms are too noisy to judge and pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from gavel.llm.texts import without

#: Frequent short words of each language.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "a", "in", "is", "that", "it", "was", "for", "on"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "auf", "ist"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un"],
}
MIN_WORDS = 50
#: Hundredths of the words that may lie in repeated three-word passages.
MAX_REPEATED = 50
#: Largest distance (0 to 1) from the nearest language, and the words from which it is judged.
MAX_DISTANCE = 0.21
JUDGED_WORDS = 60

#: Bits for the place of a passage in its text.
PLACE_BITS = 28
SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
_VOCABULARY = sorted({w for words in COMMON_WORDS.values() for w in words})
_CLASSES = ["small", "capital", "digit", "symbol", "mark"]


def _with(df: DataFrame, **columns: Column) -> DataFrame:
    """Adds columns that are computed once, however often later columns and filters use them.

    Spark copies the expression of an ordinary column to each of its uses. It can't do so with
    the rows that a generator returns.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def _let(value: Column, use) -> Column:
    """use(value), with the value computed once."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The words of a text: longest runs without ASCII white space. None for null."""
    inner = F.btrim(text, F.lit(SPACE))
    return F.when(F.length(inner) > 0, F.split(inner, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))


def passages(words: Column) -> Column:
    """A hash of each three-word passage, in order."""
    each = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) > 3, each).otherwise(F.array().cast("array<bigint>"))


def sorted_passages(hashes: Column) -> Column:
    """The places of all passages with the first bits of their hash above them, equal ones beside each other."""
    return F.sort_array(F.transform(hashes, lambda h, i: F.shiftleft(F.shiftright(h, PLACE_BITS), PLACE_BITS).bitwiseOR(i.cast("long"))))


def repeated_starts(hashes: Column, found: Column) -> Column:
    """The places of passages that are found twice or more, in order."""
    place = lambda x: x.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int")
    alike = lambda x, y: F.shiftrightunsigned(x.bitwiseXOR(y), PLACE_BITS) == 0
    near = F.transform(F.filter(found, lambda x, j: alike(x, F.get(found, j + 1)) | alike(x, F.get(found, j - 1))), place)
    # Few are left, so the whole hashes can be compared.
    same = lambda x, y: F.get(hashes, x) == F.get(hashes, y)
    return F.sort_array(_let(near, lambda n: F.filter(n, lambda x, j: same(x, F.get(n, j + 1)) | same(x, F.get(n, j - 1)))))


def covered_words(starts: Column) -> Column:
    """The number of words in the passages that begin at the given places."""
    each = F.transform(starts, lambda x, j: F.least(F.lit(3), F.coalesce(F.get(starts, j + 1) - x, F.lit(3))))
    return F.aggregate(each, F.lit(0), lambda total, x: total + x).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that are equal to an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACE))) > 0)
    return F.coalesce(_let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))), F.lit(0)).cast("long")


def with_histograms(docs: DataFrame, text: str, **measures: Column) -> DataFrame:
    """Adds _n_words, _chars, _classes (characters by class) and _common (occurrences of each common word).

    ``measures`` are further columns made from _words, which is not kept.
    """
    value = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    # What is left without small letters and white space is short, so the other classes cost little.
    split = _with(docs, _words=words_of(value), _rest=F.regexp_replace(value, r"[\p{Ll}\x20\x09-\x0D]+", ""))
    without_any = lambda pattern: F.length("_rest") - F.length(F.regexp_replace("_rest", pattern, ""))
    counted = _with(
        split,
        _n_words=F.size("_words"),
        _chars=F.length(F.array_join("_words", "")),
        _found=F.filter("_words", lambda w: w.isin(_VOCABULARY)),
        _special=F.array(without_any(r"\p{Lu}+"), without_any("[0-9]+"), without_any(f"[{SYMBOLS}]+")),
        _left=F.length("_rest"),
        **measures,
    ).drop("_words", "_rest")
    total = lambda x: F.aggregate(x, F.lit(0), lambda a, b: a + b)
    classes = F.concat(F.array(F.col("_chars") - F.col("_left")), "_special", F.array(F.col("_left") - total("_special")))
    vocabulary = F.array(*[F.lit(w) for w in _VOCABULARY])
    common = F.transform(vocabulary, lambda w: F.size("_found") - F.size(F.array_remove("_found", w)))
    return counted.withColumns({"_classes": classes, "_common": common}).drop("_special", "_found", "_left")


def _histograms(language: str) -> tuple[Column, Column]:
    """Both histograms of a row as shares; that of words has the language's common words and all others."""
    words = F.transform(F.array(*[F.get("_common", F.lit(_VOCABULARY.index(w))) for w in COMMON_WORDS[language]]), lambda n: n / F.greatest("_n_words", F.lit(1)))
    others = lambda shares: F.array_append(shares, F.lit(1.0) - F.aggregate(shares, F.lit(0.0), lambda total, x: total + x))
    return F.transform("_classes", lambda n: n / F.greatest("_chars", F.lit(1))), _let(words, others)


def language_references(docs: DataFrame, text: str = "text", language: str = "lang") -> dict[str, tuple[list[float], list[float]]]:
    """The mean histograms of each language over all its documents that are long enough to judge."""
    own = docs.select(F.col(f"`{text}`").alias("text"), F.col(f"`{language}`").alias("lang")).where(F.col("lang").isin(list(COMMON_WORDS)))
    both = F.coalesce(*[F.when(F.col("lang") == name, F.concat(*_histograms(name))) for name in COMMON_WORDS])
    shares = with_histograms(own, "text").where(F.col("_n_words") >= JUDGED_WORDS).select("lang", F.posexplode(both).alias("bin", "share"))
    found: dict[str, dict[int, float]] = {}
    for row in shares.groupBy("lang", "bin").agg(F.avg("share").alias("share")).collect():  # a row for each bin of each language
        found.setdefault(row.lang, {})[row.bin] = row.share
    means = {name: [bins[i] for i in range(len(bins))] for name, bins in sorted(found.items())}
    return {name: (m[: len(_CLASSES)], m[len(_CLASSES) :]) for name, m in means.items()}


def distance(shares: Column, reference: Sequence[float]) -> Column:
    """The Jensen-Shannon distance of two histograms, 0 to 1."""

    def part(p: Column, q: Column) -> Column:
        own = lambda x: F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)
        return own(p) + own(q)

    parts = F.zip_with(shares, F.array(*[F.lit(float(q)) for q in reference]), part)
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda total, x: total + x) / 2, F.lit(0.0)))


def judge_quality(docs: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """Adds the measures of each text and the verdict to every row.

    n_words; word_chars: characters in words; n_symbols: characters of ``#*$%&|<>``; n_dup_lines:
    lines with a word that equal an earlier line; n_repeat_words: words in three-word passages
    found twice or more; base_failed: fewer than MIN_WORDS words, or over MAX_REPEATED hundredths
    of them repeated; class_distance and word_distance: distances from the nearest language;
    kept: false if base_failed or if the root mean square of both is over MAX_DISTANCE.

    ``language`` names the column that says which rows a language's reference is made of. A text in
    a named language without one isn't judged by its distances; one whose language is null is held
    against all references. A null or empty text has no words and fails. Without any reference
    only the plain rules judge. Repeated rows stay; columns of the same names as the new ones are
    replaced; an empty table gives an empty table.
    """
    references = language_references(docs, text, language)
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "class_distance", "word_distance", "kept"]
    rest = without(docs, *added)
    value = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    measured = with_histograms(rest.withColumn("n_dup_lines", repeated_lines(value)), text, _hashes=passages(F.col("_words")))
    measured = _with(measured, _sorted=sorted_passages(F.col("_hashes")))
    measured = _with(measured, _starts=repeated_starts(F.col("_hashes"), F.col("_sorted"))).drop("_sorted", "_hashes")
    measured = _with(
        measured,
        n_words=F.col("_n_words").cast("long"),
        word_chars=F.col("_chars").cast("long"),
        n_symbols=F.get("_classes", F.lit(3)).cast("long"),
        n_repeat_words=covered_words(F.col("_starts")),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    nearest = lambda kind: F.array_min(F.array(*[distance(_histograms(name)[kind], r[kind]) for name, r in references.items()])) if references else F.lit(None).cast("double")
    both = F.sqrt((F.col("class_distance") ** 2 + F.col("word_distance") ** 2) / 2)
    comparable = F.coalesce(F.col(f"`{language}`").isin(list(references)), F.lit(True))
    far = comparable & (F.col("n_words") >= JUDGED_WORDS) & (both > MAX_DISTANCE)
    judged = _with(measured, base_failed=failed, class_distance=nearest(0), word_distance=nearest(1))
    return judged.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(far, F.lit(False))).select(*[F.col(f"`{c}`") for c in rest.columns], *added)
