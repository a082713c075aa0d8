"""Licence scanning with a positional index of rare words, in built-in functions only.

One pass counts in how many documents each licence word occurs. The index then posts each template under its
highest-IDF words, with their places in it. A second pass, which shuffles nothing, looks up those words in each
document. Every hit implies where its template would start; where hits agree, the passage there is weighed against
the template and must contain its key phrases.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterbell.llm.expressions import constant, let, text_or_empty
from afterbell.llm.license_templates import TEMPLATES, LicenseTemplate

# Listed one by one, because Java looks single characters up in a table but tests ranges through a chain of calls.
_SEPARATORS = "".join(
    rf"\x{code:02X}"
    for code in range(128)
    if not (chr(code).islower() or chr(code).isdigit())
)
WORD_PATTERN = f"[^{_SEPARATORS}]+"
# The index travels inside the query plan, so the templates together may have at most this many words.
MAX_TEMPLATE_WORDS = 200_000
# A key phrase may stand this many words outside the passage that the template covers.
_SLACK_WORDS = 3
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_ENTRY_TYPE = "struct<label: string, words: array<string>, weights: array<double>, phrases: array<string>, votes: int>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    rare_words: int = 4,
    min_score: float = 0.7,
) -> DataFrame:
    """``doc_id``, ``n_words`` and ``matches`` for each row of ``docs``.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lower-cased. A match has a ``label``,
    its ``start`` in words from 0, ``verbatim`` (its template has no key phrases, so it matched word for word) and
    a ``score``: the IDF-weighted share of the template's words in the passage, at least ``min_score``. All matches
    are listed, overlapping ones too, by start. A template is posted under ``rare_words`` of its words, of which
    two must stand at the right distance.

    Null and empty texts have no words and no matches; long ones are read to the end. Null ids and repeated rows
    each get their own result, and no rows give none. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    wordings = [_tokenize(template.text) for template in templates]
    if (
        not wordings
        or not all(wordings)
        or sum(map(len, wordings)) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"each template needs a word, and all together may have {MAX_TEMPLATE_WORDS}"
        )
    lowered = _lowercase_text(text_or_empty(), templates)
    split = docs.select(
        "doc_id", F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0).alias("words")
    )
    idf = _inverse_document_frequencies(
        split, sorted({word for wording in wordings for word in wording})
    )
    index = _RareWordIndex(templates, idf, rare_words)
    matches = let(F.col("words"), lambda words: index.matches(words, min_score))
    return split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        matches.alias("matches"),
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.translate(_ASCII_LOWER))


def _lowercase_text(text: Column, templates: Sequence[LicenseTemplate]) -> Column:
    """The text with A to Z lower-cased. Other letters may change only if no template could tell."""
    if all(
        part.isascii()
        for template in templates
        for part in (template.text, *template.key_phrases)
    ):
        # Much faster than ``translate``. Only the Kelvin sign would become plain ASCII, and so pass for a "k".
        return F.lower(
            F.replace(
                text, F.lit("\N{KELVIN SIGN}"), F.lit("\N{REPLACEMENT CHARACTER}")
            )
        )
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _inverse_document_frequencies(
    split: DataFrame, vocabulary: Sequence[str]
) -> dict[str, float]:
    """The IDF of each licence word over all documents. The empty word stands in each, and so counts them."""
    present = F.array_append(
        F.array_intersect("words", constant(list(vocabulary), "array<string>")), ""
    )
    counts = dict(
        split.select(F.explode_outer(present).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: 1 + math.log((1 + counts.get("", 0)) / (1 + counts.get(word, 0)))
        for word in vocabulary
    }


class _RareWordIndex:
    """Postings from rare words to templates, and the expressions that search a document's words with them."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        idf: Mapping[str, float],
        rare_words: int,
    ) -> None:
        postings, entries = defaultdict(list), []
        for number, template in enumerate(templates):
            words = _tokenize(template.text)
            weights = [idf[word] for word in words]
            rarest = sorted(range(len(words)), key=weights.__getitem__, reverse=True)
            posted = rarest[: max(2, rare_words) if template.key_phrases else 2]
            for offset in posted:
                postings[words[offset]].append({"template": number, "offset": offset})
            entries.append(
                {
                    "label": template.label,
                    "words": words,
                    "weights": weights,
                    "phrases": [
                        f" {' '.join(_tokenize(phrase))} "
                        for phrase in template.key_phrases
                    ],
                    "votes": min(2, len(posted)),
                }
            )
        self._rare_words = sorted(postings)
        self._postings = constant(
            postings, "map<string, array<struct<template: int, offset: int>>>"
        )
        self._entries = constant(entries, f"array<{_ENTRY_TYPE}>")

    def matches(self, words: Column, min_score: float) -> Column:
        """The verified matches in an array of words."""
        candidates = let(F.sort_array(self._implied_starts(words)), self._agreeing)
        checked = F.transform(
            candidates,
            lambda hit: let(
                self._entries[hit["template"]],
                lambda entry: _verify_match(words, hit["start"], entry),
            ),
        )
        return F.filter(checked, lambda match: match["score"] >= min_score)

    def _implied_starts(self, words: Column) -> Column:
        def look_up(word: Column, position: Column) -> Column:
            def hit(posting: Column) -> Column:
                return F.struct(
                    (position - posting["offset"]).alias("start"),
                    posting["template"].alias("template"),
                )

            return F.when(
                word.isin(self._rare_words), F.transform(self._postings[word], hit)
            )

        return F.flatten(
            F.filter(F.transform(words, look_up), lambda hits: hits.isNotNull())
        )

    def _agreeing(self, hits: Column) -> Column:
        """Of sorted hits, once each, those that repeat as often as their template demands."""

        def opens_enough(hit: Column, i: Column) -> Column:
            last_needed = F.get(hits, i + self._entries[hit["template"]]["votes"] - 1)
            return hit.eqNullSafe(last_needed) & ~hit.eqNullSafe(F.get(hits, i - 1))

        return F.filter(hits, opens_enough)


def _verify_match(words: Column, start: Column, entry: Column) -> Column:
    """The match of one template at one place. Its score is null if a mandatory phrase is missing."""
    length = F.size(entry["words"])
    verbatim = F.size(entry["phrases"]) == 0
    begin = F.greatest(start, F.lit(0))

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda left, right: left + right)

    def coverage(passage: Column) -> Column:
        spaced = F.concat(F.lit(" "), F.array_join(passage, " "), F.lit(" "))
        found = F.filter(
            entry["weights"], lambda _, i: F.array_contains(passage, entry["words"][i])
        )
        complete = F.forall(entry["phrases"], lambda phrase: spaced.contains(phrase))
        return F.when(complete, total(found) / total(entry["weights"]))

    word_for_word = F.when(
        (start >= 0) & (F.slice(words, begin + 1, length) == entry["words"]), 1.0
    )
    around = F.slice(
        words, F.greatest(start - _SLACK_WORDS, F.lit(0)) + 1, length + 2 * _SLACK_WORDS
    )
    score = F.when(verbatim, word_for_word).otherwise(let(around, coverage))
    fields = {
        "label": entry["label"],
        "start": begin.cast("long"),
        "verbatim": verbatim,
        "score": score,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))
