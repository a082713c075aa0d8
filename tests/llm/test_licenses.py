import random
import re
import string
import sys

from afterbell.llm.license_templates import BASE_PHRASES, NOTICES, LicenseTemplate
from afterbell.llm.licenses import WORD_PATTERN, scan_licenses
from afterbell.llm.queries import license_findings
from tests.llm.support import (
    ascii_lower,
    collect_by_doc_id,
    create_documents_df,
    get_physical_plan,
    random_sentence,
    with_clashing_columns,
)


def get_reference_positions(text):
    words = re.findall(WORD_PATTERN, ascii_lower(text))
    phrases = [(template.label, template.text.split()) for template in BASE_PHRASES]
    positions = [
        (start, label)
        for start in range(len(words))
        for label, phrase in phrases
        if words[start : start + len(phrase)] == phrase
    ]
    return len(words), positions


def labels(spark, texts):
    rows_by_id = collect_by_doc_id(
        scan_licenses(create_documents_df(spark, enumerate(texts)))
    )
    return [
        {match.label for match in rows_by_id[doc_id].matches}
        for doc_id in range(len(texts))
    ]


def test_finds_every_base_phrase_occurrence(spark):
    rng = random.Random(1)
    fragments = [
        "under the",
        "MIT license",
        "mit",
        "Apache License,",
        "version 2.0",
        "CC",
        "by-NC",
        "cc by",
        "nc",
    ]
    fragments += ["MİT license", "é"]
    texts = {
        doc_id: rng.choice(" _\n ").join(rng.choices(fragments, k=doc_id % 40))
        for doc_id in range(300)
    }
    for doc_id, row in collect_by_doc_id(
        scan_licenses(create_documents_df(spark, texts))
    ).items():
        verbatim_matches = [
            (match.start, match.label) for match in row.matches if match.verbatim
        ]
        assert (row.n_words, verbatim_matches) == get_reference_positions(texts[doc_id])


def test_each_notice_matches_only_its_own_label(spark):
    texts = [
        f"{random_sentence(1, 30)}\n# {notice.text.upper()}\n{random_sentence(2, 30)}"
        for notice in NOTICES
    ]
    assert labels(spark, texts) == [{notice.label} for notice in NOTICES]


def test_notice_match_allows_rewording_but_requires_key_phrases_and_word_sequence(
    spark,
):
    mit_notice = NOTICES[0].text
    reworded = mit_notice.replace("any person", "everyone").replace("Permission is", "")
    interleaved = " filler filler ".join(mit_notice.split())
    assert labels(
        spark,
        [reworded, mit_notice.replace("free of charge", "for a fee"), interleaved],
    ) == [{"mit"}, set(), set()]


def test_returns_result_for_every_edge_case_row(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "cc by nc"),
        (3, "cc by nc " * 20_000),
        (4, "nc"),
        (4, "nc"),
    ]
    result = (
        scan_licenses(with_clashing_columns(create_documents_df(spark, rows)))
        .orderBy("doc_id")
        .collect()
    )
    counts = [(row.doc_id, row.n_words, len(row.matches)) for row in result]
    assert counts == [
        (None, 3, 1),
        (1, 0, 0),
        (2, 0, 0),
        (3, 60_000, 20_000),
        (4, 1, 0),
        (4, 1, 0),
    ]
    assert scan_licenses(create_documents_df(spark, [])).count() == 0


def test_tokenizes_without_translate_or_character_ranges(spark, sample_dir):
    plan = get_physical_plan(license_findings(spark, sample_dir))
    assert "regexp_extract_all" in plan and not re.search(r"translate|\\x\w\w-", plan)


def test_word_delimiters_and_case_folding_are_ascii_only(spark):
    ascii_alnum = string.ascii_letters + string.digits
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if code_point < 0x300 or chr(code_point).lower() != chr(code_point)
    ]
    words = [
        character
        for character in characters
        if character in ascii_alnum or not character.isascii()
    ]
    templates = [
        LicenseTemplate(character, character)
        for character in string.ascii_lowercase + string.digits
    ]
    (row,) = scan_licenses(
        create_documents_df(spark, [(1, " ".join(characters))]), templates
    ).collect()
    assert row.n_words == len(words)
    expected = [
        (position, word.lower())
        for position, word in enumerate(words)
        if word in ascii_alnum
    ]
    assert [(match.start, match.label) for match in row.matches] == expected


def test_non_ascii_letters_in_templates_and_key_phrases_are_case_sensitive(spark):
    docs_df = create_documents_df(
        spark, enumerate(["LICENCE OUVERTE ÉTAT", "licence ouverte état"])
    )
    for template in (
        LicenseTemplate("open", "Licence Ouverte État"),
        LicenseTemplate("open", "Licence Ouverte", ("État",)),
    ):
        rows_by_id = collect_by_doc_id(scan_licenses(docs_df, [template]))
        assert [len(rows_by_id[doc_id].matches) for doc_id in range(2)] == [1, 0]


def test_invalid_utf8_bytes_are_treated_as_word_characters(spark):
    # These malformed texts are made up for the test.
    texts = [
        b"\xe2 CC BY NC \xf0\x9f",
        b"CC BY NC\xff",
        b"\xc3CC BY NC",
        b"\xed\xa0\x80 \xe2\x84 CC BY NC",
        None,
    ]
    docs_df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text binary")
    counts = [
        (row.n_words, len(row.matches))
        for row in scan_licenses(docs_df).orderBy("doc_id").collect()
    ]
    assert counts == [(5, 1), (3, 0), (3, 0), (5, 1), (0, 0)]


def test_query_matches_reference_without_python_udf_or_shuffle(spark, sample_dir):
    findings_df = license_findings(spark, sample_dir)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(findings_df))
    rows_by_id = collect_by_doc_id(findings_df)
    for doc in spark.read.parquet(f"{sample_dir}/documents.parquet").collect():
        (n_words, positions), row = (
            get_reference_positions(doc.text),
            rows_by_id[doc.doc_id],
        )
        starts = [start for start, _ in positions]
        base_labels = sorted({label for _, label in positions})
        assert (row.n_words, row.n_base, row.base_labels) == (
            n_words,
            len(positions),
            ",".join(base_labels),
        )
        assert (row.first_word, row.last_word) == (
            min(starts, default=None),
            max(starts, default=None),
        )
        assert set(base_labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1
