from random import Random

from airstrata.llm.license_scan import find_licenses
from airstrata.llm.license_templates import KEY_PHRASES, LicenseTemplate
from tests.llm.samples import (
    DOCUMENTS,
    collect_by_id,
    documents,
    create_dataframe,
    create_edge_case_documents,
)


def test_phrase_positions_match_naive_search(spark):
    random = Random(15)
    parts = [
        "cc",
        "by",
        "cc by",
        "all rights",
        "reserved",
        "general public",
        "license",
        "ccé",
    ]
    sequences = [" ".join(random.choices(parts, k=n % 30)).split() for n in range(120)]
    texts = [
        random.choice(["-", " ", "_\n"]).join(tokens).title() for tokens in sequences
    ]
    actual = collect_by_id(find_licenses(documents(spark, texts), KEY_PHRASES))
    for doc_id, tokens in enumerate(sequences):
        expected = [
            (start, phrase.label)
            for start in range(len(tokens))
            for phrase in KEY_PHRASES
            if " ".join([*tokens[start:], ""]).startswith(f"{phrase.text} ")
        ]
        assert [
            (span.first_word, span.label) for span in actual[doc_id].spans
        ] == expected
        assert actual[doc_id].n_words == len(tokens)


def test_matches_edited_notice_but_not_fragmented_or_reordered_notice(spark):
    notice = [f"w{n}" for n in range(20)]
    variants = [
        ["x", *notice[:6], "y", "z", *notice[6:12], *notice[13:]],
        notice * 2,
        [*notice[:10], *["x"] * 9, *notice[10:]],
        notice[10:] + notice[:10],
        notice[:15],
    ]
    docs = documents(spark, map(" ".join, variants))
    actual = collect_by_id(
        find_licenses(docs, [LicenseTemplate("own", " ".join(notice))])
    )
    spans = [
        [(s.first_word, s.last_word, s.coverage) for s in actual[n].spans]
        for n in range(5)
    ]
    assert spans == [[(1, 21, 0.95)], [(0, 19, 1.0), (20, 39, 1.0)], [], [], []]


def test_detects_standard_notice_with_different_wrapping_and_wording(spark):
    text = (
        " * Permission is hereby granted, free of charge, to any person\n * obtaining a copy of"
        ' this library and associated documentation\n * files (the "Library"), to deal in the'
        " Software without restriction."
    )
    assert [
        span.label for span in find_licenses(documents(spark, [text])).first().spans
    ] == ["mit"]


def test_edge_case_documents_each_return_one_row_without_spans(spark):
    docs = create_edge_case_documents(spark)
    actual = find_licenses(docs).orderBy("doc_id").collect()
    word_counts = [
        (None, 2),
        *sorted([(4, 1), *enumerate([0, 0, 0, 0, 1, 7, 1, 40_000])]),
    ]
    assert actual == [(*row, []) for row in word_counts]
    assert find_licenses(docs.limit(0)).isEmpty()


def test_duplicate_rows_are_scanned_independently(spark):
    docs = create_dataframe(
        spark, DOCUMENTS, [(1, "CC BY or cc-by"), (None, "CC BY or cc-by")] * 3
    )
    actual = find_licenses(docs, KEY_PHRASES).collect()
    assert [[span.first_word for span in row.spans] for row in actual] == [[0, 3]] * 6
