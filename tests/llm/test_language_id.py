from collections import Counter

import pytest

from tallyline.llm.language_id import identify_languages, learn_profiles
from tallyline.llm.queries import document_languages
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows, table_rows


def reference_profile(text: str | None, size: int) -> list[str]:
    counts = Counter()
    for word in "".join(
        char.lower()[0] if char.isalpha() else " " for char in text or ""
    ).split():
        counts.update(word)
        padded = f" {word} "
        counts.update(
            padded[i : i + n] for n in (2, 3) for i in range(len(padded) + 1 - n)
        )
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]


def reference_prediction(
    text: str | None, profiles: dict, size: int
) -> tuple[str, float]:
    if not (doc_profile := reference_profile(text, size)):
        return "und", 0.0
    penalty = max(size, *map(len, profiles.values()))

    def compute_distance(ngrams: list[str]) -> int:
        return sum(
            abs(ngrams.index(ngram) - rank) if ngram in ngrams else penalty
            for rank, ngram in enumerate(doc_profile)
        )

    (best, language), (second_best, _), *_ = sorted(
        (compute_distance(ngrams), name) for name, ngrams in profiles.items()
    )
    return language, (second_best - best) / second_best


def test_profiles_and_scores_match_reference_implementation(spark):
    examples = [
        ("en", "The quick brown fox jumps over the lazy dog, and then the other one."),
        ("en", "The quick brown fox jumps over the lazy dog, and then the other one."),
        ("de", "Zwölf Boxkämpfer jagen Viktor quer über den großen Sylter Deich."),
        ("ru", "Съешь же ещё этих мягких французских булок"),
        ("zh", "天地玄黄 宇宙洪荒 𠀀𠀁"),
        ("silent", "123 !"),
        ("de", None),
        (None, "zzz zzz zzz"),
    ]
    profiles = learn_profiles(
        table(spark, "lang string, text string", examples), size=60
    )
    languages = ("de", "en", "ru", "zh")
    training_texts = {
        name: " ".join(text or "" for lang, text in examples if lang == name)
        for name in languages
    }
    assert profiles == {
        name: reference_profile(text, 60) for name, text in training_texts.items()
    }

    texts = [
        *EDGE_CASE_TEXTS,
        "THE OTHER FOX",
        "über den Deich",
        "über den Deich",
        "42",
        prose(300, 0),
    ]
    texts += ["ещё", "𠀀", "ω"]
    docs_df = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, [(None, text, "en") for text in texts]),
        "lang_pred",
        "score",
    )
    predictions_df = identify_languages(docs_df, profiles, document_size=25)
    expected = [(text, *reference_prediction(text, profiles, 25)) for text in texts]
    assert_rows(predictions_df.select("text", "lang_pred", "score"), expected)
    assert_conflicting_columns_preserved(predictions_df)


def test_handles_ties_and_empty_inputs(spark):
    docs_df = documents(spark, ["a"])
    empty_df = documents(spark, [])
    assert identify_languages(docs_df, {"y": ["a"], "x": ["a"]}).first()[-2:] == (
        "x",
        0,
    )
    assert identify_languages(docs_df, learn_profiles(empty_df)).first()[-2:] == (
        "und",
        0,
    )
    assert identify_languages(empty_df, {"x": ["a"]}).collect() == []


def test_predicts_language_of_held_out_documents(spark, small):
    languages = {doc["doc_id"]: doc["lang"] for doc in table_rows(small, "documents")}
    rows = document_languages(spark, small).filter("held_out").collect()
    assert sum(row.lang_pred == languages[row.doc_id] for row in rows) / len(
        rows
    ) == pytest.approx(1, abs=0.02)
