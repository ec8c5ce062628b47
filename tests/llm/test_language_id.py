import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    documents,
    generate_text,
    load_document_rows,
    collect_sorted_tuples,
)
from tests.support import collect_rows
from tierline.llm.language_id import (
    LanguageIdModel,
    fit_language_id,
    identify_languages,
)
from tierline.llm.queries import language_predictions

# Two synthetic languages.
SYLLABLES_BY_LANGUAGE = {
    "ka": SYLLABLES,
    "zy": ("zy", "wex", "qua", "jo", "ff", "üb", "cht", "ig", "yy", "hum", "ax", "eu"),
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(100, n, syllables), lang)
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
        for n in range(40)
    ]
    invalid_rows = [
        (None, generate_text(500, 0), None),
        (1, None, "no text"),
        (1, "12 + 3", "no letter"),
    ]
    return fit_language_id(documents(spark, rows + invalid_rows * 2, clashing=True))


def test_query_predicts_language_of_held_out_documents(spark, small_dir):
    lang_by_doc_id = {
        doc_id: lang for doc_id, _, lang in load_document_rows(small_dir, "lang")
    }
    rows = collect_rows(language_predictions(spark, small_dir))
    is_correct = [
        row["lang_pred"] == lang_by_doc_id[row["doc_id"]]
        for row in rows
        if row["held_out"]
    ]
    assert len(rows) == len(lang_by_doc_id) and all(
        0 <= row["score"] <= 1 for row in rows
    )
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0


def test_training_skips_rows_without_language_or_letters(model):
    assert model.dictionaries.keys() == SYLLABLES_BY_LANGUAGE.keys()


def test_prediction_uses_full_text_and_ignores_case(model):
    text = f"{generate_text(3000, 'start')} {generate_text(9000, 'rest', SYLLABLES_BY_LANGUAGE['zy']).upper()}"
    assert model.identifier()(text)["lang"] == "zy"


def test_low_margins_and_ties_are_undetermined(model):
    assert model.identifier()("Ни один словарь не знает этих слов")["lang"] == "und"
    tied_model = LanguageIdModel(dict.fromkeys(["b", "a"], model.dictionaries["ka"]))
    assert tied_model.identifier()(generate_text(50, "tie")) == {
        "lang": "und",
        "closest": "a",
        "margin": 0,
        "confidence": 0.5,
    }


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, model):
    rows = collect_rows(identify_languages(odd_docs, model))
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    assert {
        row["doc_id"]
        for row in rows
        if (row["closest"], row["confidence"]) == ("und", 0)
    } == {1, 2, 3}
    assert {row["lang"] for row in rows if row["doc_id"] in (None, 4, 5, 6)} == {"ka"}
    assert identify_languages(no_docs, model).isEmpty()
    assert set(
        collect_sorted_tuples(
            identify_languages(odd_docs, fit_language_id(no_docs)).select("lang")
        )
    ) == {("und",)}
