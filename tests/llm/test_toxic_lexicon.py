from dataclasses import replace

import pyarrow as pa
import pytest

from courtcast.llm.batches import build_letter_mask
from courtcast.llm.toxic_lexicon import fit_lexicon, tokenize_letter_runs
from courtcast.session import create_small_df
from tests.llm.corpora import make_text, make_vocabulary

# Synthetic words: inflections of one toxic stem, each used once, and a harmless word with the same prefix.
TOXIC_WORD_FORMS = [f"zörgl{suffix}" for suffix in make_vocabulary("bcfgkmp", 60)]
HARMLESS_WORD = "zörglade"
TOXIC_SAMPLES = [
    (
        f"{make_text(n, 40)} {TOXIC_WORD_FORMS[n]} vump {TOXIC_WORD_FORMS[30 + n]} {HARMLESS_WORD * (n % 6 == 0)}",
        1,
    )
    for n in range(30)
]
CLEAN_SAMPLES = [
    (f"{make_text(n, 43)} {HARMLESS_WORD * (n % 6 == 0)}", 0) for n in range(30, 300)
]


def fit(spark, rows, size=1000):
    return fit_lexicon(
        create_small_df(spark, rows, "text string, label int"),
        size,
        prior_count=5.0,
        stem_letters=5,
    )


def rate(lexicon, texts, counted_as=None):
    words, offsets, _ = tokenize_letter_runs(pa.array(texts), build_letter_mask())
    return lexicon.log_odds(words, offsets, counted_as).tolist()


@pytest.fixture(scope="module")
def lexicon(spark):
    return fit(spark, TOXIC_SAMPLES + CLEAN_SAMPLES)


def test_unseen_form_inherits_stem_score_but_harmless_word_does_not(lexicon):
    unseen, harmless, short_prefix, unrelated = rate(
        lexicon, [f"Zörglings {HARMLESS_WORD} zörg quiet"]
    )
    assert unseen > 2 and abs(harmless) < unseen / 5 and short_prefix == unrelated == 0


def test_leave_one_out_scores_match_lexicon_fit_without_the_text(spark, lexicon):
    (text, label), *other_samples = TOXIC_SAMPLES + CLEAN_SAMPLES
    refit_lexicon = replace(fit(spark, other_samples), toxic_share=lexicon.toxic_share)
    texts = [f"{text} {text}", "", text]

    assert rate(lexicon, texts, counted_as=label) == pytest.approx(
        rate(refit_lexicon, texts)
    )
    assert rate(lexicon, texts) != pytest.approx(rate(refit_lexicon, texts))


def test_lexicon_respects_size_limit_and_handles_texts_without_words(spark):
    small_lexicon = fit(spark, TOXIC_SAMPLES + CLEAN_SAMPLES, size=2)
    assert len(small_lexicon.terms) == 4 and {"vump", "zörgl-", HARMLESS_WORD} < set(
        small_lexicon.terms.to_pylist()
    )
    assert (
        rate(small_lexicon, ["", "12"])
        == rate(small_lexicon, ["", "12"], counted_as=0)
        == []
    )
